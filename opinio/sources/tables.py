"""Readers for the stored review tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_RECORDS = "review_records"
REVIEW_FEED = "review_feed"
BUSINESSES = "businesses"
MODEL_SCORES = "model_scores"

REVIEW_COLUMNS = ("review_id", "user_id", "stars", "text")
RECORD_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "useful",
    "funny",
    "cool",
    "text",
    "posted_at",
    "ingested_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(rows: DataFrame) -> DataFrame:
    """The same rows in partitions of similar size, for costly work on each row.

    A scan can't divide a row group, so a table stored in few files may leave
    that work to few tasks.  The order depends on the rows alone, and large
    groups of equal rows are divided.  With a file for every core, rows stay
    as they are scanned.
    """
    if not 0 < len(rows.inputFiles()) < rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    keyed = rows.withColumn("_spread", F.xxhash64(*rows.columns))
    return keyed.hint("rebalance", "_spread").sortWithinPartitions("_spread").drop("_spread")


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed review dump: every row, repeats and versions included."""
    return read_table(spark, data_dir, REVIEW_RECORDS)


def review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON lines with their sequence number and landing time."""
    return read_table(spark, data_dir, REVIEW_FEED)


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUSINESSES)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions of earlier scoring runs."""
    return read_table(spark, data_dir, MODEL_SCORES)
