"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.session import output_path, ship_package

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500

WORD = r"[^\x20\x09-\x0D]+"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers and keep their batches small.

    Spark hands over 10,000 rows at a time by default, which for long texts is
    more than a worker should hold.  A smaller setting of the session stays.
    """
    ship_package(spark)
    if int(spark.conf.get(BATCH_CONF)) > BATCH_ROWS:
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))


def packed(rows: DataFrame, **extra: Column) -> DataFrame:
    """All input columns in one struct ``row``, so that working columns can't clash with them."""
    fields = [rows[f"`{c}`"].alias(c) for c in rows.columns]
    return rows.select(F.struct(*fields).alias("row"), *[c.alias(n) for n, c in extra.items()])


def unpacked(rows: DataFrame, **results: Column) -> DataFrame:
    """The columns inside ``row`` plus the results; an input column of the same name gives way."""
    taken = {name.lower() for name in results}
    kept = [c for c in rows.schema["row"].dataType.names if c.lower() not in taken]
    return rows.select(*[F.col("row").getField(c).alias(c) for c in kept],
                       *[c.alias(n) for n, c in results.items()])


def held_out(key: Column, buckets: int, bucket: int) -> Column:
    """Whether crc32 of the id as text falls into ``bucket``; a null id is always held out."""
    remainder = F.crc32(key.cast("string").cast("binary")) % buckets
    return F.coalesce(remainder == bucket, F.lit(True))


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new shared folder and read them back.

    The written table cuts the lineage: a lost executor costs a re-read only.
    """
    spark: SparkSession = rows.sparkSession
    path = output_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
