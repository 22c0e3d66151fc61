"""Erase what users wrote from all review data when they ask for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import erasure, prepare
from opinio.session import output_path
from opinio.sources.tables import MODEL_SCORES, REVIEW_FEED, REVIEW_RECORDS, model_scores, review_feed, review_records


def erase_reviewer(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None,
                   root: str | None = None) -> DataFrame:
    """Write each table below ``root`` without the users' reviews, and the processed reviews anew.

    Edits, re-sent lines, broken lines that name a user or review, and stored
    predictions go too.  Without ``user_ids``, the most active user's data is
    erased.  Returns the rows before, erased and kept of each table.
    """
    root = root or output_path(spark, "erased")
    records, feed, scores = (read(spark, data_dir) for read in (review_records, review_feed, model_scores))
    user_ids = erasure.most_active_user(records) if user_ids is None else user_ids
    theirs = erasure.review_ids_of(records, feed, user_ids).checkpoint()
    kept = {REVIEW_RECORDS: (records, erasure.without_reviews(records.where(~erasure.wrote(user_ids)), theirs)),
            REVIEW_FEED: (feed, erasure.without_lines(feed, theirs, user_ids)),
            MODEL_SCORES: (scores, erasure.without_reviews(scores, theirs))}
    counts = []
    for name, (before, after) in kept.items():
        after.write.mode("overwrite").parquet(f"{root}/{name}")
        counts += [before.select(F.lit(name).alias("table_name"), F.lit(1).alias("rows"), F.lit(0).alias("kept")),
                   spark.read.schema(after.schema).parquet(f"{root}/{name}").select(F.lit(name), F.lit(0), F.lit(1))]
    stored = spark.read.schema(records.schema).parquet(f"{root}/{REVIEW_RECORDS}")
    prepare.prepare(stored).write.mode("overwrite").parquet(f"{root}/processed")
    total = lambda c: F.sum(c).cast("long")
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(
        total("rows").alias("rows_before"), total(F.col("rows") - F.col("kept")).alias("erased"), total("kept").alias("kept"))
