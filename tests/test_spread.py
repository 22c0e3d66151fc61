"""Costly work on rows that a table keeps in one row group."""

from __future__ import annotations

from pyspark.sql import functions as F

from opinio.operators.features import fit_and_featurize
from opinio.sources.tables import spread


def test_text_work_is_shared_by_tasks(spark, scratch_dir):
    # Made-up reviews in one file, a third of them equal.
    number = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    text = F.concat_ws(" ", *[F.sha2(F.concat(F.lit(str(i)), number.cast("string")), 256) for i in range(4)])
    made = spark.range(60_000).select(number.cast("string").alias("review_id"), text.alias("text"),
                                      F.lit("positive").alias("sentiment"))
    made.coalesce(1).write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    _, featurized, release = fit_and_featurize(stored)
    sizes = [r["count"] for r in featurized.groupBy(F.spark_partition_id()).count().collect()]
    release()
    assert sum(sizes) == 60_000
    assert max(sizes) < 45_000
    assert spread(stored).exceptAll(stored).isEmpty()
    assert spread(stored).collect() == spread(stored).collect()
