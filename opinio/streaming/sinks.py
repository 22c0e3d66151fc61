"""Idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.sources import versioned

BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch's rows to its own folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_appended(spark: SparkSession, root: str, schema=None, below: int | None = None) -> DataFrame | None:
    """All appended batches, or those before ``below``, as one table (without the batch column).

    When nothing was appended yet, an empty table of ``schema`` (or None
    when no schema is given).
    """
    if not versioned.path_exists(spark, root):
        return None if schema is None else spark.createDataFrame([], schema)
    batches = spark.read.parquet(root)
    if below is not None:
        batches = batches.where(F.col(BATCH_COLUMN) < below)
    return batches.drop(BATCH_COLUMN)


def replace_keys(previous: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``previous`` whose keys are not updated, plus all updates."""
    if previous is None:
        return updates
    kept = previous.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates)


def add_counts(previous: DataFrame | None, delta: DataFrame, keys: Sequence[str],
               sums: Sequence[str], maxes: Sequence[str] = ()) -> DataFrame:
    """Merge additive counters: sums add up and maxima take the larger value."""
    if previous is None:
        return delta
    both = previous.unionByName(delta)
    return both.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in sums],
        *[F.max(c).alias(c) for c in maxes],
    )


def versioned_merge(root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
                    ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch into a versioned table.

    Version ``batch_id`` is built from the latest version below it, so a
    replayed batch rebuilds the same version instead of merging twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            previous = versioned.read_latest(spark, root, below=batch_id)
            versioned.write_version(merge(previous, batch), root, batch_id)
        finally:
            batch.unpersist()

    return write


def read_versioned(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version, or an empty table of ``schema`` (None without one)."""
    table = versioned.read_latest(spark, root)
    if table is None and schema is not None:
        return spark.createDataFrame([], schema)
    return table
