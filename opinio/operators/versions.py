"""Review versions: exact repeats, edits and the current row per review id.

The dump holds exact repeats and edited versions of a review under the same
id.  Distinct versions are told apart by a 64-bit hash of the whole row
(``row_key``), so counting them moves only ids and hashes, never the text.
Every aggregation combines map-side: a group of copies holding a large share
of all rows collapses before any shuffle, and no id's rows are gathered
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions import row_key, sentiment


def _versions(records: DataFrame, key: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (key, distinct row): its copy count and the ``carry`` columns."""
    return records.groupBy(key, row_key(*records.columns).alias("_row")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in carry]
    )


def latest_versions(records: DataFrame, key: str = "review_id",
                    order: str = "ingested_at", with_versions: bool = True) -> DataFrame:
    """One current row per key: the row with the latest ``order`` value.

    The latest row is the maximum of a (time, other columns) struct -- copies
    of one row have the same maximum, so they combine map-side.  ``text``
    comes last in the struct: a caller that drops it beforehand gets the same
    values in the other columns, and its scan reads no text.  With
    ``with_versions`` the number of distinct rows of the key is added; rows
    are then combined per distinct row first, in the same scan.
    """
    cols = records.columns
    others = sorted((c for c in cols if c not in (key, order)), key=lambda c: c == "text")
    row = F.struct(order, *others)
    if with_versions:
        distinct = records.groupBy(key, row_key(*cols).alias("_h")).agg(F.max(row).alias("_row"))
        latest = distinct.groupBy(key).agg(F.max("_row").alias("_row"), F.count(F.lit(1)).alias("versions"))
    else:
        latest = records.groupBy(key).agg(F.max(row).alias("_row"))
    extra = ["versions"] if with_versions else []
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols if c != key], *extra).select(*cols, *extra)


def duplicate_report(records: DataFrame) -> DataFrame:
    """Review ids with more than one row: rows, distinct versions, time span, rating change."""
    versions = _versions(records, "review_id", carry=("ingested_at", "stars"))
    return (
        versions.groupBy("review_id")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            (F.count_distinct("stars") > 1).alias("stars_changed"),
        )
        .where(F.col("rows") > 1)
    )


def sentiment_flips(records: DataFrame) -> DataFrame:
    """Reviews whose first and last version differ in sentiment.

    Versions are ordered by ``ingested_at``; ids whose distinct versions
    share an ``ingested_at`` are left out, since their order is unknown.
    """
    versions = _versions(records, "review_id", carry=("ingested_at", "stars"))
    per_id = versions.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("ingested_at").alias("_times"),
        F.min_by("stars", "ingested_at").alias("from_stars"),
        F.max_by("stars", "ingested_at").alias("to_stars"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return (
        per_id.where((F.col("_n") > 1) & (F.col("_n") == F.col("_times")))
        .select(
            "review_id",
            sentiment("from_stars").alias("from_sentiment"),
            sentiment("to_stars").alias("to_sentiment"),
            "from_stars",
            "to_stars",
            "first_ingested_at",
            "last_ingested_at",
        )
        .where(F.col("from_sentiment") != F.col("to_sentiment"))
    )


def version_history(candidates: DataFrame) -> DataFrame:
    """Every version of each review with the period in which it was current.

    ``candidates`` are dated rows (``updated_at``, then ``source_rank`` and
    ``source_seq`` for equal times).  One starts a version unless rating and
    text equal those of the row before it.  ``valid_to`` is the start of the
    next version, null for the last.  Exact copies collapse map-side; the
    windows only look one row back or ahead, so an id with many rows is
    streamed from its sorted run rather than held.
    """
    order = ("updated_at", "source_rank", "source_seq", "stars", "text")
    rows = candidates.select("review_id", *order).distinct()
    by_time = Window.partitionBy("review_id").orderBy(*order)
    before = rows.withColumn("_before", F.lag(F.struct("stars", "text")).over(by_time))
    same = F.col("stars").eqNullSafe(F.col("_before.stars")) & F.col("text").eqNullSafe(F.col("_before.text"))
    starts = before.where(F.col("_before").isNull() | ~same)
    return starts.select(
        "review_id", F.row_number().over(by_time).cast("long").alias("version"), "stars", "text",
        sentiment("stars").alias("sentiment"), F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
    )


def edited_texts(records: DataFrame) -> DataFrame:
    """Ids of reviews whose rows hold at least two different texts; null is a text of its own."""
    digest = F.coalesce(F.sha2("text", 256), F.lit(""))
    return (records.groupBy("review_id").agg(F.min(digest).alias("_a"), F.max(digest).alias("_b"))
            .where("_a < _b").select("review_id"))
