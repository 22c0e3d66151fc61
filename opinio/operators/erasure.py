"""Everything that users wrote, found through their ids and those of their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.sources.feed import parse_lines


def wrote(user_ids: list[str]) -> Column:
    """Whether a row carries one of the user ids."""
    return F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))


def most_active_user(records: DataFrame) -> list[str]:
    """The user with the most rows, the smallest id on a tie; empty without any user."""
    counts = records.where("user_id IS NOT NULL").groupBy("user_id").count()
    return [r["user_id"] for r in counts.orderBy(F.desc("count"), "user_id").limit(1).collect()]


def review_ids_of(records: DataFrame, feed: DataFrame, user_ids: list[str]) -> DataFrame:
    """Ids of the reviews that any row or accepted feed line ascribes to one of the users."""
    landed = parse_lines(feed).where(F.col("status") == "accepted")
    return records.where(wrote(user_ids)).select("review_id").union(
        landed.where(wrote(user_ids)).select("review_id")).where("review_id IS NOT NULL").distinct()


def without_reviews(rows: DataFrame, review_ids: DataFrame) -> DataFrame:
    return rows.join(review_ids, "review_id", "left_anti").select(*rows.columns)


def without_lines(feed: DataFrame, review_ids: DataFrame, user_ids: list[str]) -> DataFrame:
    """Feed lines that neither belong to the users nor name them or their reviews.

    An accepted line is judged by its fields.  Any other line may be broken
    anywhere, so it goes if one of the ids stands between two double quotes.
    What happens to a line depends on its text alone, hence the join by digest.
    """
    parsed = parse_lines(feed)
    quoted = F.split("line", '"')
    named = F.when(F.col("status") == "accepted", F.array("review_id", "user_id")).otherwise(
        F.slice(quoted, 2, F.greatest(F.size(quoted) - 2, F.lit(0))))
    names = parsed.select(F.sha2("line", 256).alias("digest"), F.explode_outer(named).alias("name"))
    erased = names.where(F.col("name").isin(user_ids)).select("digest").union(
        names.join(review_ids, F.col("name") == F.col("review_id"), "left_semi").select("digest")).distinct()
    return feed.withColumn("digest", F.sha2("line", 256)).join(erased, "digest", "left_anti").select(*feed.columns)
