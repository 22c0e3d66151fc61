"""Queries about reviewers: how far to trust them, how many there were, and what to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.functions import sentiment, split_side
from opinio.operators import daily_reviewers, recommend, trust
from opinio.plans.reviews import current_reviews
from opinio.plans.training import input_fingerprint
from opinio.session import output_path
from opinio.sources import versioned
from opinio.sources.tables import REVIEW_RECORDS, businesses, review_records, table_path


def reviewer_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliable each reviewer's ratings are, judged by other reliable reviewers."""
    return trust.reviewer_trust(current_reviews(spark, data_dir, with_text=False))


def distinct_reviewers_any_period(spark: SparkSession, data_dir: str, periods=None) -> DataFrame:
    """Distinct reviewers per period, by default of every twelve months, from sketches stored once per state of the dump."""
    path = output_path(spark, "daily_reviewers", input_fingerprint(spark, table_path(data_dir, REVIEW_RECORDS)))
    if not versioned.path_exists(spark, f"{path}/_SUCCESS"):
        daily_reviewers.daily_sketches(review_records(spark, data_dir)).write.mode("overwrite").parquet(path)
    sketches = spark.read.parquet(path)
    return daily_reviewers.distinct_reviewers(
        sketches, daily_reviewers.years_by_month(sketches) if periods is None else periods)


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten open businesses for each reviewer, learned from the training side of the split."""
    current = current_reviews(spark, data_dir, with_text=False).where(split_side("review_id") == "train")
    reviews = current.select("user_id", "business_id", (sentiment("stars") == "positive").alias("liked"))
    return recommend.recommend(reviews, businesses(spark, data_dir))
