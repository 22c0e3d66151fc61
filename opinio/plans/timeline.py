"""Queries that set predictions and reviews against what was known at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.sentiment import class_name, valid_rating
from opinio.operators.temporal import join_period, totals_before
from opinio.plans.feed import review_history
from opinio.plans.reviews import CURRENT_ROWS_SQL, current_reviews
from opinio.plans.scores import scores


def scored_versions(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Every prediction with the version of its review that was in force when it was scored."""
    versions = history.select("review_id", "version", "sentiment", "valid_from", "valid_to")
    found = join_period(predictions.select("run_id", "model", "review_id", "scored_at", "label"), versions,
                        ["review_id"], "scored_at", "valid_from", "valid_to")
    in_force = F.col("version").isNotNull()
    return found.select(
        "run_id", "model", "review_id", "scored_at", "version", "sentiment",
        F.when(in_force, F.coalesce(F.col("sentiment") == class_name("label"), F.lit(False))).alias("label_matches"),
        F.when(in_force, F.col("valid_to").isNotNull()).alias("superseded"))


def scored_review_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which version of a review each stored prediction saw, and whether its label still fits."""
    return scored_versions(scores(spark, data_dir), review_history(spark, data_dir))


def ratings_before(reviews: DataFrame) -> DataFrame:
    """Every review with the number and mean of its business's valid ratings posted strictly before it."""
    valid = valid_rating("stars")
    mean = F.when(F.col("earlier_count") > 0, F.col("earlier_sum") / F.col("earlier_count"))
    known = totals_before(reviews.select("review_id", "business_id", "posted_at", "stars"), "business_id", "posted_at",
                          F.when(valid, F.col("stars")))
    return known.select("review_id", "business_id", "posted_at", "stars", F.col("earlier_count").alias("earlier_reviews"),
                        mean.alias("earlier_avg_stars"), F.when(valid, F.col("stars") - mean).alias("rating_gap"))


def rating_when_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating that a business had just before each of its current reviews was posted."""
    return ratings_before(current_reviews(spark, data_dir, with_text=False))


# Reference SQL (DuckDB dialect).  The first reads review_history as a table next to model_scores.

SCORED_REVIEW_VERSION_SQL = """
SELECT run_id, model, s.review_id, scored_at, version, sentiment,
       sentiment = ['positive', 'negative', 'neutral'][label::INT + 1] AS label_matches,
       CASE WHEN version IS NOT NULL THEN valid_to IS NOT NULL END AS superseded
FROM (SELECT DISTINCT ON (run_id, model, review_id) * FROM model_scores) s
LEFT JOIN review_history h ON h.review_id = s.review_id AND valid_from <= scored_at
  AND (valid_to IS NULL OR valid_to > scored_at)
"""

RATING_WHEN_POSTED_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
known AS (
  SELECT *, stars IN (1, 2, 3, 4, 5) AS valid,
         count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) OVER w AS earlier_reviews,
         avg(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) OVER w AS earlier_avg_stars
  FROM cur
  WINDOW w AS (PARTITION BY business_id ORDER BY posted_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT review_id, business_id, posted_at, stars, earlier_reviews, earlier_avg_stars,
       CASE WHEN valid THEN stars - earlier_avg_stars END AS rating_gap
FROM known
"""
