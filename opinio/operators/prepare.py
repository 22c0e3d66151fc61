"""Preparation: project reviews, derive sentiment and clean the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions import clean_text, sentiment, sentiment_strict
from opinio.sources.tables import REVIEW_COLUMNS

PROCESSED_COLUMNS = (*REVIEW_COLUMNS, "sentiment", "clean_text")


def project_reviews(df: DataFrame) -> DataFrame:
    """Keep the four review columns the sentiment work uses."""
    return df.select(*REVIEW_COLUMNS)


def with_sentiment(df: DataFrame, strict: bool = False, stars: str = "stars") -> DataFrame:
    rule = sentiment_strict if strict else sentiment
    return df.withColumn("sentiment", rule(stars))


def prepare(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed reviews: the four review columns plus sentiment and clean_text.

    Every input row is kept.  ``keep`` names extra input columns to carry
    along in front (such as ``feed_seq``).
    """
    return df.select(
        *keep,
        *REVIEW_COLUMNS,
        sentiment("stars").alias("sentiment"),
        clean_text("text").alias("clean_text"),
    )


def sentiment_distribution(processed: DataFrame) -> DataFrame:
    """Reviews per sentiment class; a class with no rows has no row."""
    return processed.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"))


def stars_distribution(processed: DataFrame) -> DataFrame:
    """Reviews per star value, null first and NaN last."""
    return (
        processed.groupBy("stars")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy(F.col("stars").asc_nulls_first())
    )
