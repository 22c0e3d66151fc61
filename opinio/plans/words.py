"""Queries over the words of reviews: ranked search and typical phrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opinio.operators import word_index
from opinio.plans.reviews import current_reviews
from opinio.plans.training import input_fingerprint
from opinio.session import output_path
from opinio.sources import versioned
from opinio.sources.tables import REVIEW_RECORDS, table_path

SEARCHES = ("rude server", "cold noodles", "Crème brûlée!")


def review_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, top: int = 10) -> DataFrame:
    """The reviews that match each search best, from an index that is stored once per state of the dump."""
    path = output_path(spark, "word_index", input_fingerprint(spark, table_path(data_dir, REVIEW_RECORDS)))
    if not versioned.path_exists(spark, f"{path}/totals/_SUCCESS"):
        word_index.write_index(current_reviews(spark, data_dir), path)
    return word_index.search_index(spark, path, searches, top)


def sentiment_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-word phrases most typical of each sentiment class."""
    return word_index.typical_phrases(current_reviews(spark, data_dir))
