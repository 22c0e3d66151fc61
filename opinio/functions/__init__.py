"""Column-level building blocks; each returns a ``pyspark.sql.Column``."""

from opinio.functions.keys import row_key, split_bucket, split_side, uniform_fraction
from opinio.functions.sentiment import (
    CLASS_NAMES,
    FIXED_LABELS,
    sentiment,
    sentiment_strict,
    valid_rating,
)
from opinio.functions.text import (
    WHITESPACE_CLASS,
    clean_text,
    is_blank,
    shorten,
    thousands,
    tokenize,
)

__all__ = [
    "CLASS_NAMES",
    "FIXED_LABELS",
    "WHITESPACE_CLASS",
    "clean_text",
    "is_blank",
    "row_key",
    "sentiment",
    "sentiment_strict",
    "shorten",
    "split_bucket",
    "split_side",
    "thousands",
    "tokenize",
    "uniform_fraction",
    "valid_rating",
]
