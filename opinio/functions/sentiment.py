"""Star rating to sentiment class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment class names, and the fixed class coding used by stored model
# scores: positive 0, negative 1, neutral 2.
CLASS_NAMES = ("positive", "negative", "neutral")
FIXED_LABELS = {name: float(i) for i, name in enumerate(CLASS_NAMES)}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment(stars: Column | str = "stars") -> Column:
    """Sentiment as the preparation step derives it.

    At least 4 is ``positive`` (NaN too, since Spark orders NaN above every
    number), exactly 3 is ``neutral`` and everything else, null and
    off-scale values such as 2.5 or 3.5 included, is ``negative``.
    """
    s = _col(stars)
    return (
        F.when(s >= 4, F.lit("positive"))
        .when(s == 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def sentiment_strict(stars: Column | str = "stars") -> Column:
    """Sentiment only where the documented rating rule applies, else null.

    ``>= 4`` (not NaN) is positive, ``== 3`` neutral, ``<= 2`` negative;
    null, NaN and values strictly between 2 and 3 or 3 and 4 give null.
    """
    s = _col(stars)
    return (
        F.when(F.isnan(s), F.lit(None).cast("string"))
        .when(s >= 4, F.lit("positive"))
        .when(s == 3, F.lit("neutral"))
        .when(s <= 2, F.lit("negative"))
    )


def valid_rating(stars: Column | str = "stars") -> Column:
    """True when the rating is one of the whole stars 1 to 5."""
    return _col(stars).isin(1.0, 2.0, 3.0, 4.0, 5.0)


def class_name(label: Column | str) -> Column:
    """Name of a fixed class index (0 positive, 1 negative, 2 neutral)."""
    c = _col(label)
    expr = F.when(c == 0, F.lit(CLASS_NAMES[0]))
    for i, name in enumerate(CLASS_NAMES[1:], start=1):
        expr = expr.when(c == i, F.lit(name))
    return expr
