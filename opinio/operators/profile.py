"""Profiles of the review dump: counts, quality, previews and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions import is_blank, sentiment, shorten, tokenize, valid_rating


def review_count(records: DataFrame) -> DataFrame:
    """Rows (repeats and versions included) and distinct non-null review ids."""
    return records.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("review_id").alias("distinct_reviews"),
    )


def _invalid(name: str, dtype: str):
    c = F.col(name)
    if name == "stars":
        return F.isnan(c) | ~valid_rating(c)
    if name == "text":
        return is_blank(c)
    if name in ("useful", "funny", "cool"):
        return c < 0
    return F.lit(False)


def data_quality_profile(records: DataFrame) -> DataFrame:
    """Per column: rows, nulls, invalid values and distinct non-null values.

    One aggregation pass computes every figure; Catalyst plans the distinct
    counts together with an Expand, then the wide row is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, dtype in records.dtypes:
        c = F.col(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__nulls"),
            F.count_if(c.isNotNull() & _invalid(name, dtype)).alias(f"{name}__invalid"),
            # Texts are told apart by digest, so the shuffle moves no whole text.
            F.count_distinct(F.sha2(c, 256) if name == "text" else c).alias(f"{name}__distinct"),
        ]
    wide = records.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__nulls").alias("nulls"),
            F.col(f"{name}__invalid").alias("invalid"),
            F.col(f"{name}__distinct").alias("distinct"),
        )
        for name in records.columns
    ]
    return wide.select("rows", F.explode(F.array(*per_column)).alias("c")).select(
        "c.column_name", "rows", "c.nulls", "c.invalid", "c.distinct"
    )


def ordered_head(processed: DataFrame, n: int | None,
                 order: tuple[str, ...] = ("review_id", "ingested_at")) -> DataFrame:
    """The first ``n`` rows by the given keys (all rows when ``n`` is None).

    ``orderBy(...).limit(n)`` plans a distributed top-k: each task keeps its
    own best ``n`` and only those meet in the final merge.
    """
    ordered = processed.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def preview(processed: DataFrame, n: int = 10, width: int = 60) -> DataFrame:
    """First ``n`` processed reviews with long clean_text cut to ``width``."""
    head = ordered_head(processed, n)
    return head.select("review_id", "stars", "sentiment",
                       shorten("clean_text", width).alias("clean_text"))


def text_length_by_sentiment(records: DataFrame) -> DataFrame:
    """Per sentiment: rows, null texts and character and token length statistics."""
    df = records.select(
        sentiment("stars").alias("sentiment"),
        "text",
        F.char_length("text").alias("_chars"),
        F.size(tokenize("text")).alias("_tokens"),
    )
    has_text = F.col("text").isNotNull()
    return df.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(~has_text).alias("null_texts"),
        F.min("_chars").cast("long").alias("min_chars"),
        F.max("_chars").cast("long").alias("max_chars"),
        F.avg("_chars").alias("avg_chars"),
        F.avg(F.when(has_text, F.col("_tokens"))).alias("avg_tokens"),
    )
