"""Approximate and sampled summaries.

Sketches keep memory per group bounded: HyperLogLog++ for distinct counts
and Greenwald-Khanna summaries for quantiles, both merged map-side by
Spark's partial aggregation.  Where an exact answer costs the same single
combining pass (token counts, hour shares), the exact figure is returned,
which is inside any stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions import sentiment, uniform_fraction
from opinio.functions.time import utc_hour_of_day


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01,
                            name: str = "approx") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key`` (never 0 for a present key)."""
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.greatest(F.approx_count_distinct(value, rsd), F.lit(1)).alias(name))
    )


def approx_length_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile text length per sentiment (rank error ~1/accuracy)."""
    df = records.where(F.col("text").isNotNull()).select(
        sentiment("stars").alias("sentiment"), F.char_length("text").alias("_len")
    )
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q")).select(
        "sentiment", "reviews",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def heavy_hitters(tokens: DataFrame, min_share: float = 0.005,
                  tokens_col: str = "filtered_words") -> DataFrame:
    """Non-empty tokens making up at least ``min_share`` of all non-empty tokens.

    Token counts combine map-side; the total is a scalar subquery.
    """
    exploded = tokens.select(F.explode_outer(tokens_col).alias("token")).where(F.col("token") != "")
    counts = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= total * min_share)


def approx_vocabulary(tokens: DataFrame, rsd: float = 0.01,
                      tokens_col: str = "filtered_words") -> DataFrame:
    """Estimated distinct non-empty tokens per sentiment and overall (``all``).

    A rollup evaluates both levels from one HLL++ sketch pass.
    """
    exploded = tokens.select("sentiment", F.explode_outer(tokens_col).alias("token")).where(
        F.col("token") != ""
    )
    return (
        exploded.rollup("sentiment")
        .agg(F.approx_count_distinct("token", rsd).alias("distinct_tokens"),
             F.grouping("sentiment").alias("_g"))
        .select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("sentiment")).alias("sentiment"),
                "distinct_tokens")
    )


def stratified_sample(df: DataFrame, fractions: dict[str, float], seed: int = 42,
                      key: str = "review_id", stratum: str = "sentiment") -> DataFrame:
    """Keep each row independently with its stratum's fraction.

    The coin is a hash of (seed, key), so the sample depends only on the
    rows, not on partitioning or order.
    """
    frac = F.lit(0.0)
    for name, f in fractions.items():
        frac = F.when(F.col(stratum) == name, F.lit(float(f))).otherwise(frac)
    return df.where(uniform_fraction(key, seed) < frac)


def posting_hour_profile(records: DataFrame) -> DataFrame:
    """Share of rows per UTC hour of day and sentiment (exact shares)."""
    counts = records.groupBy(
        utc_hour_of_day("posted_at").cast("int").alias("hour_of_day"),
        sentiment("stars").alias("sentiment"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    total = records.select(F.count(F.lit(1))).scalar()
    return counts.select("hour_of_day", "sentiment", (F.col("_n") / total).alias("share"))
