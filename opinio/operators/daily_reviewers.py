"""Distinct reviewers of any period, from one stored sketch per day.

Sketches of several days merge into the sketch of all their users together, so a
user who wrote on many days counts once and no review is read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.time import utc_date

# 2**14 registers: a standard error below 1%, in at most 16 kB a day.
SKETCH_BITS = 14


def daily_sketches(reviews: DataFrame) -> DataFrame:
    """One row per UTC posting day: ``day`` and the ``sketch`` of its users; rows without user or time are left out."""
    known = reviews.where(F.col("user_id").isNotNull() & F.col("posted_at").isNotNull())
    return known.groupBy(utc_date("posted_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("sketch"))


def years_by_month(days: DataFrame) -> DataFrame:
    """For every calendar month with a ``day``, the twelve months that end with it: first_day, last_day."""
    month = F.trunc("day", "month")
    return days.select(month.alias("_month")).distinct().select(
        F.add_months("_month", -11).alias("first_day"), F.last_day("_month").alias("last_day"))


def distinct_reviewers(sketches: DataFrame, periods: DataFrame | Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """The estimated number of users who wrote between ``first_day`` and ``last_day``, both included."""
    if not isinstance(periods, DataFrame):
        periods = sketches.sparkSession.createDataFrame(list(periods), "first_day date, last_day date")
    asked = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return (asked.join(sketches, "day", "left").groupBy("first_day", "last_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("_found"), F.count("sketch").alias("_days"))
            .select("first_day", "last_day", F.when(F.col("_days") > 0, F.col("_found")).otherwise(0).cast("long").alias("reviewers")))
