"""Joins over time: rows with the period they fall in, and running totals just before each row.

Both spread one busy key over many tasks by cutting time into ranges, so no
task sorts or holds everything that ever happened to a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def join_period(events: DataFrame, periods: DataFrame, keys: Sequence[str], at: str,
                start: str, end: str, bucket_days: int = 30) -> DataFrame:
    """Every event with the period of the same ``keys`` that it falls in: ``start <= at < end``.

    An open period has a null ``end``.  A period is listed in each time bucket
    that it touches up to the last event, so events and periods meet by equality
    of key and bucket, and an event finds a period at most once.  Events outside
    all periods stay, with nulls.  An event without time matches nothing.
    Periods of one key that overlap each give a row.
    """
    width = bucket_days * DAY
    bucket = lambda time: F.floor(F.unix_timestamp(time) / width)
    last = events.agg(bucket(F.max(at)).alias("_last"))
    until = F.least(F.coalesce(bucket(F.col(end)), F.col("_last")), F.col("_last"))
    listed = (periods.crossJoin(F.broadcast(last))
              .where(bucket(F.col(start)) <= F.col("_last"))
              .withColumn("_bucket", F.explode(F.sequence(bucket(F.col(start)), F.greatest(until, bucket(F.col(start))))))
              .drop("_last"))
    p = listed.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in listed.columns if c not in keys])
    e = events.withColumn("_at", bucket(F.col(at)))
    inside = (F.col("_at") == F.col("_bucket")) & (F.col(start) <= F.col(at)) & (
        F.col(end).isNull() | (F.col(at) < F.col(end)))
    for k in keys:
        inside = inside & (F.col(k) == F.col(f"_key_{k}"))
    return e.join(p, inside, "left").drop("_at", "_bucket", *[f"_key_{k}" for k in keys])


def totals_before(rows: DataFrame, key: str, at: str, value: Column) -> DataFrame:
    """Add ``earlier_count`` and ``earlier_sum`` of ``value`` over the rows of the same key strictly before ``at``.

    Null values don't count.  Rows of one instant don't count for one another,
    and a row without time has no earlier ones and counts for none.  Totals run
    inside each (key, day); what the days before add comes from one row per key
    and day.
    """
    seconds = F.unix_timestamp(at)
    timed = rows.withColumn("_at", seconds).withColumn("_day", F.floor(seconds / DAY)).withColumn(
        "_value", F.when(F.col("_at").isNotNull(), value.cast("double")))
    daily = timed.groupBy(key, "_day").agg(F.count("_value").alias("_n"), F.sum("_value").alias("_sum"))
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select(F.col(key).alias("_key"), F.col("_day").alias("_carried_day"),
                           F.sum("_n").over(days_before).alias("_n_before"),
                           F.sum("_sum").over(days_before).alias("_sum_before"))
    same_day = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    running = (timed.withColumn("_n_today", F.count("_value").over(same_day))
               .withColumn("_sum_today", F.sum("_value").over(same_day)))
    known = F.col("_at").isNotNull()
    total = lambda a, b: F.when(known, F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).otherwise(F.lit(0))
    return (running.join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_carried_day")), "left")
            .withColumn("earlier_count", total(F.col("_n_before"), F.col("_n_today")).cast("long"))
            .withColumn("earlier_sum", total(F.col("_sum_before"), F.col("_sum_today")))
            .select(*rows.columns, "earlier_count", "earlier_sum"))
