"""Joins over time against reference SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from opinio.operators.temporal import join_period, totals_before
from opinio.plans import timeline
from opinio.plans.feed import review_history
from tests.compare import assert_same, duck

DAY0 = dt.datetime(2026, 1, 1)


def test_predictions_meet_the_version_in_force(spark, sf001, scratch_dir):
    history = review_history(spark, sf001, f"{scratch_dir}/history")
    assert dict(history.dtypes)["version"] == "bigint"
    con = duck(sf001)
    con.execute(f"CREATE VIEW review_history AS SELECT * FROM read_parquet('{scratch_dir}/history/*.parquet')")
    assert_same(timeline.scored_review_version(spark, sf001), con, timeline.SCORED_REVIEW_VERSION_SQL)


def test_periods_over_many_buckets(spark):
    rng = random.Random(2)
    at = lambda: DAY0 + dt.timedelta(seconds=rng.randrange(400 * 86400))
    periods = []
    for key in range(6):
        edges = sorted({at() for _ in range(key * 3)})
        periods += [(key, i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:] + [None]))]
    events = [(rng.randrange(7), at()) for _ in range(300)] + [(1, None), (None, at()), (5, periods[-1][2])]
    want = [(k, t, next((v for key, v, a, b in periods if key == k and t and a <= t and (b is None or t < b)), None))
            for k, t in events]
    got = join_period(spark.createDataFrame(events, "id int, at timestamp"),
                      spark.createDataFrame(periods, "id int, version int, since timestamp, until timestamp"),
                      ["id"], "at", "since", "until", bucket_days=7)
    assert sorted(map(repr, ((r.id, r.at, r.version) for r in got.collect()))) == sorted(map(repr, want))


def test_totals_leave_out_the_same_second_and_null(spark):
    second = lambda n: None if n is None else DAY0 + dt.timedelta(seconds=n)
    rows = [("a", 0, 5.0), ("a", 0, 4.0), ("a", 1, None), ("a", 90_000, 3.0), ("a", 90_001, 1.0), ("a", None, 2.0), ("b", 5, 1.0)]
    data = spark.createDataFrame([(k, second(t), v) for k, t, v in rows], "k string, at timestamp, v double")
    got = totals_before(data, "k", "at", F.col("v")).collect()
    assert sorted(((r.k, r.v or 0.0, r.earlier_count, r.earlier_sum) for r in got)) == [
        ("a", 0.0, 2, 9.0), ("a", 1.0, 3, 12.0), ("a", 2.0, 0, 0.0), ("a", 3.0, 2, 9.0), ("a", 4.0, 0, 0.0),
        ("a", 5.0, 0, 0.0), ("b", 1.0, 0, 0.0)]


def test_empty_tables(spark):
    events = spark.createDataFrame([], "id int, at timestamp")
    periods = spark.createDataFrame([], "id int, since timestamp, until timestamp")
    assert join_period(events, periods, ["id"], "at", "since", "until").count() == 0
    assert totals_before(events, "id", "at", F.lit(1.0)).count() == 0
