"""Bursts and sittings from the landing stream against plain loops, for several ways of cutting the stream.

All feed lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from opinio.streaming import reviewers
from opinio.streaming.feed_stream import FEED_SCHEMA, StreamSource

START = dt.datetime(2026, 3, 1)


def made_up_reviews():
    rng = random.Random(6)
    rows, landed = [], START
    for seq in range(240):
        landed += dt.timedelta(minutes=rng.choice([1, 60, 300, 900]))
        posted = landed - dt.timedelta(hours=rng.choice([0, 1, 5, 300]), seconds=rng.randrange(60))
        again = rows and rng.random() < 0.2
        rows.append({"seq": seq, "landed": landed, "posted": None if seq % 31 == 0 else posted.replace(microsecond=0),
                     "review_id": rng.choice(rows)["review_id"] if again else f"r{seq}",
                     "user_id": rng.choice(["ann", "Ann", "bo", "cy", None]), "business_id": rng.choice(["x", "y", None])})
    # Exactly one gap apart: still the same sitting and the same run.
    day = dt.timedelta(days=1)
    for i, at in enumerate([landed, landed + day / 2, landed + day]):
        rows.append({"seq": 240 + i, "landed": at, "posted": START + i * day, "review_id": f"d{i}", "user_id": "di", "business_id": "x"})
    return rows


def first_lines(rows):
    seen = {}
    for row in rows:
        seen.setdefault(row["review_id"], row)
    return [row for row in seen.values() if row["user_id"] is not None]


def plain_bursts(rows):
    runs, alerts = {}, []
    for row in first_lines(rows):
        run = runs.get(row["user_id"])
        if run is None or row["landed"] - run[-1] > dt.timedelta(hours=12):
            run = runs[row["user_id"]] = []
        run.append(row["landed"])
        if len(run) == 3:
            alerts.append((row["user_id"], run[0], row["landed"], row["seq"]))
    return sorted(alerts)


def plain_sittings(rows):
    found, last = [], {}
    for row in sorted((r for r in first_lines(rows) if r["posted"]), key=lambda r: r["posted"]):
        sitting = last.get(row["user_id"])
        if sitting is None or row["posted"] - sitting[-1]["posted"] > dt.timedelta(hours=24):
            sitting = last[row["user_id"]] = []
            found.append(sitting)
        sitting.append(row)
    return sorted((s[0]["user_id"], s[0]["posted"], s[-1]["posted"], len(s), len({r["business_id"] for r in s} - {None}))
                  for s in found)


def land(spark, rows, folder, name):
    lines = [(r["seq"], "f", r["seq"], r["landed"], json.dumps({
        "review_id": r["review_id"], "user_id": r["user_id"], "business_id": r["business_id"], "stars": 4, "text": "Fine.",
        "date": r["posted"] and r["posted"].strftime("%Y-%m-%d %H:%M:%S")})) for r in rows]
    spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.mark.parametrize("job, plain", [(reviewers.stream_reviewer_bursts, plain_bursts),
                                        (reviewers.stream_reviewer_sessions, plain_sittings)])
def test_same_result_for_any_batches_and_after_a_restart(spark, scratch_dir, job, plain):
    rows = made_up_reviews()
    for cuts in ([0, 243], [0, 100, 243]):
        folder = f"{scratch_dir}/in{len(cuts)}"
        source = StreamSource(folder, max_files_per_trigger=1)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            land(spark, rows[a:b], folder, f"part-{i}")
            got = job(spark, source, f"{scratch_dir}/out{len(cuts)}", f"{scratch_dir}/ckpt{len(cuts)}")
        assert sorted(map(tuple, got.collect())) == plain(rows)


def test_nothing_landed(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    for job in (reviewers.stream_reviewer_bursts, reviewers.stream_reviewer_sessions):
        assert job(spark, StreamSource(f"{scratch_dir}/in"), f"{scratch_dir}/o-{job.__name__}",
                   f"{scratch_dir}/c-{job.__name__}").count() == 0
