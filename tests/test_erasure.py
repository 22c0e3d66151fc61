"""Erasing a user's data, on rows and lines made up for the test."""

from __future__ import annotations

import json

from opinio.operators.erasure import without_lines
from opinio.plans import erasure
from opinio.sources.tables import REVIEW_FEED, model_scores, review_feed, review_records


def line(review, user, **more):
    return json.dumps({"review_id": review, "user_id": user, "business_id": "b", "stars": 4.0, "useful": 0, "funny": 0,
                       "cool": 0, "text": "fine", "date": "2026-03-01 10:00:00"} | more)


def test_lines_of_a_user(spark):
    ours = [line("r1", None), line("r9", "ann"), line("r9", "ann")[:-5], '{"x": "r1", ', '"ann"', '{"review_id": "ann"'[:-1] + '",']
    others = [line("r2", "bob", text='I am "ann" and r1'), line("R1", "bob"), line("r2", "ANN"), '{"x": "ann', "ann", "", '"r1 "', '{"y": "r22", ', None]
    feed = spark.createDataFrame(list(enumerate(ours + others + others)), "feed_seq long, line string")
    reviews = spark.createDataFrame([("r1",), ("r9",)], "review_id string")
    kept = without_lines(feed, reviews, ["ann"])
    assert kept.columns == feed.columns
    assert sorted(r.feed_seq for r in kept.collect()) == list(range(len(ours), len(ours) + 2 * len(others)))


def test_nothing_is_left_to_erase(spark, sf0001, scratch_dir):
    records = review_records(spark, sf0001).collect()
    count = {}
    for r in records:
        count[r.user_id] = count.get(r.user_id, 0) + (r.user_id is not None)
    user = min(count, key=lambda u: (-count[u], u or ""))
    got = {r.table_name: r for r in erasure.erase_reviewer(spark, sf0001, root=scratch_dir).collect()}
    theirs = {r.review_id for r in records if r.user_id == user}
    theirs |= {json.loads(r.line)["review_id"] for r in review_feed(spark, sf0001).collect()
               if f'"{user}"' in r.line and r.line.strip().endswith("}") and not r.line.strip().endswith(",}")}
    assert got["review_records"].erased == sum(r.review_id in theirs for r in records) > 0
    assert got["model_scores"].erased == sum(r.review_id in theirs for r in model_scores(spark, sf0001).collect())
    assert all(r.erased + r.kept == r.rows_before for r in got.values())
    left = "\n".join(r.line for r in spark.read.parquet(f"{scratch_dir}/{REVIEW_FEED}").collect())
    assert not any(f'"{name}"' in left for name in theirs | {user})
    assert spark.read.parquet(f"{scratch_dir}/processed").count() == got["review_records"].kept


def test_no_users_at_all(spark, sf0001, scratch_dir):
    assert all(r.erased == 0 for r in erasure.erase_reviewer(spark, sf0001, ["nobody"], scratch_dir).collect())
