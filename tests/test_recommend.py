"""Recommendations, on tastes made up for the test."""

from __future__ import annotations

import random

from opinio.operators.recommend import recommend

REVIEWS = "user_id string, business_id string, liked boolean"
BUSINESSES = "business_id string, city string, categories string, is_open long"


def test_users_get_unseen_open_businesses_of_their_taste(spark):
    rng = random.Random(3)
    places = [(f"{kind}{i}", "Town", kind, int(i != 0)) for kind in ("tea", "cars") for i in range(30)]
    rows = [(f"{kind}-fan{u}", f"{kind}{rng.randrange(30)}", rng.random() < 0.8)
            for kind in ("tea", "cars") for u in range(60) for _ in range(6)]
    rows += [("tea-fan0", f"tea{i}", i % 2 == 0) for i in range(25)] + [(None, "tea1", True), ("grump", "tea2", False),
             ("tea-fan1", "unlisted", True), ("tea-fan1", None, True)]
    businesses = spark.createDataFrame(places + [("unliked", None, None, 1)], BUSINESSES)
    got = recommend(spark.createDataFrame(rows, REVIEWS), businesses).collect()
    liked = {b for u, b, like in rows if like and u is not None}
    candidates = {b for b, _, _, is_open in places if is_open} & liked
    seen = {(u, b) for u, b, _ in rows}
    by_user = {}
    for r in sorted(got, key=lambda r: r.rank):
        by_user.setdefault(r.user_id, []).append(r)
    assert by_user.keys() == {u for u, _, like in rows if like and u is not None}
    for user, given in by_user.items():
        offered = [r.business_id for r in given]
        assert [r.rank for r in given] == list(range(1, len(given) + 1)) and len(set(offered)) == len(given)
        assert len(given) == min(10, sum((user, b) not in seen for b in candidates))
        assert all(b in candidates and (user, b) not in seen for b in offered)
        assert all(a.score >= b.score for a, b in zip(given, given[1:]))
    matching = [r.business_id.startswith(r.user_id.split("-")[0]) for r in got if r.user_id != "tea-fan0"]
    assert sum(matching) > 0.9 * len(matching)


def test_no_likes(spark):
    businesses = spark.createDataFrame([("b", "Town", "tea", 1)], BUSINESSES)
    assert recommend(spark.createDataFrame([], REVIEWS), businesses).count() == 0
    assert recommend(spark.createDataFrame([("u", "b", False)], REVIEWS), businesses).count() == 0
