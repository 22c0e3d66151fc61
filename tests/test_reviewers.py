"""Reviewer trust and distinct reviewers against plain Python, on reviews made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from opinio.operators.daily_reviewers import daily_sketches, distinct_reviewers, years_by_month
from opinio.operators.trust import reviewer_trust

RATINGS = "user_id string, business_id string, stars double"


def plain_trust(rows):
    stars = {}
    for user, business, value in rows:
        if user is not None and value in (1, 2, 3, 4, 5):
            stars.setdefault((business, user), []).append(value)
    ratings = {k: sum(v) / len(v) for k, v in stars.items()}
    raters = {}
    for business, user in ratings:
        raters.setdefault(business, []).append(user)
    ratings = {k: v for k, v in ratings.items() if len(raters[k[0]]) > 1}
    trust = {user: 1.0 for _, user in ratings}
    for _ in range(500):
        gaps = {user: [] for user in trust}
        for (business, user), own in ratings.items():
            others = [(trust[u], ratings[business, u]) for u in raters[business] if u != user]
            gaps[user].append(abs(own - sum(t * r for t, r in others) / sum(t for t, _ in others)))
        trust = {user: 1 / (1 + sum(g) / len(g)) for user, g in gaps.items()}
    return {user: (len(gaps[user]), t) for user, t in trust.items()}


def test_trust_settles_at_the_plain_limit(spark):
    rng = random.Random(4)
    rows = [(rng.choice([f"u{i}" for i in range(40)] + [None]), rng.choice(["hot"] * 10 + [f"b{i}" for i in range(30)]),
             rng.choice([1.0, 3.0, 4.0, 4.0, 5.0, 5.0, 2.5, None])) for _ in range(500)]
    rows += [("alone", "only", 5.0), ("u1", "only2", 1.0), ("U1", "hot", 1.0)]
    got = {r.user_id: (r.businesses, r.trust) for r in reviewer_trust(spark.createDataFrame(rows, RATINGS)).collect()}
    want = plain_trust(rows)
    assert got.keys() == want.keys() and "alone" not in got
    for user, (businesses, trust) in want.items():
        assert got[user] == (businesses, pytest.approx(trust, rel=1e-5)) and 0.2 <= trust <= 1


def test_periods_are_answered_from_daily_sketches(spark):
    rng = random.Random(9)
    first = dt.datetime(2024, 1, 1)
    rows = [(rng.choice([None, *(f"u{i}" for i in range(900))]), first + dt.timedelta(minutes=rng.randrange(500 * 1440)))
            for _ in range(4000)]
    rows += rows[:500] + [("late", dt.datetime(2026, 5, 31, 23, 59, 59)), ("LATE", dt.datetime(2026, 5, 31)), ("u1", None)]
    reviews = spark.createDataFrame(rows, "user_id string, posted_at timestamp")
    sketches = daily_sketches(reviews).checkpoint()
    day = lambda *d: dt.date(*d)
    asked = [(day(2024, 1, 1), day(2026, 12, 31)), (day(2024, 3, 5), day(2024, 3, 5)), (day(2026, 5, 1), day(2026, 5, 31)),
             (day(2030, 1, 1), day(2030, 1, 2)), (day(2024, 2, 1), day(2024, 4, 30))]
    got = {(r.first_day, r.last_day): r.reviewers for r in distinct_reviewers(sketches, asked).collect()}
    assert got.keys() == set(asked)
    for (a, b), found in got.items():
        exact = len({u for u, t in rows if u is not None and t is not None and a <= t.date() <= b})
        assert abs(found - exact) <= (0.05 * exact if exact >= 20 else min(exact, 1))

    months = {r.first_day: r.last_day for r in years_by_month(sketches).collect()}
    assert months[day(2025, 6, 1)] == day(2026, 5, 31) and months[day(2023, 2, 1)] == day(2024, 1, 31)
    assert len(months) == len({(t.year, t.month) for u, t in rows if u is not None and t is not None})


def test_no_reviews(spark):
    assert reviewer_trust(spark.createDataFrame([], RATINGS)).count() == 0
    sketches = daily_sketches(spark.createDataFrame([], "user_id string, posted_at timestamp"))
    assert distinct_reviewers(sketches, years_by_month(sketches)).count() == 0
