"""Nearest neighbours against all distances, on places made up for the test."""

from __future__ import annotations

import math
import random

from opinio.operators.nearby import nearest_neighbours

PLACES = "id string, latitude double, longitude double, size int"


def km(a, b):
    p, q = (tuple(map(math.radians, x[1:3])) for x in (a, b))
    half = math.sin((q[0] - p[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((q[1] - p[1]) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(1, half))), 3)


def test_neighbours_everywhere(spark):
    rng = random.Random(5)
    rows = [(f"town{i}", 48 + rng.random() / 50, 2 + rng.random() / 50, i) for i in range(60)]
    rows += [(f"mall{i}", 48.01, 2.01, i) for i in range(30)]
    rows += [("fiji-east", -17.0, 179.99, 1), ("fiji-west", -17.0, -179.99, 2), ("pole0", 89.99, 0.0, 3), ("pole1", 89.99, 180.0, 4),
             ("island", -54.4, 3.4, 5), ("line", 0.0, 180.0, 6), ("line2", 0.0, -180.0, 7)]
    off = [("off", 91.0, 0.0, 1), ("off2", 0.0, -181.0, 1), ("none", None, 1.0, 1), ("nan", float("nan"), 1.0, 1)]
    want = []
    for a in rows:
        near = sorted((km(a, b), b[0], b[3]) for b in rows if b is not a)[:5]
        want += [(a[0], i, b, d, a[3], size) for i, (d, b, size) in enumerate(near, 1)]
    got = nearest_neighbours(spark.createDataFrame(rows + off, PLACES), "id", "size")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_places(spark):
    rows = [("a", 1.0, 1.0, 1), ("b", -60.0, 100.0, 2)]
    places = spark.createDataFrame(rows, PLACES)
    assert [(r.id, r.near_key) for r in nearest_neighbours(places, "id", "size").orderBy("id").collect()] == [("a", "b"), ("b", "a")]
    assert nearest_neighbours(places.limit(1), "id", "size").count() == 0
    assert nearest_neighbours(places.limit(0), "id", "size").count() == 0
