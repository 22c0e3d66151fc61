"""Review search and typical phrases against plain counting.  The reviews are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opinio.operators.word_index import search_index, typical_phrases, write_index

REVIEWS = "review_id string, stars double, text string"


def plain_words(text):
    return re.sub(r"[^a-zA-Z \t\n\x0b\f\r]", "", text or "").lower().split()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["rude", "Server!", "cold", "noodles", "the", "the", "the", "crème", "brûlée", "fine\tplace", "42", "good"]
    made = [(f"r{i}", rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, None]), " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30))))
            for i in range(250)]
    return made + [("none", 5.0, None), ("empty", 1.0, ""), ("R1", 5.0, made[1][2]), ("one", 3.0, "server")]


def test_search_scores_every_review(spark, rows, scratch_dir):
    write_index(spark.createDataFrame(rows, REVIEWS), scratch_dir)
    searches = ["rude server", "SERVER, rude", "Crème brûlée!", "unheard of", "", "the the"]
    got = search_index(spark, scratch_dir, searches).collect()
    words = {i: plain_words(t) for i, _, t in rows}
    mean, n = sum(map(len, words.values())) / len(words), len(words)
    want = []
    for search in searches:
        scores = Counter()
        for word in set(plain_words(search)):
            holders = sum(word in w for w in words.values())
            for i, own in words.items():
                if f := own.count(word):
                    scores[i] += math.log(1 + (n - holders + 0.5) / (holders + 0.5)) * 2.2 * f / (
                        f + 1.2 * (0.25 + 0.75 * len(own) / mean))
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:10]
        want += [(search, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r)[:3] for r in sorted(got, key=lambda r: (searches.index(r.search), r.rank))] == [w[:3] for w in want]
    assert sorted(r.score for r in got) == pytest.approx(sorted(w[3] for w in want), abs=2e-6)


def test_entries_stay_with_their_review(spark, rows, scratch_dir):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        write_index(spark.createDataFrame(rows, REVIEWS), scratch_dir)
    finally:
        spark.conf.unset(merging)
    entries = spark.read.parquet(f"{scratch_dir}/entries").withColumn("file", F.input_file_name())
    files = entries.groupBy("review_id").agg(F.count_distinct("file").alias("n")).collect()
    assert {r.n for r in files} == {1} and entries.select("file").distinct().count() > 1


def test_phrases_equal_plain_counts(spark, rows):
    classes = {i: "neutral" if s == 3 else "positive" if s and s >= 4 else "negative" for i, s, _ in rows}
    size, inside, used = Counter(classes.values()), Counter(), Counter()
    for i, _, text in rows:
        own = plain_words(text)
        for phrase in {f"{a} {b}" for a, b in zip(own, own[1:])}:
            inside[classes[i], phrase] += 1
            used[phrase] += 1
    want, n = {}, len(rows)
    for (c, phrase), a in inside.items():
        if a / size[c] > used[phrase] / n:
            cells = [(a, size[c], used[phrase]), (size[c] - a, size[c], n - used[phrase]), (used[phrase] - a, n - size[c], used[phrase]),
                     (n - size[c] - used[phrase] + a, n - size[c], n - used[phrase])]
            score = 2 * sum(o * math.log(o * n / (r * k)) for o, r, k in cells if o)
            want.setdefault(c, []).append((-round(score, 6), phrase, a, used[phrase] - a))
    got = typical_phrases(spark.createDataFrame(rows, REVIEWS)).orderBy("sentiment", "rank").collect()
    plain = [(c, rank, p, a, o) for c in sorted(want) for rank, (_, p, a, o) in enumerate(sorted(want[c])[:20], 1)]
    assert [tuple(r)[:5] for r in got] == plain


def test_no_reviews(spark, scratch_dir):
    empty = spark.createDataFrame([], REVIEWS)
    write_index(empty, scratch_dir)
    assert search_index(spark, scratch_dir, ["rude"]).count() == 0 == typical_phrases(empty).count()
