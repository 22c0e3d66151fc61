"""Approximate queries within their stated error, and near duplicates against brute force."""

from __future__ import annotations

import math
import time
from itertools import combinations

from pyspark.sql import functions as F

from opinio.functions import sentiment
from opinio.operators import features as feat
from opinio.operators import near_duplicates
from opinio.operators.near_duplicates import PARITY_WORDS, candidate_pairs, near_duplicate_pairs, parity_bits, token_sets
from opinio.plans import reviews, text
from opinio.sources.tables import review_records


def test_distinct_reviewers_within_error(spark, sf001):
    got = {r.business_id: r.reviewers for r in
           reviews.approx_distinct_reviewers_per_business(spark, sf001).collect()}
    exact = {r.business_id: r.n for r in review_records(spark, sf001).where(
        F.col("business_id").isNotNull() & F.col("user_id").isNotNull()).groupBy(
        "business_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] > 0
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_length_quantiles_rank_error(spark, sf001):
    got = {r.sentiment: r for r in reviews.approx_text_length_quantiles(spark, sf001).collect()}
    lengths = review_records(spark, sf001).where(F.col("text").isNotNull()).select(
        sentiment("stars").alias("s"), F.char_length("text").alias("n")).collect()
    for s, row in got.items():
        values = sorted(r.n for r in lengths if r.s == s)
        assert row.reviews == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values.index(v)
            hi = len(values) - 1 - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 1 + 0.01 * len(values)


def test_vocabulary_and_heavy_hitters(spark, sf001):
    toks = feat.apply_text_stages(review_records(spark, sf001).select(
        "text", sentiment("stars").alias("sentiment"))).select(
        "sentiment", F.explode("filtered_words").alias("t")).where(F.col("t") != "")
    exact = {r.sentiment: r.n for r in toks.groupBy("sentiment").agg(
        F.count_distinct("t").alias("n")).collect()}
    exact["all"] = toks.select("t").distinct().count()
    got = {r.sentiment: r.distinct_tokens for r in text.approx_vocabulary_size(spark, sf001).collect()}
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.03 * n
    total = toks.count()
    counts = {r.t: r["count"] for r in toks.groupBy("t").count().collect()}
    hh = {r.token: r.occurrences for r in text.heavy_hitter_terms(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.005 * total} <= set(hh)
    assert all(counts[t] >= 0.004 * total and abs(c - counts[t]) <= 0.001 * total
               for t, c in hh.items())


def test_stratified_sample_is_stable(spark, sf001):
    a = reviews.stratified_sample_by_sentiment(spark, sf001)
    ids = {r.review_id for r in a.collect()}
    again = {r.review_id for r in reviews.stratified_sample_by_sentiment(spark, sf001).repartition(5)
             .collect()}
    assert ids == again and len(ids) == a.count()
    cur = reviews.current_reviews(spark, sf001).select(sentiment("stars").alias("s")).collect()
    fractions = {"positive": 0.05, "negative": 0.2, "neutral": 0.5}
    kept = {r.sentiment: r["count"] for r in a.groupBy("sentiment").count().collect()}
    for s, f in fractions.items():
        n = sum(1 for r in cur if r.s == s)
        assert abs(kept.get(s, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_near_duplicates_against_brute_force(spark):
    # Made-up reviews: copies, one-word edits and unrelated texts.
    base = "the ramen broth was rich and the noodles were perfectly chewy tonight"
    docs = [("a", base), ("b", base), ("c", base + " wow"), ("d", base.replace("rich", "thin")),
            ("e", "completely different words about parking downtown late evening"),
            ("f", "short text"), ("g", None), ("h", base + " wow")]
    df = feat.apply_text_stages(spark.createDataFrame(docs, "review_id string, text string"))
    got = {(r.review_id_a, r.review_id_b): r.jaccard for r in near_duplicate_pairs(df).collect()}
    sets = {r.review_id: set(r.tokens) for r in token_sets(df).collect()}
    want = {}
    keys = sorted(sets)
    for i, x in enumerate(keys):
        for y in keys[i + 1:]:
            j = len(sets[x] & sets[y]) / len(sets[x] | sets[y])
            if j >= 0.8:
                want[(x, y)] = j
    assert got == want and ("a", "b") in got


def test_few_pairs_besides_the_similar_ones_are_compared(spark):
    # Made-up reviews of common phrases: many share more than half of their words, few share 80 %.
    phrases = [[f"{w}{i}" for w in ("the", "food", "was", "quite", "good")] for i in range(12)]
    chosen = list(combinations(range(12), 6))
    rows = [(i, sorted(w for p in c for w in phrases[p]) + ["extra"] * (i % 2)) for i, c in enumerate(chosen)]
    rows += [(1000 + i, tokens[:-1]) for i, tokens in rows[:20]]
    sets = spark.createDataFrame(rows, "node long, tokens array<string>").select(
        "node", F.size("tokens").alias("n"), "tokens", parity_bits("tokens").alias("parity"))
    alike = {(a, b): len(x & y) / len(x | y) for (a, x), (b, y) in combinations([(i, set(t)) for i, t in rows], 2)}
    similar = {p for p, j in alike.items() if j >= 0.8}
    found = {tuple(r) for r in candidate_pairs(sets).collect()}
    assert len(found & similar) >= 0.95 * len(similar) > 0
    assert len(found - similar) < 0.1 * sum(0.7 <= j < 0.8 for j in alike.values())


def test_passes_over_the_bands_free_their_disk(spark, monkeypatch):
    # Made-up sets: every twentieth one differs in one word from the next.
    rows = [(i, [f"w{(i - (i % 20 == 1)) * 50 + j}" for j in range(29)] + [f"own{i % 2}"]) for i in range(2000)]
    sets = spark.createDataFrame(rows, "node long, tokens array<string>").select(
        "node", F.size("tokens").alias("n"), "tokens", parity_bits("tokens").alias("parity"))
    once = {tuple(r) for r in candidate_pairs(sets).collect()}
    assert {(i, i + 1) for i in range(0, 2000, 20)} == once

    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = files.getAllFiles().size()
    monkeypatch.setattr(near_duplicates, "PASS_KEYS", 20_000)
    pairs = candidate_pairs(sets)
    for _ in range(50):  # files are deleted in the background
        if files.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert files.getAllFiles().size() <= before
    assert {tuple(r) for r in pairs.collect()} == once


def test_parity_bits_never_overstate_the_difference(spark):
    rows = [([str(j) for j in range(i, 3 * i + 5)], [str(j) for j in range(2 * i, 4 * i + 3)]) for i in range(60)]
    pairs = spark.createDataFrame(rows, "a array<string>, b array<string>").select(
        "a", "b", parity_bits("a").alias("p"), parity_bits("b").alias("q"))
    for r in pairs.collect():
        bits = sum(((r.p[w] ^ r.q[w]) % 2**64).bit_count() for w in range(PARITY_WORDS))
        assert bits <= len(set(r.a) ^ set(r.b))
