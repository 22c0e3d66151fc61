"""Ranked search against scoring every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from opinio.llm import search


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w)
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(docs, items, k=10):
    held = [(i, plain_terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(plain_terms(text))
    rows = []
    for item_id, own in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in own}
        scores = []
        for doc_id, words in held:
            m = 10 + 90 * len(words) * n_docs // n_terms
            tf = {t: words.count(t) for t in own if t in words}
            scores.append((-sum(weight[t] * (10**9 * c // (1000 * c + 8 * m)) for t, c in tf.items()), doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("entries, query_bytes", [(2_000_000, 32 << 20), (300, 500)])
def test_search_equals_scoring_everything(spark, monkeypatch, entries, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(search, "FIRST_STEP", 4)
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "été", "中文", "X9"]
    prose = lambda n: " ".join(vocabulary[min(63, int(rng.paretovariate(0.7)) - 1)] for _ in range(n))
    docs = [(i, prose(rng.randrange(1, 60))) for i in range(300)]
    docs += [(i + 400, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "w3 " * 20_000), (7, docs[7][1])]
    items = [(i, prose(12)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "unheard"), (23, "w0"), (1, "X9")]
    data = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    monkeypatch.setattr(search, "BLOCK_ENTRIES", entries)
    got = search.search(data, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_the_search_stops_early():
    n = 100_000
    docs, shares = np.arange(n), np.concatenate([[10_000] * 10, np.arange(n - 10, 0, -1) % 50 + 1])
    order = np.lexsort((docs, -shares))
    # Reading this far down would name a document that doesn't exist.
    read = np.where(np.arange(n) < 5000, docs[order], n)
    lists = [search.Entries(read, shares[order], docs, np.argsort(order))] * 2
    best, sums = search.best_positions(lists, n, 10)
    assert best.tolist() == list(range(10)) and set(sums) == {20_000}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(docs, items.limit(0)).count() == 0
    assert search.search(docs.limit(0), items).count() == 0
