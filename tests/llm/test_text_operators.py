"""Tokens, personal data, quality, fingerprints and language model against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from opinio.llm import bpe, language_model, multiset, personal_data, quality

# Invented contact data, and text broken on purpose.
ODD_TEXTS = [None, "", " ", "a", "it's  a\n\ntest <|endoftext|> x", "\u2028\x1c\x85", "é漢字🙂" * 9, "ab" * 20_000,
             "x@y.example.org, a@b.c_d@e.f.g;1.2.3.4.5.6.7.8 001.2.3.255 1.2.3.256", "+1 (361) 555-8283 +1+2+33 44 55 66 77 8",
             "10.0.0.1, 0.0.0.0 and 010.000.0.255 but not 10.0.0.256",
             "4111 1111 1111 1111 and 4111111111111112 and 12 34", "9" * 30_000, "a.b" * 10_000, "1 " * 10_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "clash"), (None, "words and words", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_tokens_equal_the_reference_library(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in bpe.encode_documents(documents, path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and total % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    return sorted((m.start(), list(patterns).index(k), k, m.end()) for k, p in patterns.items()
                  for m in re.finditer(p, text) if valid(k, m[0]))


def test_personal_data_by_rules(spark, documents):
    short = documents.where(F.length("text").isNull() | (F.length("text") < 1000))
    found = personal_data.find_personal_data(short)
    marked = found.withColumn("redacted", personal_data.redact(F.col("text"), F.col("personal_data"))).collect()
    for row in marked:
        base = [(s.start, s.kind, s.end) for s in row.personal_data if s.base]
        assert base == [(a, k, b) for a, _, k, b in plain_spans(row.text or "")]
    card = next(r for r in marked if r.text and r.text.startswith("4111"))
    assert card.redacted.startswith("<card> and ")
    assert personal_data.find_personal_data(documents).count() == documents.count()


def test_added_spans_on_invented_texts(spark):
    # Invented contacts that miss the exact rules, and numbers that are none.
    personal = [(f"Please call {200 + i} 555 {1000 + 7 * i} today", "phone") for i in range(60)]
    personal += [(f"contact ann{i} [at] mail{i} [dot] org", "email") for i in range(60)]
    other = [f"invoice {200 + i}-555-{1000 + 7 * i} was paid" for i in range(60)]
    other += [f"card 4111 1111 1111 {1112 + 10 * i}" for i in range(60)]
    certain = [f"mail bob{i}@example.org or +1 (361) 555-{1000 + i}" for i in range(100)]
    texts = [(t, k) for t, k in personal] + [(t, None) for t in other + certain]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "text string, wanted string")).collect()
    added = [(r.wanted, s.kind) for r in found for s in r.personal_data if not s.base]
    right = sum(wanted == kind for wanted, kind in added)
    assert right >= 0.9 * len(personal) and right >= 0.9 * len(added)
    assert "card" not in [kind for _, kind in added]


def test_no_documents_have_no_personal_data(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_labelers_that_agree_are_trusted():
    sure = {"rank": 2, "format": 1, "check": 1, "gazetteer": 1, "context": -1}
    unlikely = {"rank": 2, "format": 0, "check": 0, "gazetteer": 0, "context": -1}
    model = personal_data.fit([(sure, 500), (unlikely, 500), (sure | {"gazetteer": -1}, 100)])
    assert model.reliability["check"][1][2] > 0.8 > 0.2 > model.reliability["check"][0][2]


def test_quality_on_held_out_documents(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    labels = read("labels")
    model = quality.train(read("documents"), labels.where("doc_id % 4 <> 0"))
    scored = quality.score(read("documents"), model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    rows = scored.select("quality", "predicted").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9 and np.mean(good) > 0.97


def test_quality_scores_odd_texts(spark, documents):
    model = quality.fit([b"good words here", b"### $$$ !!!"] * 4, np.array([1, 0] * 4, np.float32))
    rows = quality.score(documents, model).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    long = b"plain " * 100_000 + b"### $$$"
    # Single-precision products of differently shaped matrices differ in the last digits.
    whole = model.responses(model.blocks(long)).max(0)
    assert np.abs(model.maxima(long) - whole).max() < 1e-5
    assert np.abs(model.maxima(long[:-7]) - whole).max() > 1e-2


def test_fingerprints_add_up(spark):
    first, second = "one two three four\nfive six", "seven eight\nnine"
    both = spark.createDataFrame([(first, second, f"{first}\n{second}", f"{second}\n{first}")], "a string, b string, ab string, ba string")
    print_of = {c: multiset.fingerprint(F.col(c)) for c in both.columns}
    row = both.select(
        (print_of["ab"] == print_of["ba"]).alias("order"),
        (multiset.insert(print_of["a"], print_of["b"]) == print_of["ab"]).alias("insert"),
        (multiset.delete(print_of["ab"], print_of["b"]) == print_of["a"]).alias("delete"),
        (print_of["a"] == print_of["b"]).alias("differ"), multiset.likeness(print_of["a"], print_of["a"]).alias("same")).first()
    assert (row.order, row.insert, row.delete, row.differ, row.same) == (True, True, True, False, 1.0)


def test_a_word_in_front_keeps_texts_alike(spark):
    text = " ".join(f"word{i * i % 997}" for i in range(300))
    row = spark.createDataFrame([(text, f"new {text}")], "a string, b string")
    assert row.select(multiset.likeness(multiset.fingerprint(F.col("a")), multiset.fingerprint(F.col("b")))).first()[0] > 0.95


def test_long_repetition_stays_alike(spark):
    row = spark.createDataFrame([("word " * 40_000, "word " * 30_000)], "a string, b string")
    assert row.select(multiset.likeness(multiset.fingerprint(F.col("a")), multiset.fingerprint(F.col("b")))).first()[0] > 0.95


PROSE = " ".join(f"word{i * i % 997}" for i in range(400))
CHINESE = "".join(chr(0x4E00 + i * i % 9973) for i in range(2000))


@pytest.mark.parametrize("text, neighbour", [
    (PROSE, "again " * 900), ("again " * 900, PROSE), (PROSE, CHINESE), (CHINESE, PROSE), (CHINESE, "again " * 900),
    (PROSE, "x" * 5000), (PROSE, "one line\n" + PROSE[::-1])])
def test_three_quarters_of_a_text_stay_alike(spark, text, neighbour):
    quarter = len(text) // 4
    edited = text[:len(text) - quarter] + neighbour[:quarter]
    row = spark.createDataFrame([(text, edited, neighbour)], "a string, b string, c string")
    print_of = {c: multiset.fingerprint(F.col(c)) for c in row.columns}
    near, far = row.select(multiset.likeness(print_of["a"], print_of["b"]), multiset.likeness(print_of["a"], print_of["c"])).first()
    assert 0.4 < near < 1 and far < 0.4  # 0.75 and 0, with a deviation of an eighth for 64 lanes


def test_next_row_over_ranges(spark):
    ids = [5, 1, 9, 3, 100, 42, 7, 8]
    rows = spark.createDataFrame([(i, f"t{i}", "clash", i) for i in ids], "id long, text string, next string, range long")
    order = sorted(ids)
    for buckets in (1, 5, 40):
        got = multiset.with_next(rows, "id", "text", buckets, size=F.length("text")).collect()
        assert {r.id: (r.next.text, r.next.size) for r in got} == {
            a: (f"t{b}", len(f"t{b}")) for a, b in zip(order, order[1:] + order[:1])}
        assert all(r.range == r.id and r.size == len(r.text) for r in got)
    assert multiset.with_next(rows.limit(0), "id", "text", 5).count() == 0


def test_language_model_counts_and_probabilities(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(10_000, None), (10_001, ""), (10_002, "The the THE unseenword")], "doc_id long, text string"))
    rows = documents.collect()
    words = {r.doc_id: [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) if w] + [None]
             for r in rows}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = language_model.score_documents(documents, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    for row in got:
        ws = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_sampled_probabilities_sum_to_one():
    counts = np.random.default_rng(0).integers(0, 50, (6, 6, 6)) * (np.random.default_rng(1).random((6, 6, 6)) < 0.3)
    before, last, following = np.indices(counts.shape).reshape(3, -1)
    restaurants, cell = language_model.Restaurants.build(before, last, following, counts.ravel(), 6)
    table = restaurants.probabilities(np.full(6, 1 / 6))[cell].reshape(counts.shape)
    assert np.allclose(table.sum(2), 1) and (table > 0).all()


@pytest.mark.parametrize("bucket_tokens", [language_model.BUCKET_TOKENS, 400])
def test_rare_words_are_contexts_too(spark, monkeypatch, bucket_tokens):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
    # Made-up words: each of 300 first words is always followed by the same second one.
    train = [(i, f"first{i % 300} second{i % 300}") for i in range(1200)]
    asked = [(2000, "first7 second7"), (2001, "first7 second8"), (2001, "first7 second8")]
    rows = spark.createDataFrame(train + asked, "doc_id long, text string")
    got = language_model.score_documents(rows, F.col("doc_id") < 2000).where("doc_id >= 2000").orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 3, 3600)] * 3
    assert math.isclose(got[0].base_score, got[1].base_score) and got[1] == got[2]
    assert got[0].score > got[1].score + 1


def test_frequent_contexts_are_counted_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 800)
    # Made-up words: "often" stands only in documents of odd ids, "late" only in the last ones.
    texts = [("often " if i % 2 else "") + f"word{i % 90}" + (" late" if i > 5800 else "") for i in range(6000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "document long, text string").select(
        "document", F.lit(True).alias("learned"), F.col("text").cast("binary").alias("text"))
    counts, total = Counter(), 0
    for text in texts:
        words = [language_model.token_hash(w) for w in (b"", b"", *language_model.tokens(text.encode()))]
        total += len(words) - 2
        for before, last in zip(words, words[1:-1]):
            pair = language_model.mixed(np.array([last], np.uint64), np.array([before], np.uint64))[0]
            counts.update([last, int(pair)])
    deal = language_model.plan(rows)
    assert deal.buckets == math.ceil(total / 800)
    assert dict(zip(deal.frequent.tolist(), deal.parts.tolist())) == {k: math.ceil(n / 100) for k, n in counts.items() if n > 100}
