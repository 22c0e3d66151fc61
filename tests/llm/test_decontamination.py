"""Benchmark passages in documents against a plain search for every window.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from opinio.llm import decontamination

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.split(SEPARATORS, text or "") if w]


def plain_leaks(text, items):
    """Positions of hit words and ids of found items."""
    own, hits, found = plain_words(text), set(), set()
    for item_id, item in items:
        theirs = plain_words(item)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hits |= set(range(i + 1, i + n + 1))
                found.add(item_id)
    return sorted(hits), found


def made_up():
    rng = random.Random(12)
    vocabulary = ["the", "Of", "été", "É", "x7", "naïve", "and", "run", "42", "中文", "a-b", "It's"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.randrange(10, 40))) for i in range(30)]
    items += [(40, "Four short words, indeed"), (41, "Solo!"), (42, None), (43, " .,; "), (3, prose(12)), (44, items[0][1]),
              (45, "one two three four five six seven eight nine")]
    docs = []
    for i in range(150):
        _, passage = rng.choice(items)
        part = (passage or "").split(" ")
        cut = part[rng.randrange(0, 4):len(part) - rng.randrange(0, 4)]
        docs.append((i, prose(rng.randrange(0, 25)) + ", " + " ".join(cut).upper() + "; " + prose(rng.randrange(0, 25)) + ".\n"))
    docs += [(200, None), (201, ""), (202, "\n"), (203, "solo"), (204, "the " * 30_000), (205, items[0][1]), (205, items[0][1]),
             (206, "Really FOUR short\nwords... indeed?")]
    return docs, items


@pytest.mark.parametrize("limit", [64 << 20, 20_000])
def test_leaks_equal_a_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    docs, items = made_up()
    data = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, phrase string")
    found = decontamination.find_leaks(data, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, list(r.hit_words), sorted(r.leaked_items), r.phrase) for r in found.collect())
    want = sorted((i, len(plain_words(t)), plain_leaks(t, items)[0], sorted(plain_leaks(t, items)[1]), "extra")
                  for i, t in docs)
    assert got == want


def test_spans_and_documents_are_removed(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, f"Before it, {passage.upper()}. After!\n"), (2, "Clean (as it was)."), (3, None), (4, passage)]
    data = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(data, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(found).collect()}
    assert cut == {1: "Before it. After!\n", 2: "Clean (as it was).", 3: None, 4: ""}
    assert {r.doc_id for r in decontamination.remove_documents(found).collect()} == {2, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    (row,) = decontamination.find_leaks(docs, items.limit(0)).collect()
    assert (row.n_words, row.hit_words, row.leaked_items) == (2, [], [])
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
