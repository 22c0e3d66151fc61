"""Conversation repair against a search over all edit strings.  All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from opinio.llm import conversations
from tests.llm.plain_conversations import report

TURNS = "conv_id long, turn long, role string, text string"


def made_up_turns():
    rng = random.Random(8)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    texts = ["Hello there.", "And then?", "Stopped in the mid", "", " \t\n", None, "Fine! \n", "No", "Ünder way…", "Yes."]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Part {i}.")
            for conv in range(60) for i in range(rng.randrange(1, 16))]
    rows += [(100, t, ("user", "assistant")[t % 2], f"Turn {t}." + "x" * 50_000 * (t == 3)) for t in range(80)]
    rows += [(101, 5, "user", "The same again.")] * 40 + [(102, None, None, None)] + [(None, 1, "user", "Whose?")]
    return rows


def by_conversation(rows):
    filled = lambda v: " " if v is None else v
    groups = {}
    for conv, turn, role, text in rows:
        groups.setdefault(conv, []).append((turn, filled(role), filled(text)))
    return {conv: sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for conv, own in groups.items()}


@pytest.mark.parametrize("block_bits", [2, 12])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rows = made_up_turns()
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, TURNS))
    got = {r[0]: tuple(r)[1:] for r in conversations.report_conversations(repaired).collect()}
    assert got == {conv: report(own) for conv, own in by_conversation(rows).items()}


def test_every_turn_tells_what_became_of_it(spark):
    rows = [(1, 1, "user", "Why?", "a", 7), (1, 2, "user", "Tell me.", "b", 8), (1, 3, "assistant", "Because", "c", 9)]
    turns = spark.createDataFrame(rows, TURNS + ", edits string, position_ int")
    got = conversations.repair_conversations(turns).orderBy("position").collect()
    assert [(r.edits, r.fault, r.position_, [tuple(m) for m in r.repaired]) for r in got] == [
        ("K", None, 7, [("user", "Why?")]),
        ("IK", None, 8, [("assistant", ""), ("user", "Tell me.")]),
        ("K", "truncated", 9, [("assistant", "Because")])]


def test_no_turns(spark):
    repaired = conversations.repair_conversations(spark.createDataFrame([], TURNS))
    assert repaired.count() == 0 and conversations.report_conversations(repaired).count() == 0
