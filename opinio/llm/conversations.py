"""Repair of the turn order of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, ending with an assistant turn; an empty one is sound too.  A
turn can be kept (K, free), given the role user or assistant (R, 2) or deleted
(D, 3), and an empty user or assistant turn can be inserted anywhere (I, 2).
Blank turns and repetitions of an earlier turn have to be deleted; a text that
stops in the middle of a sentence costs 1 unless it is deleted.  Among the
cheapest repairs the one whose letters come first in ASCII order is taken.

What may follow depends only on the last turn's role, so a repair is a path
through four states.  The path is found by divide and conquer: costs from the
start and costs from the end meet in the middle of a conversation, the best
state there splits it into two independent halves, and so on.  Conversations are
cut into blocks of at most 4,096 turns.  Each block is summed up by the costs
between its first and last states, the summaries fix the states at the block
edges, and each block is then repaired on its own, so that no task holds a long
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.llm.common import packed, prepare_workers, stored, unpacked

BLOCK_BITS = 12
TIE_CHARS = 100
INK = r"[^\x20\x09-\x0D]"
WHOLE = r"[.!?][\x20\x09-\x0D]*\z"

RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: 0 before any turn, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
EXPECTED = ("u", "u", "a", "u")
# What completes a conversation that stops in a state: letters and their cost.
CLOSING = ("", "II", "I", "")
START = ((0, 0), None, None, None)
AT_END = tuple(INSERT * len(letters) for letters in CLOSING)

Costs = tuple  # by state: a cost, or None where the state can't be reached
Ranked = tuple  # by state: (cost, rank of the least letters that lead there), or None


@lru_cache(maxsize=None)
def moves(kind: str) -> tuple[dict[int, tuple[int, str, str]], ...]:
    """For each state, the cheapest way past a turn into each next state: cost, letters, roles of the turns it leaves.

    ``kind`` is the role's initial, upper-case for a text that is cut off, or
    ``-`` for a turn that has to go.
    """
    ways = []
    for start in range(4):
        found: dict[int, tuple[int, str, str]] = {}
        state, cost, letters, roles = start, 0, "", ""
        for _ in range(3):
            options = [(state, DELETE, "D", "")]
            if kind != "-":
                extra = CUT_OFF if kind.isupper() else 0
                wanted = EXPECTED[state]
                options.append((FOLLOWS[wanted][state], RETYPE + extra, "R", wanted))
                if state in FOLLOWS.get(kind.lower(), {}):
                    options.append((FOLLOWS[kind.lower()][state], extra, "K", kind.lower()))
            for after, price, letter, role in options:
                way = (cost + price, letters + letter, roles + role)
                found[after] = min(found.get(after, way), way)
            inserted = EXPECTED[state]
            state, cost, letters, roles = FOLLOWS[inserted][state], cost + INSERT, letters + "I", roles + inserted
        ways.append(found)
    return tuple(ways)


def _lowered(costs: list[int | None]) -> tuple[int, Costs]:
    least = min(c for c in costs if c is not None)
    return least, tuple(None if c is None else c - least for c in costs)


@lru_cache(maxsize=1 << 16)
def forward(before: Ranked, kind: str) -> tuple[int, Ranked]:
    """The states after one more turn, with costs lowered by the returned amount.

    No way past a turn begins another one, so letters up to here compare by the
    rank of the state they come from, then by this turn's own letters.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for state, entry in enumerate(before):
        if entry is not None:
            for after, (cost, letters, _) in moves(kind)[state].items():
                way = (entry[0] + cost, entry[1], letters)
                best[after] = min(best.get(after, way), way)
    ranks = {state: rank for rank, state in enumerate(sorted(best, key=lambda s: best[s][1:]))}
    least, costs = _lowered([best[s][0] if s in best else None for s in range(4)])
    return least, tuple(None if c is None else (c, ranks[s]) for s, c in enumerate(costs))


@lru_cache(maxsize=1 << 16)
def backward(after: Costs, kind: str) -> Costs:
    """Costs to the end from before a turn, given those from after it, up to a common amount."""
    totals = [[cost + after[s] for s, (cost, _, _) in ways.items() if after[s] is not None] for ways in moves(kind)]
    return _lowered([min(t) if t else None for t in totals])[1]


def crossing(before: Ranked, after: Costs) -> int:
    """The state in which the cheapest repair with the least letters passes between two turns."""
    return min((before[s][0] + after[s], before[s][1], s) for s in range(4)
               if before[s] is not None and after[s] is not None)[2]


def only(state: int, value: object) -> tuple:
    return tuple(value if s == state else None for s in range(4))


def repair(kinds: str, begin: int, end: Costs) -> list[tuple[str, str]]:
    """Letters and remaining roles for each turn on the way from state ``begin`` to one of the ``end`` states."""
    if len(kinds) == 1:
        ways = moves(kinds)[begin]
        return [min((cost + end[s], letters, roles) for s, (cost, letters, roles) in ways.items()
                    if end[s] is not None)[1:]]
    middle = len(kinds) // 2
    before, after = only(begin, (0, 0)), end
    for kind in kinds[:middle]:
        before = forward(before, kind)[1]
    for kind in reversed(kinds[middle:]):
        after = backward(after, kind)
    state = crossing(before, after)
    return repair(kinds[:middle], begin, only(state, 0)) + repair(kinds[middle:], state, end)


def sum_up(kinds: str) -> list[int]:
    """For each first and last state of a block, the cost between them and the rank of its least letters; -1: no way."""
    summary = []
    for begin in range(4):
        total, states = 0, only(begin, (0, 0))
        for kind in kinds:
            cost, states = forward(states, kind)
            total += cost
        for entry in states:
            summary += [-1, -1] if entry is None else [total + entry[0], entry[1]]
    return summary


def edges(summaries: list[list[int]]) -> list[tuple[int, int]]:
    """The states before and after each block of one conversation; -1: after the last block, where it ends."""
    way = lambda block, s, t: (block[8 * s + 2 * t], block[8 * s + 2 * t + 1])
    reach: list[Ranked] = [START]
    for block in summaries:
        best: dict[int, tuple[int, int, int]] = {}
        for s, entry in enumerate(reach[-1]):
            for t in range(4):
                if entry is not None and way(block, s, t)[0] >= 0:
                    found = (entry[0] + way(block, s, t)[0], entry[1], way(block, s, t)[1])
                    best[t] = min(best.get(t, found), found)
        order = sorted(best, key=lambda t: best[t][1:])
        reach.append(tuple((best[t][0], order.index(t)) if t in best else None for t in range(4)))
    states, after = [-1], AT_END
    for block, before in zip(reversed(summaries), reversed(reach[:-1])):
        totals = [[way(block, s, t)[0] + after[t] for t in range(4) if way(block, s, t)[0] >= 0 and after[t] is not None]
                  for s in range(4)]
        after = tuple(min(t) if t else None for t in totals)
        states.append(crossing(before, after))
    states.reverse()
    return list(zip(states[:-1], states[1:]))


def _block_repair(kinds: str, begin: int, end: int) -> list[dict[str, str]]:
    edits = repair(kinds, begin, AT_END if end < 0 else only(end, 0))
    if end < 0:
        state = begin
        for kind, (letters, _) in zip(kinds, edits):
            state = next(s for s, way in moves(kind)[state].items() if way[1] == letters)
        closing = CLOSING[state]
        edits[-1] = (edits[-1][0] + closing, edits[-1][1] + "ua"[2 - len(closing):])
    return [{"letters": letters, "roles": roles} for letters, roles in edits]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per row of ``turns`` (conv_id, turn, role, text) with what the repair makes of it.

    Adds ``position`` (ascending in each conversation), ``fault`` (blank,
    duplicate, truncated or null), ``edits`` (letters) and ``repaired``, the
    turns (role, text) that stand in its place: none if it is deleted, more than
    one next to insertions.

    Turns are taken by number, null first; those of one number by role and
    text.  A null role or text counts as one space.  Only roles that begin with
    s, u or a can be kept.  Rows without conv_id form one conversation.  An empty table
    gives an empty table, and input columns named like a result give way to it.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    filled = lambda name: F.coalesce(F.col(f"row.{name}").cast("string"), F.lit(" "))
    order = ["row.conv_id", F.col("row.turn").asc_nulls_first(), filled("role"),
             F.substring(filled("text"), 1, TIE_CHARS), F.xxhash64(filled("text")), "at"]
    placed = stored(packed(turns, at=F.monotonically_increasing_id())
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("row", F.monotonically_increasing_id().alias("position")), "turns")
    placed = placed.select("row", "position", F.col("row.conv_id").alias("conv"), filled("role").alias("role"),
                           filled("text").alias("text"))

    firsts = (placed.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
              .select("position", F.lit(True).alias("first")))
    fault = (F.when(~F.col("text").rlike(INK), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(WHOLE), "truncated"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    marked = (placed.select("conv", "position", "role", "text").join(firsts, "position", "left")
              .select("conv", "position", kind.alias("kind"), fault.alias("fault"))
              .withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), "-")
                          .when(F.col("fault") == "truncated", F.upper("kind")).otherwise(F.col("kind"))))
    blocks = stored(
        marked.groupBy("conv", F.shiftright("position", BLOCK_BITS).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("position", "kind", "fault"))).alias("turns"))
        .select("conv", "block", "turns.position", "turns.fault", F.array_join("turns.kind", "").alias("kinds")), "blocks")

    summary = F.pandas_udf(lambda kinds: kinds.map(sum_up), "array<int>")
    between = F.pandas_udf(lambda found: found.map(
        lambda blocks: [{"begin": b, "end": e} for b, e in edges([list(x) for x in blocks])]), "array<struct<begin:int,end:int>>")
    edit = F.pandas_udf(lambda kinds, begin, end: pd.Series(
        [_block_repair(*block) for block in zip(kinds, begin, end)], dtype=object), "array<struct<letters:string,roles:string>>")
    states = (blocks.select("conv", F.struct("block", summary("kinds").alias("summary")).alias("part"))
              .groupBy("conv").agg(F.array_sort(F.collect_list("part")).alias("parts"))
              .select("conv", F.explode(F.arrays_zip(F.col("parts.block").alias("block"),
                                                     between("parts.summary").alias("states"))).alias("edge"))
              .select(F.col("conv").alias("of"), F.col("edge.block").alias("at"), "edge.states.*"))
    edits = (blocks.join(states, F.col("conv").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
             .select(F.explode(F.arrays_zip("position", "fault", edit("kinds", "begin", "end").alias("edit"))).alias("turn"))
             .select("turn.position", "turn.fault", "turn.edit.*"))

    # Letters without deletions line up with the roles of the turns that remain.
    remaining = F.split(F.replace("letters", F.lit("D")), "")
    named = lambda role: F.when(role == "u", "user").otherwise("assistant")
    made = F.when(F.col("roles") == "", F.array().cast("array<struct<role:string,text:string>>")).otherwise(F.zip_with(
        remaining, F.split("roles", ""), lambda letter, role: F.struct(
            F.when(letter == "K", F.col("role")).otherwise(named(role)).alias("role"),
            F.when(letter == "I", "").otherwise(F.col("text")).alias("text"))))
    return unpacked(placed.join(edits, "position"), position=F.col("position"), fault=F.col("fault"),
                    edits=F.col("letters"), repaired=made)


def report_conversations(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edit letters and a digest of each repaired conversation.

    Takes the result of ``repair_conversations``.  Returns conv_id; ``gaps``,
    how many turn numbers are missing between the first and the last; the
    number of turns by ``fault``; ``illegal``, neighbouring turns whose roles
    can't follow one another; ``cost``; ``audit``, all edit letters; and
    ``repaired_sha256`` of the lines ``role:text``.  A conversation's turns pass
    one by one through its task, which keeps no more than the letters.
    """
    conv_type = repaired.schema["conv_id"].dataType
    lines = F.transform("repaired", lambda m: F.concat_ws(":", m["role"], m["text"]))
    flat = repaired.select("conv_id", "position", F.col("turn").cast("long").alias("turn"),
                           F.substring(F.coalesce("role", F.lit(" ")), 1, 1).alias("initial"), "fault", "edits",
                           F.when(F.size("repaired") > 0, F.array_join(lines, "\n")).alias("lines"))
    schema = T.StructType([T.StructField("conv_id", conv_type)]
                          + [T.StructField(c, T.LongType()) for c in
                             ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                          + [T.StructField(c, T.StringType()) for c in ("audit", "repaired_sha256")])
    return (flat.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(_reports, schema))


PRICES = {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.counts = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.numbers, self.first, self.last = 0, None, None
        self.illegal, self.initial, self.cost, self.audit = 0, None, 0, []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turn: int | None, initial: str, fault: str | None, edits: str, lines: str | None) -> None:
        if turn is not None and turn != self.last:
            self.numbers, self.last = self.numbers + 1, turn
            self.first = turn if self.first is None else self.first
        if fault is not None:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.cost += sum(PRICES[e] for e in edits) + (CUT_OFF if fault == "truncated" and "D" not in edits else 0)
        self.audit.append(edits)
        if lines is not None:
            self.digest.update(("\n" if self.lines else "").encode() + lines.encode())
            self.lines += 1

    def row(self) -> dict[str, object]:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, schema = None, None
    for batch in batches:
        schema = schema or batch.schema.field("conv_id").type
        done = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault", "edits", "lines")]
        for conv_id, *turn in zip(*columns):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Report(conv_id)
            current.add(*turn)
        if done:
            yield _as_batch(done, schema)
    if current:
        yield _as_batch([current.row()], schema)


def _as_batch(rows: list[dict[str, object]], conv_type: pa.DataType) -> pa.RecordBatch:
    fields = [("conv_id", conv_type)] + [(c, pa.string() if c in ("audit", "repaired_sha256") else pa.int64())
                                         for c in list(rows[0])[1:]]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))
