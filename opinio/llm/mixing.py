"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it.
Among all rates that meet each source's token target, entropy balancing picks
those closest (in relative entropy, by documents) to taking everything once.
They are exponential tilts ``exp(lambda * size)``, cut off at the most copies
allowed: a source that needs more words repeats its long documents first, one
that needs fewer keeps its short ones.  The multiplier of each source solves a
convex dual problem without closed form, by Newton iterations over token
totals that Spark sums by size.  The rates are then rounded into whole copies,
carrying each rounding error over to the next smaller sizes of the source.

Documents are only ever summed and ranked inside small cells; a source that
holds most of the rows is spread over many of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.llm.common import packed, unpacked, word_count

PART_ROWS = 5000


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """Add ``target`` to rows with one ``source`` and its ``source_size`` each.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes.  No target exceeds ``max_repeat`` times its source;
    the excess is shared again by weight.  Sorting by size per weight finds
    the common share in one pass: sources stop at their limit from the
    smallest ratio up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    weighted = totals.withColumn("_weight", F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    ranked = weighted.withColumn("_ratio", max_repeat * F.col("source_size") / F.col("_weight"))
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = ranked.select(
        "*",
        ((F.sum("source_size").over(everything)
          - F.coalesce(F.sum(max_repeat * F.col("source_size")).over(before), F.lit(0)))
         / (F.sum("_weight").over(everything)
            - F.coalesce(F.sum("_weight").over(before), F.lit(0)))).alias("_share"))
    # The share that holds is the one at the first source it does not push over its limit.
    level = F.min(F.when(F.col("_share") <= F.col("_ratio"), F.struct("_ratio", "_share"))).over(everything)
    return shares.withColumn("_level", level.getField("_share")).select(
        *totals.columns,
        F.coalesce(F.least(F.col("_weight") * F.col("_level"), (max_repeat * F.col("source_size")).cast("double")),
                   (max_repeat * F.col("source_size")).cast("double")).alias("target"))


def balanced_tilts(sources: DataFrame, max_repeat: int = 3, steps: int = 90) -> DataFrame:
    """Add ``tilt``, the multiplier of each source, by Newton's method on the dual.

    ``sizes`` lists a source's documents by size class: ``class, docs, tokens``.
    The tilt is the root of ``sum(tokens * rate) - target``, which grows with
    it.  Steps that leave the bracket around the root halve it instead, as does
    every third one, so flat stretches can't hold the search up.  A source
    without words has nothing to balance and keeps the tilt 0.
    """
    filled = F.filter("sizes", lambda c: c.tokens > 0)
    shortest = F.array_min(F.transform(filled, lambda c: c.tokens / c.docs))
    total = lambda value: F.aggregate(filled, F.lit(0.0), lambda done, c: done + value(c, c.tokens / c.docs))
    limit = math.log(max_repeat)

    def state(low: Column, high: Column, tilt: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"), tilt.alias("tilt"))

    def step(now: Column, number: Column) -> Column:
        gap = total(lambda c, mean: c.tokens * document_rate(now.tilt, mean, max_repeat)) - F.col("target")
        slope = total(lambda c, mean: F.when(now.tilt * mean < limit, c.tokens * mean * F.exp(now.tilt * mean)).otherwise(0.0))

        def move(gap: Column, slope: Column) -> Column:
            low, high = F.when(gap < 0, now.tilt).otherwise(now.low), F.when(gap > 0, now.tilt).otherwise(now.high)
            newton = now.tilt - F.try_divide(gap, slope)
            inside = (newton > low) & (newton < high) & (number % 3 != 0)
            return state(low, high, F.when(F.abs(gap) <= 1e-9 * F.col("target"), now.tilt)
                         .when(inside, newton).otherwise((low + high) / 2))

        return F.transform(F.array(F.struct(gap.alias("gap"), slope.alias("slope"))), lambda f: move(f.gap, f.slope))[0]

    # At these ends every document has at most the target's share, or the most copies.
    low = F.least(F.log(F.try_divide("target", "source_size")), F.lit(0.0)) / shortest
    start = state(low, F.lit(limit) / shortest, F.lit(0.0))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step).getField("tilt")
    return sources.withColumn("tilt", F.when(F.col("source_size") > 0, solved).otherwise(0.0))


def document_rate(tilt: Column, size: Column, max_repeat: int) -> Column:
    """Expected copies of a document of ``size`` words."""
    return F.exp(F.least(tilt * size, F.lit(math.log(max_repeat))))


def size_class(size: Column) -> Column:
    """Sizes up to 63 apart, larger ones by their leading six bits: under 4 % wide."""
    shift = F.greatest(F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double"))) - 5, F.lit(0)).cast("int")
    return size - F.pmod(size, F.pow(F.lit(2), shift).cast("long"))


def class_copies(sources: DataFrame, max_repeat: int) -> DataFrame:
    """Whole copies for every size class of a source, from the largest down.

    A class takes its own tokens' share plus what larger classes left over, as
    far as whole copies of its documents go.
    """
    start = F.struct(F.lit(0.0).alias("left"),
                     F.array().cast("array<struct<class:bigint,rate:double,copies:bigint>>").alias("done"))

    def take(state: Column, cell: Column) -> Column:
        mean = cell.tokens / cell.docs
        rate = document_rate(F.col("tilt"), mean, max_repeat)
        want = rate * cell.tokens + state.left
        copies = F.when(cell.tokens == 0, cell.docs).otherwise(
            F.greatest(F.lit(0), F.least(F.round(F.try_divide(want, mean)), max_repeat * cell.docs))).cast("bigint")
        done = F.struct(cell["class"].alias("class"), rate.alias("rate"), copies.alias("copies"))
        return F.struct((want - copies * mean).cast("double").alias("left"),
                        F.concat(state.done, F.array(done)).alias("done"))

    largest_first = F.sort_array("sizes", asc=False)
    return (sources.select("source", "source_size", "target",
                           F.explode(F.aggregate(largest_first, start, take).getField("done")).alias("_done"))
            .select("source", "source_size", "target", "_done.*"))


def mix_sources(documents: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target``, ``rate`` and ``copies`` to each document.

    A null source is a source of its own, a null text has no words.  The same
    rows always get the same copies: rows are ordered by id and text hash, and
    rows equal in both are interchangeable.  Documents without words are taken
    once.  Rows are dealt into parts of about ``PART_ROWS``, so the cells in
    which documents are ranked stay small however many rows a source has.
    """
    parts = -(-documents.count() // PART_ROWS) or 1
    sized = packed(documents, source=documents[source_col], size=word_count(documents[text_col]),
                   _order=F.struct(documents[id_col].alias("id"), F.xxhash64(documents[text_col]).alias("text")))
    sized = (sized.withColumn("class", size_class(F.col("size")))
             .withColumn("_part", F.pmod(F.xxhash64("_order", F.lit("part")), F.lit(parts)).cast("int")))
    cells = sized.groupBy("source", "class", "_part").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("size").alias("tokens")).checkpoint()
    classes = cells.groupBy("source", "class").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    sources = classes.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), F.sort_array(F.collect_list(F.struct("class", "docs", "tokens"))).alias("sizes"))
    tilted = balanced_tilts(source_targets(sources, weights, max_repeat), max_repeat)
    copies = class_copies(tilted.checkpoint(), max_repeat)

    # Deal a class's copies over its parts in proportion: first, last and next whole copy by running total.
    running = Window.partitionBy("source", "class").orderBy("_part")
    whole = Window.partitionBy("source", "class")
    plan = (cells.alias("c").join(copies.alias("k"), F.expr("c.source <=> k.source and c.class = k.class"))
            .select("c.source", "c.class", "c._part", "c.docs", "k.source_size", "k.target", "k.rate", "k.copies")
            .withColumn("_end", F.sum("docs").over(running)).withColumn("_all", F.sum("docs").over(whole))
            .withColumn("_start", F.col("_end") - F.col("docs")))
    # An outer join, though every cell has a plan: an inner one would count the words again to filter on them.
    rank = Window.partitionBy("source", "class", "_part").orderBy("_order")
    ranked = sized.withColumn("_rank", F.row_number().over(rank))
    joined = ranked.alias("x").join(plan.alias("p"), F.expr(
        "x.source <=> p.source and x.class = p.class and x._part = p._part"), "left")
    upto = lambda n: F.floor((F.col("p._start") + n) * F.col("p.copies") / F.col("p._all"))
    result = joined.select("x.row", "x.size", "p.source_size", "p.target", "p.rate",
                           (upto(F.col("x._rank")) - upto(F.col("x._rank") - 1)).cast("long").alias("copies"))
    return unpacked(result, **{c: F.col(c) for c in ("size", "source_size", "target", "rate", "copies")})
