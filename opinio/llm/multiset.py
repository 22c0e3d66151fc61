"""Order-independent document fingerprints from a homomorphic multiset hash.

A text is the multiset of its paragraphs.  Each paragraph is hashed to a wide
vector, and the fingerprint is the sum of those vectors, each lane modulo a
power of two.  Sums don't depend on order, so texts with the same paragraphs
have the same fingerprint, and adding or subtracting one paragraph's vector
inserts or deletes it without the rest of the text.

The first lanes hold hashes of whole paragraphs and decide equality.  In the
others every piece of a few words adds +1 or -1 to one lane, both chosen by
its hash, so that the cosine of two fingerprints estimates how many pieces
their texts share.  A piece starts at every word, so a word added or removed
changes only the pieces around it.  Long runs without blanks, as in Chinese,
have pieces of a few characters as well.  The copies of a piece in a paragraph
are numbered and hashed with their number, so that a repeated word spreads
over all lanes instead of outweighing the rest in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.llm.common import packed, unpacked

HASH_LANES, HASH_BITS = 4, 56
PIECE_LANES, PIECE_BITS = 64, 32
# At the start of every word: this word and up to two that follow it in the paragraph.
PIECE = r"(?<!\S)(?=(\S++(?:[^\S\n]++\S++){0,2}+))"
# The same by characters, inside runs of more than 16 characters without a blank.  The hash
# picks one in RUN_SHARE of these pieces, so that a run weighs about as much as words of its length.
RUN = r"\S{17}"
RUN_PIECE = r"(?<=\S{16})(?=(\S{1,6}))"
RUN_SHARE = 6
PARAGRAPH = "\n"
# Steps by which the copies before a piece are counted: enough for any text that fits into a row.
STEPS = [1 << bit for bit in range(30, -1, -1)]
# Copies are numbered from 0 again after this many, so endless repetitions of one phrase stay alike.
COPY_NUMBERS = 8192


def _modulo(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit((1 << bits) - 1))


def _hash_lane(paragraphs: Column, lane: int) -> Column:
    return F.aggregate(paragraphs, F.lit(0).cast("bigint"), lambda total, p: _modulo(
        total + _modulo(F.xxhash64(p, F.lit(lane)), HASH_BITS), HASH_BITS))


def _numbered(pieces: Column) -> Column:
    """Hashes of a paragraph's pieces; every copy after the first is hashed with its number."""
    def numbered(hashes: Column, own: Column, place: Column) -> Column:
        # Equal hashes stand together: walk back to the first of them in ever smaller steps.
        first = F.aggregate(F.array(*map(F.lit, STEPS)), place, lambda at, step: F.when(
            (at >= step) & (F.get(hashes, at - step) == own), at - step).otherwise(at))
        repeated = (place > 0) & (F.get(hashes, place - 1) == own)
        return F.when(repeated, F.xxhash64(own, (place - first) % COPY_NUMBERS)).otherwise(own)

    hashes = F.array(F.sort_array(F.transform(pieces, lambda p: F.xxhash64(p))))
    return F.transform(hashes, lambda h: F.transform(h, lambda own, place: numbered(h, own, place)))[0]


def _piece_letters(paragraph: Column) -> Column:
    """One ASCII character per piece of a paragraph, naming its lane and sign."""
    pieces = lambda pattern: _numbered(F.regexp_extract_all(paragraph, F.lit(pattern), F.lit(1)))
    in_runs = F.filter(pieces(RUN_PIECE), lambda h: F.pmod(F.shiftright(h, 7), F.lit(RUN_SHARE)) == 0)
    every = F.when(paragraph.rlike(RUN), F.concat(pieces(PIECE), in_runs)).otherwise(pieces(PIECE))
    return F.array_join(F.transform(every, lambda h: F.char(_modulo(h, 7))), "")


def fingerprint(text: Column) -> Column:
    """The fingerprint vector of a text; a null text counts as empty, which has one empty paragraph."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.split(text, PARAGRAPH, -1)
    whole = [_hash_lane(paragraphs, lane) for lane in range(HASH_LANES)]
    letters = F.array_join(F.transform(paragraphs, _piece_letters), "")
    without = lambda all_letters, code: F.length(F.replace(all_letters, F.char(code), F.lit("")))
    lanes = F.transform(F.array(letters), lambda all_letters: F.transform(
        F.sequence(F.lit(0), F.lit(PIECE_LANES - 1)),
        lambda lane: _modulo((without(all_letters, lane + PIECE_LANES) - without(all_letters, lane)).cast("bigint"),
                             PIECE_BITS)))[0]
    return F.concat(F.array(*whole), lanes)


def _lanewise(a: Column, b: Column, sign: int) -> Column:
    bits = lambda lane: F.when(lane < HASH_LANES, F.lit((1 << HASH_BITS) - 1)).otherwise(F.lit((1 << PIECE_BITS) - 1))
    return F.transform(a, lambda x, lane: (x + sign * F.get(b, lane)).bitwiseAND(bits(lane)))


def insert(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both ``a`` and ``b``."""
    return _lanewise(a, b, 1)


def delete(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return _lanewise(a, b, -1)


def as_text(vector: Column) -> Column:
    """The fingerprint as one hexadecimal string."""
    width = lambda lane: F.when(lane < HASH_LANES, F.lit(HASH_BITS // 4)).otherwise(F.lit(PIECE_BITS // 4))
    return F.lower(F.array_join(F.transform(vector, lambda x, lane: F.lpad(F.hex(x), width(lane), F.lit("0"))), ""))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, else the cosine of their piece lanes, from 0 to 1."""
    half = 1 << (PIECE_BITS - 1)
    signed = lambda x: ((x + half).bitwiseAND(F.lit(2 * half - 1)) - half).cast("double")
    lanes = lambda v: F.slice(v, HASH_LANES + 1, PIECE_LANES)
    dot = lambda x, y: F.aggregate(F.zip_with(lanes(x), lanes(y), lambda p, q: signed(p) * signed(q)),
                                   F.lit(0.0), lambda total, z: total + z)
    norm = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(a == b, F.lit(1.0)).when(norm == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(a, b) / norm)))


def with_next(rows: DataFrame, key: str, text: str, buckets: int, **derived: Column) -> DataFrame:
    """Add ``next``, the ``text`` of the row that follows by ``key``; the first row follows the last.

    ``derived`` columns are computed from ``text``, once a row, and stand both
    in the result and in ``next``.  The rows are cut into ``buckets`` ranges of
    the key and each range is ordered on its own, so no task sees the whole
    table.  A range's last row takes the first row of the next range that has
    any.  Null keys come first; rows with equal keys are ordered by a hash of
    ``text``.  Input columns named like a new one give way.
    """
    steps = [i / buckets for i in range(1, buckets)]
    bounds = rows.agg(F.percentile_approx(key, steps, 10 * buckets)).first()[0] if steps else []
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds or []))]).cast(f"array<{dict(rows.dtypes)[key]}>")
    ranged = packed(rows, range=F.coalesce(F.size(F.filter(edges, lambda e: e <= rows[key])), F.lit(0)),
                    order=F.struct(rows[key].alias("key"), F.xxhash64(rows[text]).alias("text")))
    own = F.struct(F.col(text), *[F.col(name) for name in derived])
    # The first rows alone are few: what is derived from their texts is computed after they are found.
    firsts = (ranged.groupBy("range").agg(F.min_by(F.col("row").getField(text), "order").alias(text))
              .withColumns(derived).select("range", own.alias("first")))
    following = F.lead("first").over(Window.orderBy("range"))
    start = F.first("first").over(Window.orderBy("range"))
    after = firsts.select("range", F.coalesce(following, start).alias("after"))
    ready = (ranged.withColumn(text, F.col("row").getField(text)).withColumns(derived)
             .select("row", "range", "order", own.alias("own")))
    lead = F.lead("own").over(Window.partitionBy("range").orderBy("order"))
    joined = ready.withColumn("lead", lead).join(F.broadcast(after), "range", "left")
    return unpacked(joined, **{name: F.col("own").getField(name) for name in derived},
                    next=F.coalesce("lead", "after"))
