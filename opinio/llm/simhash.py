"""SimHash near-duplicates, searched with tables of distances to reference fingerprints.

A fingerprint is a majority vote over the hashes of a text's word shingles.
Hamming distance is a metric, so two fingerprints within ``d`` bits of each
other differ by at most ``d`` in their distance to any reference.  Those
distances are precomputed per block of bits:

* a pair within ``d`` bits agrees on at least two of ``d + 2`` blocks, where
  all its distances are equal; equal distances on two blocks make the key
  under which pairs are looked for, so no link is missed;
* of the pairs that meet, those whose largest difference over all references
  exceeds ``d`` are discarded, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import packed, prepare_workers, unpacked
from opinio.llm.components import roots, smallest_member, tiles

PIVOTS = 15
TILE = 1024


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text; zero for one without words."""
    words = (text or b"").lower().split()  # on bytes, only A-Z and ASCII blanks count
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        hashes = [digest(b" ".join(words), 42)]
    else:
        hashes = [digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(shingle_words)))]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        block = np.array(hashes[start:start + 4096], ">u8").view(np.uint8)
        ones += np.unpackbits(block.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def block_masks(max_bits: int) -> list[int]:
    """``max_bits + 2`` masks that together cover the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    return [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]


def pivot_distances(prints: np.ndarray, mask: int = 2**64 - 1) -> np.ndarray:
    """Distances, on the bits of ``mask``, from each fingerprint to each reference."""
    pivots = np.random.default_rng(7).integers(0, 2**64, PIVOTS, np.uint64)
    return np.bitwise_count((prints[:, None] ^ pivots) & np.uint64(mask)).astype(np.int8)


def search_keys(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """One key per pair of blocks: equal whenever all distances on both blocks are."""
    radix = np.uint64(65) ** np.arange(PIVOTS, dtype=np.uint64)  # wraps; a clash only adds a candidate
    codes = [(pivot_distances(prints, m).astype(np.uint64) * radix).sum(1) for m in block_masks(max_bits)]
    odd = np.uint64(0x9E3779B97F4A7C15)
    return np.stack([(a * odd) ^ (b * odd >> np.uint64(29)) ^ b for a, b in combinations(codes, 2)], 1)


def tile_links(prints: np.ndarray, parts: np.ndarray, cross: bool, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``max_bits``: filtered by reference distances, then verified."""
    table = pivot_distances(prints)
    near = np.triu(np.ones((len(prints), len(prints)), bool), 1)
    for column in table.T[:4]:
        near &= np.abs(column[:, None] - column) <= max_bits
    if cross:
        near &= parts[:, None] != parts
    a, b = np.nonzero(near)
    keep = np.abs(table[a] - table[b]).max(1, initial=0) <= max_bits
    a, b = a[keep], b[keep]
    keep = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    return a[keep], b[keep]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one row (node) per distinct fingerprint.  Each tile returns
    a star per component instead of all its pairs, so the rows stay in
    proportion to the fingerprints however dense a group is.
    """
    prepare_workers(prints.sparkSession)

    @F.arrow_udf("array<bigint>")
    def keys(node: pa.Array) -> pa.Array:
        found = search_keys(np.asarray(node).view(np.uint64), max_bits).view(np.int64)
        offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(members: pa.Array, cross: pa.Array) -> pa.Array:
        out = []
        for group, is_cross in zip(members, cross.to_pylist()):
            rows = group.values
            ids = np.asarray(rows.field("member"))
            a, b = tile_links(ids.view(np.uint64), np.asarray(rows.field("part")), is_cross, max_bits)
            root = roots(len(ids), a, b)
            moved = np.nonzero(root != np.arange(len(ids)))[0]
            out.append([{"a": int(ids[i]), "b": int(ids[root[i]])} for i in moved])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    keyed = prints.select("node", F.posexplode(keys("node")).alias("table", "key"))
    groups = tiles(keyed, ["table", "key"], F.col("node"), F.xxhash64("node"), TILE)
    return groups.select(F.explode(links("members", F.expr("lo < hi"))).alias("link")).select("link.*")


def _components(documents: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document as ``row`` with its fingerprint ``node``, ``root``, which names its component, and ``component_id``."""
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("bigint")
    def prints(text: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in text), np.uint64, len(text))
        return pa.array(values.view(np.int64))

    printed = packed(documents, node=prints(documents[text_col].cast("binary")))
    distinct = printed.groupBy("node").agg(F.min(f"row.{id_col}").alias("member")).checkpoint()
    classes = smallest_member(distinct, fingerprint_links(distinct.select("node"), max_bits))
    # An outer join: an inner one would filter on the fingerprint and so compute it twice.
    return printed.join(classes.select("node", "root", "component_id"), "node", "left")


def _described(grouped: DataFrame) -> DataFrame:
    return unpacked(grouped, fingerprint=F.lower(F.lpad(F.hex("node"), 16, "0")), component_id=F.col("component_id"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document with its ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.  Null and
    empty texts have fingerprint zero and are linked like any other; null ids
    never name a component unless all its ids are null.  Repeated rows stay.
    """
    return _described(_components(documents, id_col, text_col, shingle_words, max_bits))


def keep_one(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each near-duplicate component: that of the smallest id.

    Rows that repeat this id are told apart by a hash of their text, and exact
    repeats leave one row.  Rows with null ids stay only if their component
    has no other.  Components that share an id keep one row each.
    """
    grouped = _components(documents, id_col, text_col, **options)
    # The winner is found on ids and hashes and then taken whole; a group is never gathered in one task.
    candidates = grouped.where(F.col("row").getField(id_col).eqNullSafe(F.col("component_id")))
    first = F.min_by(F.struct("row", "node", "component_id"), F.xxhash64(F.col("row").getField(text_col)))
    return _described(candidates.groupBy("root").agg(first.alias("kept")).select("kept.*"))
