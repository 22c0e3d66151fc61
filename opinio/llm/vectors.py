"""Near-duplicate vectors through iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns each vector into balanced binary
codes.  Vectors of small angle have codes of few differing bits, so they agree
on at least one of several short stretches of the code with near certainty;
each stretch is the key of one hash table.  Pairs that meet and whose whole
codes are close are reranked by the cosine of the original vectors.

At a cosine of 0.98 about one bit in sixteen differs, so a stretch of 16 bits
agrees with a chance of a third and one of twelve does with 99 %.  Unrelated
vectors share a stretch once in 65,536 times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import packed, prepare_workers, unpacked
from opinio.llm.components import roots, smallest_member, tiles

TABLES, KEY_BITS = 12, 16
BITS = TABLES * KEY_BITS  # whole 64-bit words
TILE = 1024


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """A projection (dimension, bits) whose signs are the codes.

    Blocks of at most ``dimension`` principal directions are rotated, each by
    alternating between the nearest binary codes and the rotation that fits
    them best.
    """
    rng = np.random.default_rng(seed)
    dimension = sample.shape[1]
    axes = np.linalg.svd(sample.T @ sample)[0]
    found = []
    while sum(p.shape[1] for p in found) < bits:
        width = min(dimension, bits - sum(p.shape[1] for p in found))
        basis = axes[:, :width]
        projected = sample @ basis
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        found.append(basis @ rotation)
    return np.concatenate(found, 1)


def codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Codes of vectors, one row of 64-bit words each."""
    return np.packbits(vectors @ projection >= 0, axis=1).view(np.uint64)


def table_keys(code: np.ndarray) -> np.ndarray:
    """The stretch of the code that each table looks up."""
    return code.view(np.uint16)


def tile_links(vectors: np.ndarray, code: np.ndarray, parts: np.ndarray, cross: bool, table: int,
               min_cosine: float, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile with at least ``min_cosine``, each in the first table where it meets only."""
    distance = np.zeros((len(code), len(code)), np.uint8)
    for word in code.T:
        distance += np.bitwise_count(word[:, None] ^ word)
    near = np.triu(distance <= max_bits, 1)
    if cross:
        near &= parts[:, None] != parts
    keys = table_keys(code)
    for earlier in range(table):
        near &= keys[:, None, earlier] != keys[:, earlier]
    a, b = np.nonzero(near)
    keep = [np.einsum("ij,ij->i", vectors[a[i:i + 65536]], vectors[b[i:i + 65536]]) >= min_cosine
            for i in range(0, len(a), 65536)]
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return a[keep], b[keep]


def _matrix(arrays: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v.values, np.float64) for v in arrays])


def _search(rotation: Broadcast, min_cosine: float, max_bits: int):
    """The functions that key vectors and that link the members of a tile."""

    @F.arrow_udf("array<int>")
    def keys(unit: pa.Array) -> pa.Array:
        found = table_keys(codes(_matrix(unit), rotation.value))
        return pa.array(found.astype(np.int32).tolist(), pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<node:bigint,root:bigint,links:bigint>>")
    def links(members: pa.Array, cross: pa.Array, table: pa.Array) -> pa.Array:
        out = []
        for group, is_cross, t in zip(members, cross.to_pylist(), table.to_pylist()):
            member = group.values.field("member")
            ids, copies = np.asarray(member.field("node")), np.asarray(member.field("copies"))
            matrix = _matrix(member.field("unit"))
            a, b = tile_links(matrix, codes(matrix, rotation.value), np.asarray(group.values.field("part")),
                              is_cross, t, min_cosine, max_bits)
            n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = roots(len(ids), a, b)
            out.append([{"node": int(ids[i]), "root": int(ids[root[i]]), "links": int(n[i])}
                        for i in np.nonzero(n)[0]])
        return pa.array(out, pa.list_(pa.struct(
            [("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])))

    return keys, links


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = 0.98, max_bits: int = 40,
                           sample_size: int = 4096) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each vector.

    Vectors of equal label link from ``min_cosine`` on.  ``n_links`` counts the
    directly linked other rows; ``component_id`` is the smallest id reachable,
    and ``kept`` marks the row that has it.  Null labels, and vectors that are
    null, empty, zero or hold null or non-finite components, link with nothing.
    Equal vectors are compared once, with their number of rows; vectors of
    different length never link.  The rotation is learned on about
    ``sample_size`` distinct vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    doubles = vectors[vector_col].cast("array<double>")
    square = F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x)
    sound = vectors[label_col].isNotNull() & (F.size(doubles) > 0) & (square > 0) & (square < float("inf"))
    unit = F.when(F.coalesce(sound, F.lit(False)), F.transform(doubles, lambda x: x / F.sqrt(square)))
    rows = packed(vectors, id=vectors[id_col], label=vectors[label_col], unit=unit)
    rows = rows.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit")))
    distinct = (rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("member"), F.first("label").alias("label"),
        F.first("unit").alias("unit")).checkpoint())

    sizes = [(r["d"], r["n"]) for r in distinct.groupBy(F.size("unit").alias("d")).agg(
        F.count(F.lit(1)).alias("n")).orderBy("d").collect()]
    found = spark.createDataFrame([], "node long, root long, links long")
    for dimension, count in sizes:
        same = distinct.where(F.size("unit") == dimension)
        share = min(1.0, sample_size / count)
        sample = same.where(F.pmod("node", F.lit(1_000_000)) < max(1, int(share * 1_000_000))).orderBy("node").limit(
            2 * sample_size).select("unit").collect() or same.orderBy("node").limit(1).select("unit").collect()
        keys, links = _search(spark.sparkContext.broadcast(learn_rotation(np.array([r["unit"] for r in sample]))),
                              min_cosine, max_bits)
        keyed = same.select("node", "copies", "label", "unit", F.posexplode(keys("unit")).alias("table", "key"))
        groups = tiles(keyed, ["label", "table", "key"], F.struct("node", "copies", "unit"), F.xxhash64("node"), TILE)
        found = found.unionByName(groups.select(
            F.explode(links("members", F.expr("lo < hi"), "table")).alias("x")).select("x.*"))
    found = found.checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = smallest_member(distinct.select("node", "member", "copies"),
                              found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = classes.join(counts, "node", "left").select("node", "component_id", "copies", "links")
    joined = rows.join(classes, "node", "left")
    component = F.coalesce("component_id", "id")
    return unpacked(joined, n_links=F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)),
                    component_id=component, kept=F.coalesce(component == F.col("id"), F.lit(False)))
