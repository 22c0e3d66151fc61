"""Near-duplicate reviews by Jaccard similarity of their token sets.

MinHash with banding (locality-sensitive hashing), verified exactly:

1. each review's set of distinct non-empty filtered tokens gets a
   collision-safe id (SHA-256 of its sorted JSON form); reviews with the
   very same set are pairs with similarity 1 and need no hashing;
2. each token is hashed once in the JVM (``xxhash64``); a vectorised pandas
   UDF turns a set's token hashes into ``bands * rows`` MinHash values with
   multiply-shift hashing (NumPy, one matrix per set);
3. sets sharing a band key *and* a length class become candidates -- an
   equi-join, never a cross join.  Two sets with similarity >= t have sizes
   within a factor t, so each set is keyed under its geometric length class
   and the next one, which splits the buckets of common band keys;
   A large table takes its bands a few at a time and frees the disk that
   each pass needed before the next one starts;
4. a candidate whose parity bits already prove too many different tokens is
   dropped before it is stored: texts made of common phrases give far more
   candidates than similar pairs;
5. the others are verified with the exact Jaccard similarity
   (``array_intersect`` / ``array_union``), so every returned pair is a
   true pair with its exact score.  With 30 bands of 8 rows a pair at
   similarity 0.8 is missed with probability about 0.004, while pairs at
   0.5 become candidates with probability about 0.11.

Pairs can also be gathered into groups of reviews that copy one another,
directly or through further copies.  Groups are formed on distinct sets, so a
text posted a million times adds a million rows and no pairs.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.operators.components import connected
from opinio.session import output_path, ship_package, shuffles_freed

BANDS = 30
ROWS = 8
PARITY_WORDS = 4
PASS_KEYS = 10_000_000  # band keys that meet in one pass


def token_sets(docs: DataFrame, tokens_col: str = "filtered_words", key: str = "review_id",
               min_tokens: int = 5) -> DataFrame:
    """``(key, set_id, tokens)`` for documents with at least ``min_tokens`` distinct tokens."""
    tokens = F.array_sort(F.array_distinct(F.filter(F.col(tokens_col), lambda t: t != "")))
    # The outer generator keeps the size filter from being pushed below the
    # text stages, which would run them twice.
    sets = docs.select(F.inline_outer(F.array(F.struct(F.col(key).alias(key),
                                                       tokens.alias("tokens")))))
    return (
        sets
        .where(F.size("tokens") >= min_tokens)
        .withColumn("set_id", F.sha2(F.to_json("tokens"), 256))
    )


def _minhash_udf(n_hashes: int, seed: int):
    """A pandas UDF: array of 64-bit token hashes -> ``n_hashes`` MinHash values."""
    rng = np.random.default_rng(seed)
    mult = rng.integers(1, 2**63, size=n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    add = rng.integers(0, 2**63, size=n_hashes, dtype=np.uint64)
    shift = np.uint64(32)
    chunk_tokens = 16384

    @F.pandas_udf("array<bigint>")
    def minhash(hashes: pd.Series) -> pd.Series:
        # Rows are processed in chunks of at most ``chunk_tokens`` tokens: one
        # (n_hashes x tokens) matrix per chunk, then a per-row minimum.
        out = []
        start = 0
        lengths = hashes.map(len).to_numpy()
        while start < len(hashes):
            stop, total = start, 0
            while stop < len(hashes) and (stop == start or total + lengths[stop] <= chunk_tokens):
                total += lengths[stop]
                stop += 1
            x = np.concatenate([np.asarray(h, dtype=np.int64) for h in hashes.iloc[start:stop]])
            with np.errstate(over="ignore"):
                values = (mult[:, None] * x.view(np.uint64)[None, :] + add[:, None]) >> shift
            offsets = np.concatenate(([0], np.cumsum(lengths[start:stop])[:-1]))
            mins = np.minimum.reduceat(values, offsets, axis=1).astype(np.int64)
            out.extend(list(mins.T))
            start = stop
        return pd.Series(out)

    return minhash


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS, seed: int = 42,
                  keep: tuple[str, ...] = ("set_id",)) -> DataFrame:
    """One row per set: the ``keep`` columns and the keys of its bands, ``band_0``, ``band_1``, ...

    Keys have 32 bits, which halves their space; a chance match costs one comparison.
    """
    hashes = F.transform("tokens", lambda t: F.xxhash64(t))
    signed = sets.select(*keep, _minhash_udf(bands * rows, seed)(hashes).alias("sig"))
    return signed.select(*keep, *[F.hash(F.lit(b), F.slice("sig", b * rows + 1, rows)).alias(f"band_{b}")
                                  for b in range(bands)])


def jaccard(a: str, b: str):
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    union = F.size(F.array_union(F.col(a), F.col(b)))
    return inter / union


def pairs_within(rows: DataFrame, keys: list[str], member: str, carry: tuple[str, ...] = (),
                 part_rows: int = 1000) -> DataFrame:
    """Pairs of ``rows`` with equal ``keys`` and different ``member``: columns end in ``_a`` and ``_b``, a before b.

    Each group is dealt into parts of about ``part_rows`` rows and joined part
    by part, so the pairs of one very large group spread over many tasks.
    """
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("_parts"),
                                    F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    dealt = rows.join(parts, keys).select(
        *keys, member, *carry, F.pmod(F.xxhash64(member), "_parts").cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other"))
    side = lambda suffix, first, second: dealt.select(
        *keys, F.col(first).alias("_pa"), F.col(second).alias("_pb"),
        *[F.col(c).alias(f"{c}_{suffix}") for c in (member, *carry)])
    return (side("a", "_own", "_other").join(side("b", "_other", "_own"), [*keys, "_pa", "_pb"])
            .where(F.col(f"{member}_a") < F.col(f"{member}_b")).drop("_pa", "_pb"))


def parity_bits(tokens: str, words: int = PARITY_WORDS) -> Column:
    """A struct of ``words`` 64-bit numbers in which each token of a set flips one bit.

    Two sets differ in at least as many tokens as these numbers differ in bits.
    """
    hashes = F.transform(tokens, lambda t: F.xxhash64(t))
    one = F.lit(1).cast("long")

    def word(w: int) -> Column:
        own = F.filter(hashes, lambda h: F.pmod(F.shiftrightunsigned(h, 6), F.lit(words)) == w)
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.pmod(h, F.lit(64)).cast("int"))))

    return F.struct(*[word(w).alias(f"w{w}") for w in range(words)])


def candidate_pairs(sets: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs ``(node_a, node_b)`` of ``sets`` (node, n, tokens, parity) that may reach ``threshold``.

    Most band keys belong to one set only.  They are dropped while a row is
    four numbers wide; what is left gets its parity bits, and a pair whose
    bits already show too many different tokens is never stored.  Only the
    pairs outlast a pass over some of the bands.
    """
    spark = sets.sparkSession
    path = output_path(spark, "set_bands", uuid.uuid4().hex)
    length_class = F.floor(F.log(F.col("n")) / math.log(1.0 / threshold))
    total = F.col("n_a") + F.col("n_b")
    different = reduce(Column.__add__, [F.bit_count(F.col(f"parity_a.w{w}").bitwiseXOR(F.col(f"parity_b.w{w}")))
                                        for w in range(PARITY_WORDS)])
    with shuffles_freed(spark):
        minhash_bands(sets, bands, rows, keep=("node", "n")).write.parquet(f"{path}/keys")
        keys = spark.read.parquet(f"{path}/keys")
        at_once = max(1, PASS_KEYS // max(1, keys.count()))
        for first in range(0, bands, at_once):
            own = F.array(*[f"band_{b}" for b in range(first, min(first + at_once, bands))])
            keyed = keys.select("node", "n", F.posexplode(own).alias("band", "band_key"))
            shared = keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("band_key", "band"))).where("_n > 1")
            (shared.drop("_n").withColumn("length_class", F.explode(F.array(length_class, length_class + 1)))
             .join(sets.select("node", "parity"), "node").write.mode("overwrite").parquet(f"{path}/shared"))
            (pairs_within(spark.read.parquet(f"{path}/shared"), ["band_key", "band", "length_class"], "node", ("n", "parity"))
             .where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold)
             .where(different <= total * ((1 - threshold) / (1 + threshold)) + 1e-6)
             .select("node_a", "node_b").distinct().write.mode("append").parquet(f"{path}/pairs"))
    return spark.read.parquet(f"{path}/pairs").distinct()


def similar_sets(docs: DataFrame, threshold: float = 0.8, tokens_col: str = "filtered_words",
                 key: str = "review_id", min_tokens: int = 5, bands: int = BANDS,
                 rows: int = ROWS) -> tuple[DataFrame, DataFrame]:
    """``members`` (key, set_id) and the pairs ``(set_a, set_b, jaccard)`` of similar distinct sets.

    The token sets and the similar pairs feed several branches of the plan, so
    they are computed once and stored as Parquet in the shared folder, which
    takes a small part of the space of a checkpoint.
    """
    spark = docs.sparkSession
    path = output_path(spark, "token_sets", uuid.uuid4().hex)
    ship_package(spark)
    with shuffles_freed(spark):
        token_sets(docs, tokens_col, key, min_tokens).write.parquet(f"{path}/members")
        members = spark.read.parquet(f"{path}/members")
        (members.select("set_id", "tokens").dropDuplicates(["set_id"])
         .select("set_id", F.xxhash64("set_id").alias("node"), F.size("tokens").alias("n"), "tokens",
                 parity_bits("tokens").alias("parity")).write.parquet(f"{path}/sets"))
        sets = spark.read.parquet(f"{path}/sets")

        side = lambda s: sets.select(F.col("node").alias(f"node_{s}"), F.col("set_id").alias(f"set_{s}"), F.col("tokens").alias(f"t{s}"))
        (candidate_pairs(sets, threshold, bands, rows).join(side("a"), "node_a").join(side("b"), "node_b")
         .select("set_a", "set_b", jaccard("ta", "tb").alias("jaccard"))
         .where(F.col("jaccard") >= threshold).write.parquet(f"{path}/similar"))
    return members.select(key, "set_id"), spark.read.parquet(f"{path}/similar")


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, tokens_col: str = "filtered_words",
                         key: str = "review_id", min_tokens: int = 5, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    """Pairs ``key_a < key_b`` whose token sets have Jaccard similarity >= ``threshold``."""
    members, similar = similar_sets(docs, threshold, tokens_col, key, min_tokens, bands, rows)
    ma = members.select(F.col(key).alias("_ka"), F.col("set_id").alias("set_a"))
    mb = members.select(F.col(key).alias("_kb"), F.col("set_id").alias("set_b"))
    across = similar.join(ma, "set_a").join(mb, "set_b").select("_ka", "_kb", "jaccard")
    within = pairs_within(members.select("set_id", F.col(key).alias("_k")), ["set_id"], "_k").select(
        F.col("_k_a").alias("_ka"), F.col("_k_b").alias("_kb"), F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("_ka", "_kb").alias(f"{key}_a"),
        F.greatest("_ka", "_kb").alias(f"{key}_b"),
        "jaccard",
    )


def copied_groups(docs: DataFrame, threshold: float = 0.8, tokens_col: str = "filtered_words",
                  key: str = "review_id", min_tokens: int = 5) -> DataFrame:
    """Documents joined by chains of similar pairs: key, ``group_id`` and ``group_reviews``.

    ``group_id`` is the smallest key of the group; documents without a copy
    are left out.
    """
    members, similar = similar_sets(docs, threshold, tokens_col, key, min_tokens)
    roots = connected(similar.select(F.col("set_a").alias("a"), F.col("set_b").alias("b")))
    rooted = members.join(roots, F.col("set_id") == F.col("node"), "left").select(
        key, F.coalesce("root", "set_id").alias("_root"))
    groups = rooted.groupBy("_root").agg(
        F.min(key).alias("group_id"), F.count(F.lit(1)).alias("group_reviews")).where("group_reviews > 1")
    return rooted.join(groups, "_root").select(key, "group_id", "group_reviews")
