"""Ranked search of documents by words, with best positions as the stopping rule.

A document's score is a sum over the query's terms, so each term has a list of
documents by falling share of the score.  The lists of a query are read from the
top in step.  Each document met is looked up in all lists, which gives its whole
score and marks its place in every list.  A list's best position is the end of
its unbroken run of marked places; no unseen document can score more than the
sum of the shares there.  The search stops once the k-th best score lies above it.

Documents are indexed once, with only the terms of the queries.  Every task
searches blocks of a bounded number of entries, and the best results of all
blocks are ranked together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.llm.common import prepare_workers, stored

QUERY_BYTES = 32 << 20
BLOCK_ENTRIES = 2_000_000
FIRST_STEP = 64
# Every byte of a non-ASCII character is 0x80 or more, so UTF-8 bytes split like the characters.
TERM = re.compile(rb"[0-9a-z\x80-\xFF]+")
LENGTH_SHARE = 90


def terms(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return TERM.findall((text or b"").lower())


class Entries(NamedTuple):
    """One term's documents in a block: by falling share of the score, and by document with their place in that order."""

    docs: np.ndarray
    shares: np.ndarray
    by_doc: np.ndarray
    places: np.ndarray


def best_positions(lists: list[Entries], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over ``lists``, equal sums by document, and their sums."""
    seen = [np.zeros(len(entries.docs) + 1, bool) for entries in lists]
    best = [0] * len(lists)
    scored = np.zeros(n_docs, bool)
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth, step, longest = 0, FIRST_STEP, max((len(entries.docs) for entries in lists), default=0)
    while depth < longest:
        met = np.unique(np.concatenate([entries.docs[depth:depth + step] for entries in lists]))
        met = met[~scored[met]]
        scored[met] = True
        sums, limit = np.zeros(len(met), np.int64), 0
        for i, entries in enumerate(lists):
            at = np.minimum(np.searchsorted(entries.by_doc, met), len(entries.by_doc) - 1)
            held = entries.by_doc[at] == met
            places = entries.places[at[held]]
            sums[held] += entries.shares[places]
            seen[i][places] = True
            best[i] += int(np.argmin(seen[i][best[i]:]))
            limit += int(entries.shares[best[i] - 1]) if best[i] < len(entries.docs) else 0
        docs, scores = np.concatenate([docs, met]), np.concatenate([scores, sums])
        order = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[order], scores[order]
        if len(docs) == k and scores[-1] > limit:
            break
        depth, step = depth + step, 2 * step
    return docs[scores > 0], scores[scores > 0]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts for less in long
    documents and when repeated.  Only scores above 0 are returned, equal ones by
    doc_id.  Null and empty texts have no terms.  Rows with equal doc_id are
    ranked one by one; queries with equal item_id are one query of all their
    terms.  Queries are held by every task, ``QUERY_BYTES`` of text at a time;
    larger sets are searched in several passes.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    size = queries.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    part = lambda i: queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
    found = reduce(DataFrame.unionByName, [_search_pass(docs, part(i), k) for i in range(passes)])
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_pass(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    asked: dict[object, set[bytes]] = {}
    for item_id, text in queries.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        asked.setdefault(item_id, set()).update(terms(bytes(text or b"")))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}

    id_field = docs.schema["doc_id"]
    schema = T.StructType([T.StructField("doc_id", id_field.dataType), T.StructField("n_terms", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])
    index = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                   .mapInArrow(_indexer(numbers), schema), "index")
    n_docs, n_terms = index.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    weights = np.zeros(len(numbers), np.int64)
    for number, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[number] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))

    wanted = [np.array([numbers[t] for t in sorted(own)], np.int64) for own in asked.values()]
    out = T.StructType([T.StructField("item_id", queries.schema["item_id"].dataType),
                        T.StructField("doc_id", id_field.dataType), T.StructField("score", T.LongType())])
    return index.where(F.size("terms") > 0).mapInArrow(
        _searcher(list(asked), wanted, weights, n_docs, n_terms or 1, k, BLOCK_ENTRIES), out)


Batches = Iterator[pa.RecordBatch]


def _indexer(numbers: dict[bytes, int]) -> Callable[[Batches], Batches]:
    def index(batches: Batches) -> Batches:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch.column("text"):
                found = Counter(terms(text.as_py()))
                own = numbers.keys() & found.keys()
                lengths.append(found.total())
                held.append([numbers[t] for t in own])
                counts.append([found[t] for t in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return index


def _blocks(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Rows gathered until they hold ``size`` index entries."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _lists(block: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int) -> dict[int, Entries]:
    """Entries of every term in a block, whose documents are numbered by row."""
    column = lambda name: block.column(name).combine_chunks()
    sizes = pc.list_value_length(column("terms")).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
    term, count = (column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    length = column("n_terms").to_numpy()
    damping = 100 - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // n_terms
    share = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[doc]))
    ranked = np.lexsort((doc, -share, term))
    edges = np.flatnonzero(np.diff(term[ranked], prepend=-1, append=-1))
    lists = {}
    for first, last in zip(edges[:-1], edges[1:]):
        own = ranked[first:last]
        places = np.argsort(doc[own])
        lists[int(term[own[0]])] = Entries(doc[own], share[own], doc[own][places], places)
    return lists


def _searcher(ids: list, wanted: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
              k: int, size: int) -> Callable[[Batches], Batches]:
    def find(batches: Batches) -> Batches:
        for block in _blocks(batches, size):
            block = block.take(pc.sort_indices(block, sort_keys=[("doc_id", "ascending")], null_placement="at_start"))
            lists = _lists(block, weights, n_docs, n_terms)
            items, rows, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for item_id, own in zip(ids, wanted):
                docs, sums = best_positions([lists[t] for t in own.tolist() if t in lists], block.num_rows, k)
                items += [item_id] * len(docs)
                rows.append(docs)
                scores.append(sums)
            doc_ids = block.column("doc_id").combine_chunks().take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(items, type=pa.array(ids).type), doc_ids,
                                              pa.array(np.concatenate(scores))], ["item_id", "doc_id", "score"])

    return find
