"""Text scores from a hierarchical Pitman-Yor language model over the whole vocabulary.

Every pair of tokens that precedes another has a restaurant, whose parent is
the restaurant of the last token alone; all of those share the root, which
holds every token of the training documents and one place for unseen ones.
Seatings are drawn by sweeps over all counts, and the predictive probabilities
of several sweeps are averaged.  The root has one table per token.

No task holds the whole model.  Token positions are dealt into buckets by the
last token of their context, so that a restaurant and its parent meet in one
task.  A first round of sweeps finds how many tables each bucket sends to the
root, a second one scores the positions under the common root.  A context too
frequent for one task is split by the token before it, a too frequent pair by
document; each part then has restaurants of its own.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import prepare_workers, word_count

END = b""  # no word is empty
BUCKET_TOKENS = 2_000_000
CHUNK_TOKENS = 3_000_000
DISCOUNTS = (0.5, 0.7, 0.8)  # root, one token of context, two
STRENGTH = 1.0
MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes | None) -> list[bytes]:
    """Blank-separated words with A-Z lower-cased, then the end token."""
    return [*(text or b"").lower().split(), END]


def token_hash(token: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(token, digest_size=8).digest(), "little")


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two."""
    c = (a ^ (b + MIX + (a << np.uint64(6)))) * MIX
    return c ^ (c >> np.uint64(32))


def squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes, those of equal weight together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def seat(customers: np.ndarray, room: np.ndarray, rooms: int, prior: np.ndarray, discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Tables per (room, dish), drawn by seating all customers anew.

    A customer opens a table with the probability that the seating so far
    gives.  The first few of a dish sit down one by one, later ones in groups
    of an eighth of those seated, so even 10**9 customers take few steps.
    """
    tables = np.minimum(customers, 1.0)
    opened = np.bincount(room, tables, rooms)
    active = np.nonzero(customers > 1)[0]
    seated = np.ones(len(active))
    while len(active):
        here, total = room[active], customers[active]
        group = np.minimum(np.maximum(1, seated // 8), total - seated)
        fresh = (STRENGTH + discount * opened[here]) * prior[active]
        new = rng.binomial(group.astype(np.int64), fresh / (fresh + seated - discount * tables[active]))
        tables[active] += new
        opened += np.bincount(here, new, rooms)
        seated += group
        left = seated < total
        active, seated = active[left], seated[left]
    return tables


def predictive(customers: np.ndarray, tables: np.ndarray, room: np.ndarray, rooms: int, base: np.ndarray,
               discount: float) -> np.ndarray:
    new = STRENGTH + discount * np.bincount(room, tables, rooms)
    return (customers - discount * tables + new[room] * base) / (STRENGTH + np.bincount(room, customers, rooms))[room]


def root_probability(guests: np.ndarray, total: float, types: int) -> np.ndarray:
    """P(token) at the root, where ``total`` guests eat ``types`` dishes; unseen tokens share one more place."""
    spare = (STRENGTH + DISCOUNTS[0] * types) / (types + 1)
    return (np.where(guests > 0, guests - DISCOUNTS[0], 0) + spare) / (STRENGTH + total)


@dataclass
class Restaurants:
    """Distinct (last token, token before it, next token) with their counts, and the rooms they belong to."""

    n: np.ndarray
    pair: np.ndarray  # room of both context tokens
    pairs: int
    below: np.ndarray  # index of (last, next) in the parents' lists
    last: np.ndarray  # room of each (last, next)
    dish: np.ndarray  # next token of each (last, next)
    size: int  # distinct tokens

    @classmethod
    def build(cls, before: np.ndarray, last: np.ndarray, following: np.ndarray, weight: np.ndarray,
              size: int) -> tuple[Restaurants, np.ndarray]:
        """The restaurants of all positions, and the place of each position in them."""
        rooms, room = np.unique(last.astype(np.int64) * size + before, return_inverse=True)
        cells, cell = np.unique(room * size + following, return_inverse=True)
        pair, dish = np.divmod(cells, size)
        parents, below = np.unique(rooms[pair] // size * size + dish, return_inverse=True)
        n = np.bincount(cell, weight, len(cells))
        return cls(n, pair, len(rooms), below, *np.divmod(parents, size), size), cell

    def sweeps(self, count: int, seed: int, root: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each sweep: P(next | both) of every cell, and the tables that each token has below the root.

        Without a given root, that of these restaurants alone is used and follows the sweeps.
        """
        rng = np.random.default_rng(seed)
        own = root is None
        if own:
            guests = np.bincount(self.dish[self.below], self.n, self.size)
            root = root_probability(guests, guests.sum(), np.count_nonzero(guests))
        two = root[self.dish][self.below]
        for _ in range(count):
            tables_two = seat(self.n, self.pair, self.pairs, two, DISCOUNTS[2], rng)
            guests_one = np.bincount(self.below, tables_two, len(self.dish))
            tables_one = seat(guests_one, self.last, self.size, root[self.dish], DISCOUNTS[1], rng)
            guests = np.bincount(self.dish, tables_one, self.size)
            if own:
                root = root_probability(guests, guests.sum(), np.count_nonzero(guests))
            one = predictive(guests_one, tables_one, self.last, self.size, root[self.dish], DISCOUNTS[1])
            two = predictive(self.n, tables_two, self.pair, self.pairs, one[self.below], DISCOUNTS[2])
            yield two, guests

    def probabilities(self, root: np.ndarray, sweeps: int = 6, burn_in: int = 2, seed: int = 9) -> np.ndarray:
        """P(next | both) of every cell, averaged over the sweeps after ``burn_in``."""
        total = np.zeros(len(self.n))
        for sweep, (two, _) in enumerate(self.sweeps(sweeps, seed, root)):
            if sweep >= burn_in:
                total += two
        return total / (sweeps - burn_in)


class Chunk:
    """Token numbers of some documents."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {END: 0}
        self.texts: list[np.ndarray] = []
        self.documents: list[tuple[int, bool]] = []
        self.size = 0

    def add(self, document: int, learned: bool, text: bytes | None) -> None:
        words, numbers = tokens(text), self.numbers
        self.texts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
        self.documents.append((document, learned))
        self.size += len(words)

    def positions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per position: the two tokens before and the token itself, and its document; a text starts after two ends."""
        lengths = np.array([len(t) for t in self.texts])
        following = np.concatenate(self.texts)
        starts = np.cumsum(lengths) - lengths
        last, before = np.roll(following, 1), np.roll(following, 2)
        last[starts] = before[starts] = 0
        before[starts[lengths > 1] + 1] = 0
        return np.stack([before, last, following]), np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(token_hash, self.numbers), np.uint64, len(self.numbers))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    chunk = Chunk()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("document", "learned", "text"))):
            chunk.add(*row)
            if chunk.size >= CHUNK_TOKENS:
                yield chunk
                chunk = Chunk()
    if chunk.size:
        yield chunk


@dataclass
class Deal:
    """Into how many buckets positions go, and in how many parts the contexts too frequent for one."""

    buckets: int
    frequent: np.ndarray  # sorted hashes of tokens and pairs
    parts: np.ndarray

    def parts_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.ones(len(keys), np.uint64)
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        return np.where(self.frequent[at] == keys, self.parts[at], 1).astype(np.uint64)

    def bucket(self, before: np.ndarray, last: np.ndarray, document: np.ndarray) -> np.ndarray:
        pair = mixed(last, before)
        key = mixed(last, pair % self.parts_of(last))
        parts = self.parts_of(pair)
        split = parts > 1
        key[split] = mixed(pair[split], document[split] % parts[split])
        return (key % np.uint64(self.buckets)).astype(np.int32)


SLICE = "bucket int, n long, vocabulary binary, types long, codes binary, documents binary, n_documents long"


def slices(chunk: Chunk, deal: Deal) -> Iterator[pa.RecordBatch]:
    """The chunk's positions by bucket, with the hashes of the tokens that each bucket needs."""
    codes, owner = chunk.positions()
    hashes = chunk.hashes()
    ids = np.array([d for d, _ in chunk.documents], np.int64).view(np.uint64)
    learned = np.array([x for _, x in chunk.documents], np.uint64)
    bucket = deal.bucket(hashes[codes[0]], hashes[codes[1]], ids[owner])
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=deal.buckets))
    for b, at in enumerate(np.split(order, ends[:-1])):
        if len(at):
            used = np.zeros(len(hashes), bool)
            own = codes[:, at]
            used[own] = True
            number = (np.cumsum(used) - 1).astype(np.uint32)
            documents, lengths = np.unique(owner[at], return_counts=True)
            about = np.concatenate([ids[documents], lengths.astype(np.uint64) * np.uint64(2) + learned[documents]])
            yield pa.RecordBatch.from_pylist([{
                "bucket": b, "n": len(at), "vocabulary": squeeze(hashes[used]), "types": int(used.sum()),
                "codes": squeeze(number[own].ravel()), "documents": squeeze(about), "n_documents": len(documents)}],
                pa.schema([("bucket", pa.int32()), ("n", pa.int64()), ("vocabulary", pa.binary()), ("types", pa.int64()),
                           ("codes", pa.binary()), ("documents", pa.binary()), ("n_documents", pa.int64())]))


def gather(table: pa.Table) -> tuple[np.ndarray, Restaurants, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one bucket: token hashes, restaurants, and per position its cell, next token and document; document ids."""
    rows = table.to_pylist()
    words = [expand(r["vocabulary"], r["types"], np.uint64) for r in rows]
    vocabulary = np.unique(np.concatenate(words))
    codes = np.concatenate([np.searchsorted(vocabulary, w).astype(np.int32)[
        expand(r["codes"], 3 * r["n"], np.uint32)].reshape(3, -1) for r, w in zip(rows, words)], 1)
    about = np.concatenate([expand(r["documents"], 2 * r["n_documents"], np.uint64).reshape(2, -1) for r in rows], 1)
    lengths = (about[1] >> np.uint64(1)).astype(np.int64)
    learned = np.repeat((about[1] & np.uint64(1)).astype(np.float32), lengths)
    restaurants, cell = Restaurants.build(*codes, learned, len(vocabulary))
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return vocabulary, restaurants, cell, codes[2], owner, about[0].view(np.int64)


def plan(rows: DataFrame) -> Deal:
    """Number of buckets and the frequent contexts, counted over all documents.

    A chunk reports a context only where it is more frequent than a quarter of
    what makes it too frequent in the whole.  This bounds what all other chunks
    hold of it; contexts for which the bounds leave a choice are counted again.
    """
    share = BUCKET_TOKENS // 8
    total = rows.agg(F.sum(word_count(F.col("text").cast("string")) + 1)).first()[0] or 0

    def count(reported: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> DataFrame:
        def run(batches):
            for chunk in chunks(batches):
                codes, _ = chunk.positions()
                before, last = chunk.hashes()[codes[:2]]
                keys, n = np.unique(np.concatenate([last, mixed(last, before)]), return_counts=True)
                own = reported(keys, n, chunk.size)
                yield pa.record_batch({"key": pa.array(keys[own].view(np.int64)), "n": pa.array(n[own]),
                                       "size": pa.array(np.full(own.sum(), chunk.size))})

        return rows.mapInArrow(run, "key long, n long, size long").groupBy("key").agg(
            F.sum("n").alias("n"), F.sum("size").alias("size"))

    parts = lambda n: -(-n // share)
    found = {}
    if total > share:
        bounds = count(lambda keys, n, size: 4 * n * total > share * size).withColumn(
            "most", F.expr(f"n + {share} * ({total} - size) div {4 * total}")).where(F.col("most") > share).collect()
        found = {r["key"] % 2**64: parts(r["n"]) for r in bounds}
        unsure = np.array([r["key"] for r in bounds if parts(r["n"]) != parts(r["most"])], np.int64).view(np.uint64)
        if len(unsure):
            found |= {r["key"] % 2**64: parts(r["n"]) for r in count(lambda keys, n, size: np.isin(keys, unsure)).collect()}
    frequent = sorted((k, p) for k, p in found.items() if p > 1)
    return Deal(max(1, -(-total // BUCKET_TOKENS)), np.array([k for k, _ in frequent], np.uint64),
                np.array([p for _, p in frequent], np.int64))


def score_documents(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Rows where ``learn`` holds train the model; all rows are scored.  A null
    text counts as empty, which leaves its end token.  If no row trains the
    model, all counts are zero and the scores are uniform.
    """
    prepare_workers(documents.sparkSession)
    rows = documents.select(documents[id_col].alias("id"), documents[text_col].cast("binary").alias("text"),
                            F.coalesce(learn, F.lit(False)).alias("learned")).withColumn("document", F.xxhash64("id", "text"))
    deal = plan(rows)
    ranges = -(-deal.buckets // 4)

    def deal_out(batches):
        for chunk in chunks(batches):
            yield from slices(chunk, deal)

    def send_tables(table: pa.Table) -> pa.Table:
        """Tables and training tokens of each of the bucket's tokens, one row for every range of hashes."""
        vocabulary, restaurants, _, _, _, _ = gather(table)
        *_, (_, guests) = restaurants.sweeps(2, table["bucket"][0].as_py())
        counts = np.bincount(restaurants.dish[restaurants.below], restaurants.n, len(vocabulary))
        part = vocabulary % np.uint64(ranges)
        sent = [(squeeze(vocabulary[own]), squeeze(np.concatenate([guests[own], counts[own]]).astype(np.int64)), int(own.sum()))
                for own in (part == r for r in range(ranges))]
        words, numbers, n = zip(*sent)
        return pa.table({"bucket": pa.array([table["bucket"][0].as_py()] * ranges, pa.int32()),
                         "range": pa.array(range(ranges), pa.int32()), "words": pa.array(words, pa.binary()),
                         "numbers": pa.array(numbers, pa.binary()), "n": pa.array(n, pa.int64())})

    def add_up(table: pa.Table) -> pa.Table:
        """The same over all buckets, sent back to each for its own tokens, with the sums of the range."""
        sent = table.to_pylist()
        words = [expand(r["words"], r["n"], np.uint64) for r in sent]
        numbers = np.concatenate([expand(r["numbers"], 2 * r["n"], np.int64).reshape(2, -1) for r in sent], 1)
        vocabulary, at = np.unique(np.concatenate(words), return_inverse=True)
        sums = np.stack([np.bincount(at, x, len(vocabulary)) for x in numbers]).astype(np.int64)
        own = np.split(at, np.cumsum([len(w) for w in words])[:-1])
        guests, trained, types = int(sums[0].sum()), int(sums[1].sum()), int(np.count_nonzero(sums[1]))
        return pa.table({"bucket": table["bucket"], "range": table["range"],
                         "numbers": pa.array([squeeze(sums[:, i].ravel()) for i in own], pa.binary()), "n": table["n"],
                         **{k: pa.array([v] * len(sent), pa.int64())
                            for k, v in (("guests", guests), ("trained", trained), ("types", types))}})

    def score(table: pa.Table, sums: pa.Table) -> pa.Table:
        """What the bucket's positions add to the scores of their documents."""
        vocabulary, restaurants, cell, following, owner, ids = gather(table)
        guests, counts = np.zeros((2, len(vocabulary)))
        part = vocabulary % np.uint64(ranges)
        for r in sums.to_pylist():
            own = part == r["range"]
            guests[own], counts[own] = expand(r["numbers"], 2 * r["n"], np.int64).reshape(2, -1)
        total, trained, types = (sum(sums[c].to_pylist()) for c in ("guests", "trained", "types"))
        found = np.log10(restaurants.probabilities(root_probability(guests, total, types), seed=table["bucket"][0].as_py()))
        base = np.log10((counts + 1) / (trained + types + 1))
        end = vocabulary == np.uint64(token_hash(END))
        add = lambda values: np.bincount(owner, values, len(ids))
        whole = lambda values: pa.array(add(values).astype(np.int64))
        return pa.table({"document": pa.array(ids), "copies": whole(end[following]), "n_tokens": whole(None),
                         "n_known": whole(counts[following] > 0), "train_tokens": pa.array([trained] * len(ids), pa.int64()),
                         "base_score": pa.array(add(base[following])), "score": pa.array(add(found[cell]))})

    dealt = rows.select("document", "learned", "text").mapInArrow(deal_out, SLICE)
    tables = dealt.groupBy("bucket").applyInArrow(send_tables, "bucket int, range int, words binary, numbers binary, n long")
    sums = tables.groupBy("range").applyInArrow(
        add_up, "bucket int, range int, numbers binary, n long, guests long, trained long, types long")
    parts = dealt.groupBy("bucket").cogroup(sums.groupBy("bucket")).applyInArrow(
        score, "document long, copies long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    # Rows that repeat id and text add up under one hash; each has one end token, which counts them.
    mean = lambda name: (F.sum(name) / F.sum("copies")).alias(name)
    scores = parts.groupBy("document").agg(mean("n_tokens").cast("long").alias("n_tokens"), mean("n_known").cast("long").alias("n_known"),
                                           F.max("train_tokens").alias("train_tokens"), mean("base_score"), mean("score"))
    return rows.select("id", "learned", "document").join(scores, "document").select(
        F.col("id").alias(id_col), "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score")
