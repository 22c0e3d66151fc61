"""Passages of a benchmark in training texts, found by shared word windows and removed.

A window is ten consecutive words of a benchmark item; a shorter item is one
window.  The windows are few, so they are sent to every task as a hash table and
each text is scanned where it lies.  A scan looks at every fifth word only: any
occurrence of a ten-word window covers six words that start at such a place, so
the hash table is keyed by the six-word runs inside the windows, and a match
counts only if the whole window then agrees word by word.

Everything here is SQL expressions; texts never pass through Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import packed, unpacked

WINDOW = 10
BROADCAST_BYTES = 64 << 20
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_WITH_LEAD = f"[{BLANKS}]*+[^{BLANKS}]++"
TAIL = rf"[{BLANKS}]*+\z"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, f"[{BLANKS}]+"), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each different window once: its text ``phrase``, its ``length`` in words, and ``items``, the ids that hold it."""
    windows = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - WINDOW, F.lit(0)) + 1),
                                    lambda i: F.slice(w, i, WINDOW))
    split = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    return (split.select("item_id", F.explode(windows(F.col("words"))).alias("window"))
            .groupBy(F.array_join("window", " ").alias("phrase"), F.size("window").alias("length"))
            .agg(F.collect_set("item_id").alias("items")))


def _stride(length: int) -> int:
    return max(1, length // 2)


def _seed(window: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), F.slice(window, start, length - _stride(length) + 1))


def _seeds(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The runs of words by which a scan can meet a window, and how far into the window each begins."""
    window = F.split("phrase", " ")
    at = reduce(lambda rest, n: F.when(F.col("length") == n, F.transform(
        F.sequence(F.lit(0), F.lit(_stride(n) - 1)),
        lambda i: F.struct(i.alias("offset"), _seed(window, i + 1, n).alias("seed")))).otherwise(rest),
        lengths, F.lit(None))
    return windows.select("phrase", "length", F.explode(at).alias("at")).select("phrase", "length", "at.*")


def _scan(texts: DataFrame, seeds: DataFrame, lengths: list[int]) -> DataFrame:
    """All occurrences (digest, first word, length, phrase) of the windows behind ``seeds``."""
    def places(w: Column, n: int) -> Column:
        last = F.size(w) - (n - _stride(n))
        found = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(_stride(n))),
                            lambda i: F.struct(i.alias("place"), _seed(w, i, n).alias("key")))
        return F.when(last >= 1, found).otherwise(F.slice(found, 1, 0))

    # A one-element array binds the words, which are otherwise split anew at every place.
    bound = F.transform(F.array("words"), lambda w: F.concat(*[places(w, n) for n in lengths]))[0]
    placed = texts.select("digest", "words", F.explode(bound).alias("at")).select("digest", "words", "at.*")
    first = F.col("place") - F.col("offset")
    same = F.array_join(F.slice("words", F.greatest(first, F.lit(1)), F.col("length")), " ") == F.col("phrase")
    return (placed.join(F.broadcast(seeds), (F.col("key") == F.col("seed")) & (first >= 1) & same)
            .select("digest", first.alias("first"), "length", "phrase").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``leaked_items`` to ``docs`` (text).

    ``hit_words`` are the positions, from 1, of the words inside any occurrence
    of a window of ``benchmark`` (item_id, text); ``leaked_items`` are the
    different ids of items with such a window.  Both are empty arrays where
    nothing is found.  Null and empty texts have no words and no windows.  An
    item without id marks words but isn't listed.  Equal texts are scanned alike
    and each row keeps its result; input columns named like a result give way.

    Windows beyond ``BROADCAST_BYTES`` are scanned for in several passes, so what
    every task holds is bounded whatever the size of the benchmark.
    """
    windows = benchmark_windows(benchmark)
    total, lengths = windows.agg(F.sum(F.octet_length("phrase") + 64) * (WINDOW // 2), F.collect_set("length")).first()
    lengths = sorted(lengths)
    rows = packed(docs, words=words(docs["text"]), digest=F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256))
    counted = rows.select("row", "digest", F.size("words").cast("long").alias("n_words"))
    if not lengths:
        nothing = F.array().cast("array<int>")
        return unpacked(counted, n_words=F.col("n_words"), hit_words=nothing,
                        leaked_items=F.array().cast(windows.schema["items"].dataType))
    passes = -(-total // BROADCAST_BYTES)
    texts = rows.select("digest", "words")
    part = lambda i: windows.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == i)
    hits = reduce(DataFrame.unionByName,
                  [_scan(texts, _seeds(part(i), lengths), lengths) for i in range(passes)])

    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("first", "length")), lambda w: F.sequence(w["first"], w["first"] + w["length"] - 1)))))
    leaks = hits.groupBy("digest").agg(covered.alias("hit_words"))
    items = (hits.select("digest", "phrase").join(windows, "phrase")
             .select("digest", F.explode("items").alias("item")).distinct()
             .groupBy("digest").agg(F.collect_list("item").alias("leaked_items")))
    found = counted.join(leaks.join(items, "digest", "left"), "digest", "left")
    empty = lambda name: F.coalesce(F.col(name), F.array().cast(found.schema[name].dataType))
    return unpacked(found, n_words=F.col("n_words"), hit_words=empty("hit_words"), leaked_items=empty("leaked_items"))


def remove_documents(found: DataFrame) -> DataFrame:
    """The rows of ``find_leaks`` that hold no window."""
    return found.where(F.size("hit_words") == 0)


def remove_spans(found: DataFrame) -> DataFrame:
    """The rows of ``find_leaks`` with every hit word, and what separates it from the word before, cut from ``text``."""
    pieces = F.regexp_extract_all("text", F.lit(WORD_WITH_LEAD), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(1), F.col("n_words").cast("int")), F.col("hit_words"))
    rest = F.transform(F.array(pieces), lambda p: F.array_join(F.transform(kept, lambda i: F.get(p, i - 1)), ""))[0]
    return found.withColumn("text", F.when(F.size("hit_words") == 0, F.col("text")).otherwise(
        F.concat(rest, F.regexp_extract("text", TAIL, 0))))
