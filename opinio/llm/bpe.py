"""Byte-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

The leaves of the tree hold the merge rank of each adjacent pair of symbols,
so the root names the leftmost pair of lowest rank.  A merge changes at most
three leaves, repaired in logarithmic time, which keeps even one "word" of a
hundred thousand characters cheap.  Each node covers sixteen children: most
words need the root only, whose minimum is a single built-in call.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import packed, prepare_workers, unpacked

#: How the vocabulary's byte-level model splits text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The characters of Unicode's White_Space property.
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that SPLIT never crosses: a run without blanks with the space before it, or blanks.
STRETCH = f" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
#: The most frequent stretches: one word in Latin letters, perhaps with a mark behind it, which SPLIT takes off.
PLAIN = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,;:!?]?)").fullmatch
NO_PAIR = 1 << 62
CACHED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, mapped to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encodes and decodes with the vocabulary of a tokenizer JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items()
                       if all(c in letters for c in token)}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        ranks, self.merged, self.joined = {}, {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            ranks[vocab[a], vocab[b]] = rank << 32
            self.merged[vocab[a], vocab[b]] = self.joined[rank << 32] = vocab[a + b]
        self.rank = ranks.get
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(SPLIT).findall
        self.stretches = re.compile(STRETCH).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    def merge_short(self, ids: list[int]) -> tuple[int, ...]:
        """``merge`` where the tree is its root alone: up to sixteen pairs, whose ranks stand in one list."""
        rank, joined = self.rank, self.joined
        leaves = [rank(pair, NO_PAIR) for pair in zip(ids, ids[1:])]
        while leaves and (low := min(leaves)) < NO_PAIR:
            at = leaves.index(low)
            ids[at] = new = joined[low]
            del ids[at + 1], leaves[at]
            if at < len(leaves):
                leaves[at] = rank((new, ids[at + 1]), NO_PAIR)
            if at:
                leaves[at - 1] = rank((ids[at - 1], new), NO_PAIR)
        return tuple(ids)

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one word: the leftmost lowest-rank pair merges until none is left."""
        ids = [self.first[b] for b in word]
        n = len(ids)
        if n <= 17:
            return self.merge_short(ids)
        rank = self.rank
        # A leaf is rank and position in one integer: the minimum is the leftmost lowest rank.
        leaves = [rank(pair, NO_PAIR) | i for i, pair in enumerate(zip(ids, ids[1:]))]
        tree = [leaves]
        while len(tree[-1]) > 1:
            below = tree[-1]
            tree.append([min(below[i:i + 16]) for i in range(0, len(below), 16)])
        top = tree[-1]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while top[0] < NO_PAIR:
            at = top[0] & 0xFFFFFFFF
            gone = after[at]
            ids[at] = new = self.merged[ids[at], ids[gone]]
            ids[gone] = -1
            right = after[at] = after[gone]
            left = before[at]
            leaves[at] = NO_PAIR
            if right < n:
                before[right] = at
                leaves[gone] = NO_PAIR
                leaves[at] = rank((new, ids[right]), NO_PAIR) | at
            if left >= 0:
                leaves[left] = rank((ids[left], new), NO_PAIR) | left
            changed = {max(left, 0) >> 4, at >> 4, min(gone, n - 2) >> 4}
            for below, level in zip(tree, tree[1:]):
                for i in changed:
                    level[i] = min(below[i << 4:(i << 4) + 16])
                changed = {i >> 4 for i in changed}
        return tuple([i for i in ids if i >= 0])

    def _stretch(self, stretch: str) -> tuple[int, ...]:
        plain = PLAIN(stretch)
        words = self.split(stretch) if plain is None else plain.groups() if plain[2] else (stretch,)
        if len(words) == 1:
            return self.merge(stretch.encode())
        known = self.known
        for word in words:
            if word not in known:
                known[word] = self.merge(word.encode())
        return tuple(chain.from_iterable(map(known.__getitem__, words)))

    def _encode_plain(self, text: str) -> list[int]:
        stretches = self.stretches(text)
        if len(self.known) > CACHED_WORDS:  # words still in use move over from the earlier half of the cache
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        for stretch in {*stretches}:
            if stretch not in known:
                known[stretch] = earlier.get(stretch) or self._stretch(stretch)
        return list(chain.from_iterable(map(known.__getitem__, stretches)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written out in it become their own ids."""
        if not self.specials or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return [i for part in self.specials.split(text) if part
                for i in ([self.special[part]] if part in self.special else self._encode_plain(part))]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(definition: str) -> BytePairCoder:
    return BytePairCoder(definition)


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None,
                     text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded_text``, the text that those ids give back.

    ``tokenizer_file`` is a byte-level BPE definition on the driver, by default
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.  A null text
    counts as empty: no ids and an empty decoded text.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def code(text: pa.Array) -> pa.Array:
        coder = _coder(definition.value)
        arrays, texts, ends = [], [], [0]
        for value in text:
            ids = coder.encode(value.as_py() or "")
            arrays.append(np.array(ids, np.int32))
            texts.append(coder.decode(ids))
            ends.append(ends[-1] + len(ids))
        flat = np.concatenate(arrays) if arrays else np.array([], np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        return pa.StructArray.from_arrays([lists, pa.array(texts, pa.string())], ["ids", "text"])

    coded = packed(documents, coded=code(documents[text_col]))
    return unpacked(coded, token_ids=F.col("coded.ids"), decoded_text=F.col("coded.text"))
