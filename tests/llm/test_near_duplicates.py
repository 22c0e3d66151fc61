"""SimHash and vector near-duplicates against all-pairs searches, and the component search."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from opinio.llm import components, simhash, vectors


def classes(pairs, ids):
    """Smallest reachable id of each id, by plain flooding."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def texts():
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "délta", "eps ilon", "zeta", "eta"]
    base = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(30)]
    edited = [t + " " + rng.choice(words) for t in base for _ in range(3)]
    return base + edited + base[:5] + [None, "", " \t\n", "A", "a", "A b", "x " * 20_000]


def test_documents_match_all_pairs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(texts())]
    data = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(data).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == classes(pairs, prints)
    kept = simhash.keep_one(data).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.component_id for r in got.values()})


def test_unrelated_texts_under_one_id_are_kept(spark):
    rows = [(1, "alpha beta gamma delta"), (1, "one two three four five six"), (2, "alpha beta gamma delta")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == rows[:2]


def test_search_over_small_tiles_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(1)
    center = int(rng.integers(0, 2**63))
    near = {center ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False)) for _ in range(150)}
    prints = np.array(sorted(near | {int(x) for x in rng.integers(0, 2**63, 100)}), np.uint64)
    nodes = [int(x) for x in prints.view(np.int64)]
    links = simhash.fingerprint_links(spark.createDataFrame([(n,) for n in nodes], "node long"))
    got = {r.node: r.root for r in components.connected(links).collect()}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert {n: got.get(n, n) for n in nodes} == classes(pairs, nodes)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components.connected(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("tile", [8, 1024])
def test_vectors_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 32))
    rows = [(i, [float(x) for x in centers[i % 12] * (1 + i % 3) + rng.normal(size=32) * 0.08], i % 12 % 3)
            for i in range(150)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(10)] + [(rows[3][0], rows[3][1], rows[3][2])]
    odd = [(300, None, 1), (301, [0.0] * 32, 1), (302, [float("nan")] * 32, 1), (303, [1.0, None], 1),
           (304, rows[0][1], None), (305, [], 1), (306, [1.0, 2.0], 1), (307, [2.0, 4.0], 1), (None, rows[5][1], 7)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in rows]
    n, pairs = [0] * len(rows), []
    for a in range(len(rows)):
        for b in range(a):
            if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98:
                n[a] += 1
                n[b] += 1
                pairs.append((rows[a][0], rows[b][0]))
    component = classes(pairs, {r[0] for r in rows})
    want = sorted((r[0], n[i], component[r[0]]) for i, r in enumerate(rows))
    got = vectors.near_duplicate_vectors(data).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id is not None and r.vec_id < 300) == want
    odd_rows = {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id is None or r.vec_id >= 300}
    assert odd_rows == {i: (0, i) for i in (300, 301, 302, 303, 304, 305, None)} | {306: (1, 306), 307: (1, 306)}
