"""Source mixing, resharding and URL verdicts."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from opinio.llm import mixing, resharding, url_filter


def plain_targets(sizes, weights=(1, 2, 3), limit=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, rest = {}, set(order), sum(sizes.values())
    while open_sources:
        share = rest / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if share * weight[s] > limit * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in open_sources}
        for s in over:
            target[s] = limit * sizes[s]
            rest -= target[s]
        open_sources -= over
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * min(2000, int(rng.paretovariate(1) * 20)), rng.choice(["a"] * 12 + ["b", "c", "d", "é", None]), "x")
            for i in range(3000)]
    rows += [(5000 + i % 2, "same text", "b", "x") for i in range(400)] + [(None, None, "c", "x"), (6000, "", "empty", "x")]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(data).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = plain_targets(sizes)
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == sizes[source] and abs(r.target - target) < 1e-6 * (1 + target) for r in own)
        assert abs(sum(r.copies * r.size for r in own) - target) <= max(0.02 * target, 20)
    again = mixing.mix_sources(data.repartition(5)).collect()
    key = lambda rs: sorted((r.doc_id or -1, r.copies) for r in rs)
    assert key(got) == key(again)


def plain_rates(sizes, target, limit=3):
    rate = lambda tilt, n: math.exp(min(tilt * n, math.log(limit)))
    low, high = -20.0, 20.0
    for _ in range(200):
        tilt = (low + high) / 2
        low, high = (tilt, high) if sum(n * rate(tilt, n) for n in sizes) < target else (low, tilt)
    return {n: rate(tilt, n) for n in sizes}


def test_rates_depend_on_size(spark):
    # Sizes below 64 have a class each, so the rates are those of the single documents.
    sizes = {"a": [1, 2, 2, 5, 40, 60, 60] * 9, "b": [3, 10, 30, 60] * 5, "c": [7, 8, 50], "d": [0], "e": [1] * 40}
    rows = [(i, "w " * n, source) for i, (source, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    targets = plain_targets({s: sum(own) for s, own in sizes.items()})
    for source in "abce":
        want = plain_rates(sizes[source], targets[source])
        assert all(math.isclose(r.rate, want[r.size], rel_tol=1e-5) for r in got if r.source == source)
    assert len({r.rate for r in got if r.source == "a"}) == 5
    assert [r.copies for r in got if r.source == "d"] == [1]


def test_empty_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_transfers_move_the_fewest_bytes():
    rng = random.Random(5)
    for _ in range(50):
        supply = [rng.randrange(4) for _ in range(3)]
        capacity = [rng.randrange(4) for _ in range(2)]
        capacity.append(max(0, sum(supply) - sum(capacity)))
        flow = resharding.transfers(supply, capacity)
        assert [sum(f for (i, _), f in flow.items() if i == a) for a in range(3)] == supply
        assert all(sum(f for (_, j), f in flow.items() if j == b) <= capacity[b] for b in range(3))
        units = [i for i, s in enumerate(supply) for _ in range(s)]
        fewest = min(sum(i != j for i, j in zip(units, to)) for to in itertools.product(range(3), repeat=len(units))
                     if all(to.count(j) <= capacity[j] for j in range(3)))
        assert sum(f for (i, j), f in flow.items() if i != j) == fewest
    with pytest.raises(ValueError):
        resharding.transfers([5], [4])


def test_shards_are_even_and_gapless(spark, scratch_dir):
    rng = random.Random(6)
    rows = [(i if i % 50 else None, rng.randrange(1, 400)) for i in range(4000)] + [(7, 9)] * 300
    data = spark.createDataFrame(rows, "doc_id long, size long")
    order = F.struct("doc_id", "size")
    placed = resharding.reshard(data, F.pmod(F.xxhash64(order), F.lit(3)), F.col("size"), order, 3, 5)
    got = placed.collect()
    by_shard = {s: [r for r in got if r.shard == s] for s in range(5)}
    assert len(got) == len(rows)
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(s for _, s in rows) / 5) < 0.02 * sum(s for _, s in rows)
    moved = resharding.rewrite(placed, f"{scratch_dir}/shards")
    assert moved.columns == placed.columns
    plain = lambda rows: sorted(tuple(-1 if v is None else v for v in r) for r in rows)
    assert plain(moved.collect()) == plain(got)
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == len(rows)


def test_untouched_shards_are_not_written(spark, scratch_dir):
    # Shard 2 keeps its rows; 0 and 1 exchange some.
    rows = [(i, i % 3, 1 if i % 3 == 0 and i < 30 else i % 3, i) for i in range(90)]
    placed = spark.createDataFrame(rows, "doc_id long, old_shard int, shard int, slot long")
    moved = resharding.rewrite(placed, f"{scratch_dir}/shards")
    assert sorted(map(tuple, moved.collect())) == sorted(rows)
    assert {r.shard for r in spark.read.parquet(f"{scratch_dir}/shards").select("shard").distinct().collect()} == {0, 1}
    nothing = resharding.rewrite(placed.limit(0), f"{scratch_dir}/none")
    assert nothing.count() == 0 and nothing.columns == placed.columns


URLS = [None, "", "no scheme", "HTTP://A.Example.NET/en/x?q=1", "http://example.net/de/", "https://net", "x://net/",
        "http://badexample.net/en/", "http://example.com/de/1#a", "http://example.com/DE/1", "http://a.org/fr/?x://b",
        "http://a.org/en/", "http://example.com?x=/de/", "http://é.org/fr/ü"] + [f"http://s{i}.example.com/en/{i}" for i in range(40)]


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]
    data = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(data, rules).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        path = rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, best and best.text)
        assert got[i].verdict == best.verdict if best else got[i].verdict in ("allow", "block")
    assert {r.verdict for r in url_filter.judge_urls(data, []).collect()} == {"allow"}
    assert url_filter.judge_urls(data.limit(0), rules).count() == 0
