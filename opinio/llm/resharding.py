"""Resharding with the fewest moved bytes, as a minimum-cost flow.

The rows of every old shard are cut into blocks by a hash.  The flow network
leads from old shards (supply: their bytes) to new shards (capacity: their
share of all bytes); staying is free and moving costs one per byte.  Its
solution says how many bytes go from where to where, and whole blocks are
chosen to carry them, largest first.  The network and the block totals have a
size set by the parameters, not by the data.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.llm.common import packed, unpacked


def transfers(supply: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard, moving as few as possible.

    Successive shortest augmenting paths over the residual network.  Old shard
    ``i`` and new shard ``i`` are the same place.  Capacities must hold the supply.
    """
    if sum(capacity) < sum(supply):
        raise ValueError("the new shards can't hold all bytes")
    source, sink = ("source",), ("sink",)
    room: dict = defaultdict(dict)
    cost: dict = {}

    def edge(a, b, size, price):
        room[a][b], room[b][a] = size, 0
        cost[a, b], cost[b, a] = price, -price

    for i, size in enumerate(supply):
        edge(source, ("old", i), size, 0)
        for j in range(len(capacity)):
            edge(("old", i), ("new", j), size, int(i != j))
    for j, size in enumerate(capacity):
        edge(("new", j), sink, size, 0)
    while True:
        distance, parent, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b, size in room[a].items():
                if size > 0 and distance[a] + cost[a, b] < distance.get(b, float("inf")):
                    distance[b], parent[b] = distance[a] + cost[a, b], a
                    queue.append(b)
        if sink not in parent:
            break
        path = [sink]
        while path[-1] != source:
            path.append(parent[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow
    return {(i, j): room["new", j]["old", i] for i in range(len(supply)) for j in range(len(capacity))
            if room["new", j]["old", i]}


def place_blocks(blocks: list[tuple[int, int, int]], capacity: list[int],
                 old_shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block, bytes), following the cheapest transfers."""
    supply = [0] * old_shards
    for old, _, size in blocks:
        supply[old] += size
    left = transfers(supply, capacity)
    placed = {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        new = max((j for i, j in left if i == old), key=lambda j: (left[old, j], j == old, -j), default=old)
        placed[old, block] = new
        if (old, new) in left:
            left[old, new] -= size
    return placed


def reshard(documents: DataFrame, old_shard: Column, size: Column, order: Column, old_shards: int,
            new_shards: int, blocks_per_shard: int = 256) -> DataFrame:
    """Add ``old_shard``, ``shard``, ``block`` and ``slot`` to each document.

    New shards hold near equal bytes, as near as one block allows.  ``slot``
    counts from 0 without gaps inside each new shard: blocks follow each other,
    and rows inside a block follow ``order``.  Every row gets a place, null and
    repeated ones included.
    """
    rows = packed(documents, _old=old_shard.cast("int"), _size=size.cast("long"), _order=order)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_order", F.lit("block")), F.lit(blocks_per_shard)).cast("int"))
    totals = rows.groupBy("_old", "_block").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    everything = sum(t["size"] for t in totals)
    capacity = [everything // new_shards + (i < everything % new_shards) for i in range(new_shards)]
    placed = place_blocks([(t["_old"], t["_block"], t["size"]) for t in totals], capacity, old_shards)
    start, plan = [0] * new_shards, []
    for t in sorted(totals, key=lambda t: (t["_old"], t["_block"])):
        new = placed[t["_old"], t["_block"]]
        plan.append((t["_old"], t["_block"], new, start[new]))
        start[new] += t["n"]
    table = documents.sparkSession.createDataFrame(plan, "_old int, _block int, _shard int, _start long")
    rank = F.row_number().over(Window.partitionBy("_old", "_block").orderBy("_order"))
    slotted = rows.withColumn("_rank", rank).join(F.broadcast(table), ["_old", "_block"], "left")
    return unpacked(slotted, old_shard=F.col("_old"), shard=F.col("_shard"), block=F.col("_block"),
                    slot=F.col("_start") + F.col("_rank") - 1)


def rewrite(placed: DataFrame, path: str) -> DataFrame:
    """Write the shards that gain or lose rows to ``path`` and return all rows from where they now are.

    Each affected shard gets a ``shard=`` folder with all its rows and columns.
    Shards whose rows all stay are not written again.  ``reshard`` leaves every
    block in one task, so blocks are written as they lie and several tasks
    share a large shard.
    """
    ways = placed.select("old_shard", "shard").distinct().collect()
    affected = sorted({s for way in ways if way["old_shard"] != way["shard"] for s in way})
    (placed.where(F.col("shard").isin(affected)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    written = placed.sparkSession.read.schema(placed.schema).parquet(path).select(placed.columns)
    if {way["shard"] for way in ways} <= set(affected):
        return written
    return written.unionByName(placed.where(~F.col("shard").isin(affected)))
