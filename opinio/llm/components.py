"""Grouping linked rows: bounded tiles of large candidate groups, and the smallest member of each component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.operators.components import connected


def tiles(rows: DataFrame, keys: list[str], member: Column, spread: Column, size: int) -> DataFrame:
    """Lay every group of equal ``keys`` out as tiles of about ``2 * size`` members.

    A group is dealt into parts of about ``size`` rows by the hash ``spread``;
    each pair of parts makes one tile, so every pair of rows meets in exactly
    one tile (``lo``, ``hi``) and no task holds a whole large group.  Members
    are structs ``(part, member)``; a pair inside one part belongs to the tile
    where ``lo == hi``.  Groups of one row are left out.
    """
    parts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(*keys, F.ceil(F.col("_n") / size).cast("int").alias("_parts")))
    dealt = (rows.select(*keys, member.alias("_member"), spread.alias("_spread"))
             .join(parts, keys)
             .withColumn("_part", F.pmod("_spread", "_parts").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    return (dealt.groupBy(*keys, F.least("_part", "_other").alias("lo"),
                          F.greatest("_part", "_other").alias("hi"))
            .agg(F.collect_list(F.struct(F.col("_part").alias("part"),
                                         F.col("_member").alias("member"))).alias("members"))
            .where(F.size("members") > 1))


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and undirected links, the smallest node of each component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def smallest_member(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, member) with ``root``, one node for each component, and ``component_id``, its smallest ``member``."""
    found = connected(links)
    rooted = nodes.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("member").alias("component_id"))
    return rooted.join(least, "root")
