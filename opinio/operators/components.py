"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.session import work_root


def connected(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (a, b): one row (node, root) per linked node.

    ``root`` is the smallest node of the component.  Links are rewired by
    alternating large-star and small-star steps until every node hangs on its
    root; each round is checkpointed in the shared folder.
    """
    work_root(links.sparkSession)
    edges = (links.where("a != b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    before = None
    while True:
        edges = edges.checkpoint()
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
                                ).first())
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        down = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(down, "hi")
        edges = (small.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(down.select("hi", F.col("m").alias("lo"))).distinct())
