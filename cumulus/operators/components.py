"""Connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.sources.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    links holds node pairs (a, b) in any direction. Each round ties all
    neighbours of a node to the smallest of them, which at least halves the
    length of long chains; it ends when every component is a star around its
    smallest node. No component is ever gathered in one place: a round is an
    aggregation and a join. Returns (node, component).
    """

    def both_ways(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a <> b")
        return pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = checkpointed(both_ways(links))
    seen, now = None, state(edges)
    while now != seen:
        least = edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        moved = edges.join(least, F.col("a") == F.col("node"))
        edges = checkpointed(both_ways(moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select(F.col("node").alias("a"), F.col("low").alias("b")))))
        seen, now = now, state(edges)
    return edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
