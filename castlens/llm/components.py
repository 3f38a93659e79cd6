"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_minimum(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = pairs.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns a, b) with the smallest node they can reach.

    Returns (node, root) for every node that has a link to another one. Alternates two steps until
    nothing changes: each node hangs its larger neighbours on its smallest one, then its smaller
    neighbours. Both are a grouped minimum and a join, so a node with very many neighbours is
    combined map-side and never gathered. The number of rounds grows with the logarithm of the
    longest chain. Every round is checkpointed, so a lost executor costs one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        edges = _hang_on_minimum(outward).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
