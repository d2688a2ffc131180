"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored


def _attach(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours (the larger or the smaller ones) at the least node among them and itself."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    side = F.col("v") > F.col("u") if larger else F.col("v") < F.col("u")
    moved = edges.join(low, "u").where(side).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved if larger else moved.union(low.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of ``links`` (columns a, b).

    Large-star and small-star steps alternate until every node points at its component's least
    node. Each round is a few shuffles of the links, and the number of rounds grows with the logarithm of the
    longest path. Nodes are longs; links may repeat, and a link from a node to itself is ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
            ).distinct()
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _attach(_attach(both, larger=True), larger=False).where("u > v").distinct()
