"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.columns import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every greater neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    return both.filter(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(smallest, "a").filter(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest.select("a", F.col("root").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), ``root`` being the smallest node that it is connected to.

    Both star steps keep what is connected, and repeating them leaves each node
    linked to its root alone. Links of a node to itself are ignored, as are
    links with a null end.
    """
    edges = stored(links.filter(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
