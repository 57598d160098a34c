"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    return edges.groupBy(node).agg(F.min(other).alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node in it) of every node that ``edges`` (a, b) link.

    Each step hangs nodes on the least neighbour known so far, so the number of steps grows with the
    logarithm of the graph's size, and the number of edges never grows. Links of a node to itself
    and null nodes don't count.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        small = edges.join(_least(edges, "a", "b"), "a")
        edges = (small.select("a", F.col("least").alias("b"))
                 .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
        both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
        edges = stored(both.join(_least(both, "a", "b"), "a").where("b > a")
                       .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "links")
