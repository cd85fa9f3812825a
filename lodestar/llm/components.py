"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import cut_lineage


def connected_components(links: DataFrame, max_steps: int = 100) -> DataFrame:
    """One row ``(node, component)`` per node of the links ``(a, b)``; component is its smallest node.

    Alternates two steps until nothing changes.  Each points the neighbours of a
    node at the smallest node among them: first its larger neighbours, then its
    smaller ones.  Chains halve with every round, and a round emits at most as
    many links as it read.  Each round is written to the shared checkpoint folder,
    so a lost executor costs one round.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                        .filter("node <> component").distinct())
    before = None
    for _ in range(max_steps):
        now = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, component) as decimal(38, 0)))")).first()
        if now == before or not now[0]:
            return edges
        before = now
        edges = cut_lineage(_point_smaller(_point_larger(edges)))
    raise RuntimeError(f"components did not settle in {max_steps} rounds")


def _point_larger(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest of the node and its neighbours."""
    both = edges.select(F.col("component").alias("centre"), F.col("node").alias("neighbour")).union(
        edges.select(F.col("node").alias("centre"), F.col("component").alias("neighbour")))
    smallest = both.groupBy("centre").agg(F.least(F.min("neighbour"), F.col("centre")).alias("smallest"))
    return (both.filter("neighbour > centre").join(smallest, "centre")
            .select(F.col("neighbour").alias("node"), F.col("smallest").alias("component")).distinct())


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = edges.join(smallest, "node").filter("component <> smallest").select(
        F.col("component").alias("node"), F.col("smallest").alias("component"))
    return moved.union(smallest.select("node", F.col("smallest").alias("component"))).distinct()
