"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaframe.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it can reach.

    Returns ``(node, component)`` for all nodes other than the smallest of
    their component.  Nodes are longs; edges with a null end are ignored.

    Alternates two steps until nothing changes: every node first links its
    larger neighbours to its smallest neighbour, then its smaller ones.  Each
    step is an aggregation and a join, so a node with very many neighbours is
    never gathered in one place, and the number of rounds grows with the
    logarithm of the longest chain.  Each round is written to the shared
    checkpoint folder.
    """
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = (both.join(least, "a").where("b > a")
              .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = (up.join(least, "a").where("b <> least")
                .select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = cut_lineage(down.union(least.select("a", F.col("least").alias("b"))).distinct(),
                            "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
