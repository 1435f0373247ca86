"""Connected components of a graph given as an edge table, by joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.sources.store import stage

EDGE = "node long, root long"


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable from every node: ``node, root``, one row per node.

    ``edges`` has two id columns ``node`` and ``root``. Every step points the
    neighbours of a node to the smallest of them, first over all neighbours,
    then over the smaller ones, until the table stays the same; the number of
    steps grows with the logarithm of the longest chain. Steps are written
    below ``folder``, so lost executors repeat one step only.
    """
    current = stage(edges.where("node <> root").selectExpr("greatest(node, root) node", "least(node, root) root").distinct(), f"{folder}/0")
    before = None
    for step in count(1):
        both = current.unionByName(current.selectExpr("root node", "node root"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).selectExpr("node", "least(node, low) low")
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node <> root").distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").selectExpr("root node", "low root").where("node <> root")
        current = stage(small.unionByName(lowest.selectExpr("node", "low root")).distinct(), f"{folder}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.unionByName(current.selectExpr("root node", "root").distinct())
