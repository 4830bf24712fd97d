"""Connected components of an undirected graph, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (columns ``a``, ``b``), which name a component by its smallest node.

    Every round hangs the neighbours of a node on the smallest of them, first those
    above the node, then those below.  Components become stars in a number of rounds
    that grows with the logarithm of their size, also for long chains.  A round is
    two aggregations and two joins over at most as many edges as there were.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = checkpointed(edges)
    while not _are_stars(edges):
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        below = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = checkpointed(below.union(least.toDF("high", "low")).distinct())
    return edges.toDF("node", "component").union(edges.select("low", "low").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    several = edges.groupBy("high").count().where("count > 1")
    return several.isEmpty() and edges.join(edges.select(F.col("low").alias("high")).distinct(), "high", "left_semi").isEmpty()
