"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, so rounds grow with the logarithm of the longest
    path.  Labels are stored after each round; edges and labels stay distributed.
    """
    pairs = edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
    pairs = stored(pairs.union(pairs.select("other", "node")).where("node != other").distinct(), "graph_edges")
    labels = stored(pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("component")), "graph_labels")
    while True:
        near = pairs.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        heads = labels.select(F.col("node").alias("via"), F.col("component").alias("head"))
        after = stored(nearer.join(heads, "via", "left").select(
            "node", "before", F.least("via", F.coalesce("head", "via")).alias("component")), "graph_labels")
        labels = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return labels
