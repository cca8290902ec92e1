"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.storage import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); a component is its smallest node.

    Each round gives every node, and the node it points at, the smallest label among its
    neighbours, then lets every node point where its label points.  Pointers double their reach, so
    the rounds grow with the logarithm of the longest chain; they end when no label changes.
    Smallest labels are aggregated before the shuffle, so a node with very many edges is no hot spot.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = scratch_table(both.where("a <> b").distinct(), "edges")
    labels = scratch_table(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                           .withColumn("component", F.col("node")), "labels")
    while True:
        nearest = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("least"))
                   .join(labels, F.col("a") == F.col("node")).select("a", "component", "least"))
        offers = (nearest.select(F.explode(F.array("a", "component")).alias("node"), F.col("least").alias("component"))
                  .union(labels).groupBy("node").agg(F.min("component").alias("component")))
        offers = scratch_table(offers, "labels")
        ahead = offers.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = scratch_table(offers.join(ahead, "component").select("node", F.col("next").alias("component")), "labels")
        changed = after.join(labels.withColumnRenamed("component", "was"), "node").where("component <> was")
        labels = after
        if changed.isEmpty():
            return labels
