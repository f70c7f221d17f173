"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node is connected to, as (``node``, ``component``).

    Each round gives every node the smallest label among its own and its
    neighbours', then the label that this label's node has by now. Following
    labels of labels doubles the reach, so the rounds grow with the logarithm of
    the longest path. Rounds end when no label changes. Repeated links,
    links from a node to itself and an empty table are allowed.
    """
    links = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x is not null and y is not null")
    edges = stored(links.unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("x").alias("node")).agg(F.least(F.min("y"), F.col("x")).alias("component")), "labels")
    while True:
        near = edges.join(labels.select(F.col("node").alias("y"), F.col("component").alias("seen")), "y")
        near = near.groupBy(F.col("x").alias("node")).agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "seen").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        lower = stored(
            lower.join(jump, "component").select("node", "was", F.least("component", "further").alias("component")), "labels"
        )
        labels = lower.select("node", "component")
        if lower.where("was <> component").isEmpty():
            return labels
