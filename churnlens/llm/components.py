"""Connected components of a table of links, by passing on the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked ``node``: ``component``, the smallest id it reaches over ``links`` (``a``, ``b``).

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shorten by half each time. Nodes without
    links don't appear.
    """
    both = settle(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        taken = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        after = settle(taken.join(jump, "new", "left").select(
            "node", "component", F.least("new", F.coalesce("further", "new")).alias("new")))
        labels = after.select("node", F.col("new").alias("component"))
        if after.where("new < component").isEmpty():
            return labels
