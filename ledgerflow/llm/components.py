"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns ``a`` and ``b``).

    Every round gives each node the smallest label next to it and then follows
    that label's own label, so chains shorten by half or more each time.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = lower.join(jump, "near").select("node", F.col("component").alias("before"), F.least("near", "far").alias("component"))
        moved = keep(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
