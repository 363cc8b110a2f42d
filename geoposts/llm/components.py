"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoposts.operators.ranking import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of the component of each linked node: ``node, component``.

    ``links`` has the columns ``a`` and ``b``.  In each round a node takes the
    least label around it and then the label of that label, so the number of
    rounds grows with the logarithm of a component's width.  A node with very
    many links is reduced within the tasks before the shuffle.
    """
    around = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(around.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        near = (
            around.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label")
        )
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        lower = materialize(
            lower.join(above, "label", "left").select("node", "before", F.least("label", "next").alias("component"))
        )
        labels = lower.select("node", "component")
        if lower.where("component < before").isEmpty():
            return labels
