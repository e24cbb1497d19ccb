"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The component (smallest id in it) of every node of the edges (a, b).

    Each turn every node takes the smallest label among its neighbours, then the
    label of that label's node, so long chains shrink fast. Labels are written out
    after each turn; only the number of changed ones comes to the driver.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a <> b").distinct())
    labels = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        near = (
            both.join(labels.select(F.col("a").alias("b"), F.col("label").alias("seen")), "b")
            .groupBy("a")
            .agg(F.min("seen").alias("seen"))
        )
        lower = labels.join(near, "a").select("a", F.col("label").alias("old"), F.least("label", "seen").alias("label"))
        jump = labels.select(F.col("a").alias("label"), F.col("label").alias("further"))
        labels = materialize(
            lower.join(jump, "label", "left").select("a", "old", F.least("label", "further").alias("label"))
        )
        if labels.where("old <> label").isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component_id"))
        labels = labels.drop("old")
