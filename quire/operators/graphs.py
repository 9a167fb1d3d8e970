"""Connected components of a link table, by min-label propagation with pointer jumping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame,
                         store: Callable[[DataFrame, str], DataFrame] = lambda df, _: df.checkpoint()) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is its smallest node.

    In each round a node takes the smallest label around it, then that label's own label, so rounds
    grow with the logarithm of a component's width. ``store`` keeps the labels after every round; a node
    with very many links is combined before the shuffle. Links with a NULL end are ignored.
    """
    edges = store(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = store(edges.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("component")), "labels")
    while True:
        around = (edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
                  .withColumnRenamed("a", "near"))
        lowered = labels.join(around, labels.node == around.near).select(
            "node", F.col("component").alias("before"), F.least("component", "low").alias("component"))
        jump = labels.select(F.col("node").alias("target"), F.col("component").alias("root"))
        following = store(lowered.join(jump, lowered.component == jump.target).select(
            "node", "before", F.least("component", "root").alias("component")), "labels")
        labels = following.select("node", "component")
        if following.where("before <> component").isEmpty():
            return labels
