"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.common import written


def _tidy(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node to its smaller one."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_ends(merged: DataFrame) -> DataFrame:
    """Points every ``old`` node at the end of its way over ``new`` nodes, doubling the stride each time."""
    while True:
        ahead = merged.select(F.col("old").alias("new"), F.col("new").alias("next"))
        jumped = merged.join(ahead.hint("merge"), "new", "left").select("old", F.coalesce("next", "new").alias("new"), F.col("next").isNotNull().alias("moved"))
        jumped = written(jumped, "components")
        merged = jumped.select("old", "new")
        if jumped.filter("moved").isEmpty():
            return merged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has the long columns ``a`` and ``b``. In each round every node
    points at the smallest neighbour below it and merges into the node where
    these pointers end; links are carried over to the nodes that remain. Two
    rounds at least halve the nodes with links, and a chain of pointers is
    followed in steps that double, so long chains take few steps too.
    Tables are written between steps, which keeps plans short. Joins merge
    sorted rows: these tables grow with the graph, but compress so well that
    Spark would take them for small and broadcast them from the driver.
    """
    links = written(_tidy(links), "components")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        merged = _to_ends(written(links.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")), "components"))
        labels = labels.join(merged.hint("merge"), F.col("component") == F.col("old"), "left")
        labels = written(labels.select("node", F.coalesce("new", "component").alias("component")), "components")
        links = links.join(merged.hint("merge"), F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b").distinct()
        links = links.join(merged.hint("merge"), F.col("b") == F.col("old"), "left").select("a", F.coalesce("new", "b").alias("b"))
        links = written(_tidy(links), "components")
    return labels
