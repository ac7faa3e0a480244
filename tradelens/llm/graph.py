"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import settled


def components(links: DataFrame, keep: Callable[..., DataFrame] = settled) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every end of a link ``a``, ``b``.

    Each round a node takes the smallest label among its own, its neighbours' and
    that of the node its label names; the last one shortens long chains, so rounds
    grow with the logarithm of a chain's length. A hub with very many links is an
    ordinary skewed join key. Self-links and repeated links do no harm. ``keep`` cuts the
    lineage of a table, given with the columns to deal it out by.
    """
    edges = keep(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "b")
    labels = keep(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "component")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = edges.join(labels, edges["a"] == labels["node"]).select(F.col("b").alias("node"), "component")
        far = labels.select(F.col("node").alias("far"), F.col("component").alias("further"))
        jumped = labels.join(far, labels["component"] == far["far"]).select("node", F.col("further").alias("component"))
        labels = keep(near.union(jumped).groupBy("node").agg(F.min("component").alias("component")), "component")
