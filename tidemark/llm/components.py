"""Connected components of a links table, found by contracting it with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import staged


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join up the components of ``labels`` that ``links`` connect.

    ``labels`` has each node's component (``node``, ``component``: its
    smallest node); ``links`` has pairs of nodes (``a``, ``b``) that occur in
    it.  Each pass sends every component to its smallest neighbour and drops
    links that have become internal, so stars vanish in two or three passes
    and chains halve at least.
    """
    a, b = labels.toDF("a", "ca"), labels.toDF("b", "cb")
    pairs = links.join(a, "a").join(b, "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    while True:
        pairs = staged(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if pairs.isEmpty():
            return labels
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "smallest")
        moved = smallest.withColumnRenamed("a", "component")
        labels = staged(labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")
        pairs = pairs.join(smallest.toDF("a", "ta"), "a").join(smallest.toDF("b", "tb"), "b").select(F.col("ta").alias("a"), F.col("tb").alias("b"))
