"""Connected components of a graph that is stored as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from faresight.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``root``. Each round links the neighbours of a node to the smallest among
    them, first the larger ones and then the smaller ones, until every node
    hangs directly on its root. That takes a number of rounds that grows with
    the logarithm of the longest path. Nulls and links of a node to itself
    are left out. Every round is written to the shared folder.
    """
    ordered = lambda df: df.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = stored(ordered(links).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node without smaller neighbours is its own minimum, so the larger
        # neighbours of every node now point at the smallest one around it.
        larger = stored(ordered(larger).distinct(), "links")
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(low, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))
        )
        after = stored(ordered(smaller).distinct(), "links")
        flat = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty()
        if flat and after.groupBy("a").count().where("count > 1").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        edges = after
