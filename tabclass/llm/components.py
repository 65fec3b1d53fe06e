"""Connected components by alternating large-star and small-star.

Large-star points every larger neighbour of a node at the smallest one, small-star does so
with the smaller neighbours.  Taking turns, the two shrink any graph to stars around each
component's smallest node in few rounds, and no step gathers a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").filter("v != m").select(
        F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node but the roots.

    ``edges`` has long columns ``u`` and ``v``; direction, repeats and loops do not matter.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u != v").distinct(), "edges")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = found
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "edges")
