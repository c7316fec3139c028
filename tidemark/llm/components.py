"""Connected components of a graph given as a table of links, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row (node, component) per linked node; a component is named by its least node.

    Large-star and small-star steps alternate: every node's greater, then
    smaller, neighbours are tied to its least neighbour, until each component
    is one star. All minima are combined before the shuffle, so a node with very
    many links is no burden, and each round starts from a checkpoint.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()
        edges = cut_lineage(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    names = edges.groupBy("b").agg(F.min("b").alias("component")).select(F.col("b").alias("node"), "component")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(names)
