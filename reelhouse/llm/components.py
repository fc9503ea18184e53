"""Connected components of a link table, by alternating large-star and small-star steps.

Each step aggregates the smallest neighbour per node (combined before the shuffle), writes it out and joins
it back. A node with very many links thus costs one partial row per task, and as both sides of the join
come straight from a shuffle, adaptive execution splits it. The number of rounds grows with the logarithm of the component size. Links are written to the
shared checkpoint folder every round and never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import written


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Large star: every larger neighbour of a node links to the node's smallest neighbour instead."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
    return both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_only(links: DataFrame) -> DataFrame:
    """Small star: a node and its smaller neighbours link to the smallest of them."""
    links = written(links)
    least = written(links.groupBy("a").agg(F.min("b").alias("least")))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter(F.col("a") != F.col("b")).union(least.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link: root is the smallest node of its component.

    `links` has two columns of one orderable type; direction, repeats and self-links do not matter.
    """
    a, b = links.columns
    edges = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = written(edges)
    seen = None
    while True:
        edges = written(_smaller_only(_towards_smallest(edges)))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = state
