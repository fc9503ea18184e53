"""Duplicate film groups: films entered more than once under different ids.

Two films link when they share an external id (`imdb_id`) or have the same
release date and the same title after stripping spaces and lower-casing.
Groups are the connected components of these links.

Instead of emitting film pairs (a group of n films would give n^2 pairs), every
film of a match key links to the smallest film with that key. Groups come from
alternating star steps: links first move to each film's smallest neighbour, then
each film and its smaller neighbours link to the smallest of them. The number of
rounds grows with the logarithm of the longest chain of films. Every smallest
neighbour is an aggregation that combines map-side and is written out before it is
joined back, so adaptive execution can split the join of a film with very many links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.layout import KEY
from reelhouse.session import written


def match_keys(films: DataFrame) -> DataFrame:
    """(id, key) edges: the film's external id, and its normalised title with its release date."""
    title = F.lower(F.trim(F.col("title")))
    by_imdb = F.when(F.col("imdb_id").isNotNull(), F.concat(F.lit("i|"), F.col("imdb_id")))
    by_title = F.when(
        F.col("release_date").isNotNull() & (title != ""),
        F.concat(F.lit("t|"), F.col("release_date").cast("string"), F.lit("|"), title),
    )
    keys = F.filter(F.array(by_imdb, by_title), lambda k: k.isNotNull())
    return films.select(F.col(KEY), F.explode(keys).alias("key")).dropDuplicates()


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return written(links.groupBy("a").agg(F.min("b").alias("least")))


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links from a node `a` to a smaller one `b`."""
    both = links.union(links.select("b", "a"))
    to_least = both.join(_smallest_neighbour(both), "a").filter(F.col("b") > F.col("a"))
    moved = written(to_least.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
    least = _smallest_neighbour(moved)
    others = moved.join(least, "a").filter(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return written(others.union(least).distinct())


def connected_labels(edges: DataFrame, node: str = KEY, key: str = "key") -> DataFrame:
    """Smallest node id of each node's component, for nodes with at least one edge to a key."""
    # The edges are computed once and kept.
    edges = written(edges.select(F.col(node).alias("a"), F.col(key).alias("key")))
    first = written(edges.groupBy("key").agg(F.min("a").alias("b")))
    links = written(edges.join(first, "key").filter(F.col("a") != F.col("b")).select("a", "b").distinct())
    seen = None
    while True:
        links = _star_round(links)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select("a").distinct().join(links, "a", "left")
    return nodes.select(F.col("a").alias(node), F.coalesce("b", "a").alias("label"))


def shared_keys_only(edges: DataFrame, key: str = "key") -> DataFrame:
    """Edges whose key is shared by two or more nodes; the others cannot link anything.

    The per-key count combines map-side, so even a key shared by a third of
    all films costs one partial row per task.
    """
    shared = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(key)
    return edges.join(shared, key, "left_semi")


def duplicate_film_groups(films: DataFrame) -> DataFrame:
    """One row per film in a group of two or more: `group_id` (smallest id) and `group_size`.

    Only films with a key shared by another film take part in the iterative
    propagation, so its rounds run over the duplicate candidates alone.
    """
    labels = connected_labels(shared_keys_only(match_keys(films)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return labels.join(sizes, "label").select(F.col(KEY), F.col("label").alias("group_id"), "group_size")


#: Columns in which 0 stands for an unknown value.
ZERO_IS_UNKNOWN = ("budget", "revenue", "runtime", "vote_average", "vote_count")


def merged_ids(films: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, merged_id) of every film: its group's smallest id, or its own."""
    found = groups.select(KEY, F.col("group_id").alias("merged_id"))
    return films.select(KEY).join(found, KEY, "left").select(KEY, F.coalesce("merged_id", KEY).alias("merged_id"))


def merge_duplicates(films: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group of duplicates, and every other film as it is, with `members`.

    Each column takes its first known value in ascending order of id. Films outside the groups are
    not shuffled again; within a group, values combine before the shuffle.
    """
    columns = films.columns
    grouped = films.join(groups.select(KEY, "group_id"), KEY, "left")

    def first_known(c: str) -> Column:
        order = F.struct(F.col(c) == 0, F.col(KEY)) if c in ZERO_IS_UNKNOWN else F.col(KEY)
        return F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)

    merged = (
        grouped.filter(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(*[first_known(c) for c in columns if c != KEY], F.count(F.lit(1)).alias("members"))
        .withColumnRenamed("group_id", KEY)
    )
    single = grouped.filter(F.col("group_id").isNull()).select(*columns, F.lit(1).cast("bigint").alias("members"))
    return single.unionByName(merged)
