"""Influence of people in the network of shared film credits (PageRank with weighted links).

Someone's influence flows to the people they made films with, in proportion to the number of shared films.
Pairs are never built for it: each person sends a share to every film, and each film hands the sum of its
shares back to its people, without their own.

Films and people are dealt out in blocks, which stay where they are. A round moves only numbers between them: one for
each person and block of films, however many films the person has there, so neither a person with very many films nor
a film with a long cast is one task's work.

Shared films are mutual, which makes the system symmetric. Chebyshev steps use this: they come as close in twenty
rounds as plain repetition does in seventy.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import conformed_tokens
from reelhouse.layout import KEY
from reelhouse.session import shared_dir, ship_with_tasks, written

ship_with_tasks(__name__)

PEOPLE = ("actors", "directors", "writers")
#: Credits in one block of films.
BLOCK = 2_000_000


def film_credits(films: DataFrame, columns: tuple[str, ...] = PEOPLE) -> DataFrame:
    """(id, name, others): each person of a film once, and how many other people it has."""
    none = F.array().cast("array<string>")
    people = F.array_distinct(F.concat(*[F.coalesce(conformed_tokens(c), none) for c in columns]))
    return films.select(KEY, people.alias("people")).select(KEY, (F.size("people") - 1).alias("others"), F.explode("people").alias("name"))


def partner_counts(crews: DataFrame) -> DataFrame:
    """(person, partners): different people with whom someone of the films' `several` shares a film."""
    pairs = crews.select("people", F.explode("several").alias("person")).select("person", F.explode("people").alias("partner"))
    return pairs.filter("person <> partner").distinct().groupBy("person").agg(F.count(F.lit(1)).alias("partners"))


def _film_block(blocks: int):
    """A function that turns one partition of films into its block: each credit's film and person, and the people by their own blocks."""

    def build(index: int, films: Iterable) -> Iterator[tuple]:
        sizes, people = array("q"), array("q")
        for (crew,) in films:
            sizes.append(len(crew))
            people.extend(crew)
        ids, person = np.unique(np.array(people, dtype="int64"), return_inverse=True)
        order = np.argsort(ids % blocks, kind="stable")
        ids, place = ids[order], np.argsort(order)
        film = np.repeat(np.arange(len(sizes), dtype="int32"), sizes)
        yield index, (film, place[person].astype("int32"), ids, np.searchsorted(ids % blocks, np.arange(1, blocks)))

    return build


def _sent(index: int, ends: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    # To each block of people what a block of films has for it.
    for to, parts in enumerate(zip(*[np.split(c, ends) for c in columns])):
        if len(parts[0]):
            yield to, (index, *parts)


def _links(item: tuple) -> Iterator[tuple]:
    index, (film, person, ids, ends) = item
    others = np.bincount(film)[film] - 1
    return _sent(index, ends, ids, np.bincount(person, weights=others, minlength=len(ids)))


def _people_block(scale: float):
    """A function that makes a block of people of what the films sent: ids, links, each film block's people, and influence now and before."""

    def build(parts: Iterable) -> tuple:
        parts = sorted(parts, key=lambda p: p[0])
        ids, person = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        links = np.bincount(person, weights=np.concatenate([p[2] for p in parts]))
        places = np.split(person.astype("int32"), np.cumsum([len(p[1]) for p in parts])[:-1])
        # First guess: in proportion to shared credits, as it would be without jumps.
        return ids, links, [(p[0], at) for p, at in zip(parts, places)], links * scale, links * scale

    return build


def _shares(item: tuple) -> Iterator[tuple]:
    index, (_, links, places, now, _) = item
    share = now / links
    for to, at in places:
        yield to, (index, share[at])


def _returned(item: tuple) -> Iterator[tuple]:
    """What the people of a block of films get back from it: the sums of their films' shares, without their own."""
    index, (blocks, shares) = item
    for film, person, ids, ends in blocks:
        if len(ids):
            share = np.concatenate([values for _, values in sorted(shares, key=lambda s: s[0])])[person]
            others = np.bincount(film, weights=share)[film] - share
            yield from _sent(index, ends, np.bincount(person, weights=others, minlength=len(ids)))


def _next(base: float, damping: float, weight: float):
    """A function that takes a Chebyshev step with what a block of people received."""

    def step(item: tuple) -> tuple:
        (ids, links, places, now, before), received = list(item[0])[0], dict(item[1])
        total = np.zeros(len(ids))
        for block, at in places:  # a block of films names a person once
            total[at] += received[block]
        return ids, links, places, weight * (base + damping * total - before) + before, now

    return step


def _solved(crews: RDD, blocks: int, base: float, scale: float, damping: float, rounds: int) -> RDD:
    """(person, influence) of the people who share films; `crews` are the films' people."""
    films = crews.mapPartitionsWithIndex(_film_block(blocks)).partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    people = films.flatMap(_links).groupByKey(blocks).mapValues(_people_block(scale)).persist(StorageLevel.MEMORY_AND_DISK)
    weight = 1.0
    for step in range(rounds):
        weight = 1.0 if step == 0 else 1 / (1 - damping**2 / 2) if step == 1 else 1 / (1 - damping**2 * weight / 4)
        returned = films.cogroup(people.flatMap(_shares).partitionBy(blocks), blocks).flatMap(_returned).partitionBy(blocks)
        following = people.cogroup(returned, blocks).mapValues(_next(base, damping, weight)).persist(StorageLevel.MEMORY_AND_DISK)
        following.count()
        people.unpersist()
        people = following
    films.unpersist()
    return people.flatMap(lambda item: zip(item[1][0].tolist(), item[1][3].tolist()))


def credit_influence(films: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """One row per person: name, films, partners and influence; the influence of all people sums to 1.

    With `damping`, influence follows shared credits, otherwise it falls to anyone. People without partners
    spread theirs over all. The error left after `rounds` shrinks by nearly half each round.
    """
    spark = films.sparkSession
    shared_dir(spark)
    credits = written(film_credits(films), "credits")
    counts = credits.groupBy("name").agg(F.count(F.lit(1)).alias("films"), F.sum("others").alias("links"), F.first("others").cast("bigint").alias("others"))
    people = written(counts.withColumn("person", F.monotonically_increasing_id()), "people")
    total, alone, links = people.agg(F.count(F.lit(1)), F.count_if(F.col("links") == 0), F.sum("links")).first()
    if not total:
        return people.select("name", "films", F.lit(0).cast("bigint").alias("partners"), F.lit(0.0).alias("influence"))
    # What everybody gets: jumps, and the influence of people without partners, who get nothing else.
    base = (1 - damping) / (total - damping * alone)
    found = people.withColumn("influence", F.lit(base)).withColumn("partners", F.lit(0).cast("bigint"))
    if links:
        numbered = credits.filter("others > 0").select(KEY, "name").join(people.select("name", "person", "films"), "name")
        several = F.collect_list(F.when(F.col("films") > 1, F.col("person"))).alias("several")
        blocks = max(spark.sparkContext.defaultParallelism, -(-credits.count() // BLOCK))
        crews = written(numbered.groupBy(KEY).agg(F.collect_list("person").alias("people"), several).drop(KEY), "crews")
        solved = _solved(crews.select("people").repartition(blocks).rdd, blocks, base, (1 - alone * base) / links, damping, rounds)
        known = written(spark.createDataFrame(solved, "person bigint, now double", verifySchema=False), "influence")
        found = people.join(known, "person", "left").join(partner_counts(crews), "person", "left")
        # Someone with a single film has all its other people as partners.
        partners = F.when(F.col("films") == 1, F.col("others")).otherwise(F.coalesce("partners", F.lit(0)))
        found = found.withColumn("influence", F.coalesce("now", F.lit(base))).withColumn("partners", partners)
    return found.select("name", "films", "partners", "influence")
