"""Measures for any span of time from stored monthly summaries, and level changes in monthly series.

A summary holds mergeable sketches: one of the people credited and one of the revenues. The people
sketch is exact up to 2^14 names and off by about 0.8 % beyond; the revenue sketch keeps every value of
small sets and its median's rank is off by less than 0.5 % beyond. Any span of months is answered by merging
summaries, without reading a film again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.lists import conformed_tokens
from reelhouse.functions.measures import known_amount
from reelhouse.session import ship_with_tasks

PEOPLE = ("actors", "directors", "writers")
#: Sizes of the sketches: 2^14 names, and the accuracy parameter of the quantile sketch.
PEOPLE_LOG_SIZE = 14
REVENUE_SIZE = 1000


def monthly_summaries(films: DataFrame, people: tuple[str, ...] = PEOPLE) -> DataFrame:
    """One row per release month: `films` and sketches of its people and known revenues; undated films are left out.

    The sketches combine before the shuffle, so a month costs one row per task however many films it has.
    """
    none = F.array().cast("array<string>")
    month = F.trunc("release_date", "month").alias("month")
    dated = films.filter(F.col("release_date").isNotNull())
    names = dated.select(month, F.explode(F.concat(*[F.coalesce(conformed_tokens(c), none) for c in people])).alias("name"))
    sketched = names.groupBy("month").agg(F.theta_sketch_agg("name", PEOPLE_LOG_SIZE).alias("people"))
    counted = dated.select(month, known_amount("revenue").cast("bigint").alias("revenue")).groupBy("month")
    counted = counted.agg(F.count(F.lit(1)).alias("films"), F.kll_sketch_agg_bigint("revenue", REVENUE_SIZE).alias("revenues"))
    return counted.join(sketched, "month", "left")


def span_measures(summaries: DataFrame) -> DataFrame:
    """Films, distinct people and median revenue for every span of whole years that starts and ends with a film.

    Each first year runs once through the years after it and takes their summaries in, so a span costs one merge.
    """
    year = F.year("month").alias("year")
    yearly = summaries.groupBy(year).agg(
        F.sum("films").alias("films"), F.theta_union_agg("people", PEOPLE_LOG_SIZE).alias("people"), F.kll_merge_agg_bigint("revenues", REVENUE_SIZE).alias("revenues")
    )
    firsts = yearly.select(F.col("year").alias("from_year"))
    spans = firsts.join(yearly, F.col("year") >= F.col("from_year"))
    so_far = Window.partitionBy("from_year").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select(
        "from_year",
        F.col("year").alias("to_year"),
        F.sum("films").over(so_far).alias("films"),
        F.theta_union_agg("people", PEOPLE_LOG_SIZE).over(so_far).alias("people"),
        F.kll_merge_agg_bigint("revenues", REVENUE_SIZE).over(so_far).alias("revenues"),
    )
    known = F.kll_sketch_get_n_bigint("revenues") > 0
    return merged.select("from_year", "to_year", "films", F.theta_sketch_estimate("people").alias("people"), F.when(known, F.kll_sketch_get_quantile_bigint("revenues", F.lit(0.5))).alias("median_revenue"))


def monthly_series(films: DataFrame, kinds: Mapping[str, str], min_films: int = 30) -> DataFrame:
    """(kind, name, start, counts): films per calendar month of each name with at least `min_films`, 0 where none.

    `kinds` maps a kind to its list column. All series run from the first to the last release month of the films.
    """
    dated = films.filter(F.col("release_date").isNotNull())
    number = (F.year("release_date") * 12 + F.month("release_date")).alias("month")
    bounds = dated.agg(F.min(number).alias("first"), F.max(number).alias("last"), F.trunc(F.min("release_date"), "month").alias("start"))
    listed = reduce(DataFrame.unionByName, [dated.select(F.lit(kind).alias("kind"), F.explode(conformed_tokens(c)).alias("name"), number) for kind, c in kinds.items()])
    monthly = listed.groupBy("kind", "name", "month").agg(F.count(F.lit(1)).alias("films"))
    series = monthly.groupBy("kind", "name").agg(F.map_from_entries(F.collect_list(F.struct("month", "films"))).alias("films"), F.sum("films").alias("total"))
    filled = F.transform(F.sequence("first", "last"), lambda m: F.coalesce(F.try_element_at("films", m), F.lit(0)))
    return series.filter(F.col("total") >= min_films).crossJoin(F.broadcast(bounds)).select("kind", "name", "start", filled.alias("counts"))


def level_changes(counts: list[int], shortest: int, strength: int) -> list[int]:
    """Places at which the mean of the counts changes, by splitting at the clearest change first.

    A split after k of n counts, with A of the sum S before it, scores (n A - k S)^2 / (k (n - k)); it counts from
    `strength` times S on. Scores are compared as fractions, so equal ones go to the first place.
    """
    sums = [0]
    for c in counts:
        sums.append(sums[-1] + int(c))
    cuts, todo = [], [(0, len(counts))]
    while todo:
        low, high = todo.pop()
        n, total = high - low, sums[high] - sums[low]
        if not total:
            continue
        best, top, bottom = None, 0, 1
        for k in range(shortest, n - shortest + 1):
            difference, weight = (n * (sums[low + k] - sums[low]) - k * total) ** 2, k * (n - k)
            if best is None or difference * bottom > top * weight:
                best, top, bottom = low + k, difference, weight
        if best is not None and top >= strength * total * bottom:
            cuts.append(best)
            todo += [(low, best), (best, high)]
    return sorted(cuts)


def trend_breaks(series: DataFrame, shortest: int = 12, strength: int = 12) -> DataFrame:
    """One row per level change of a series: its first month, and the films per month before and after it.

    The means are those of the stretches between a series' changes. Each series is one short array.
    """

    @F.pandas_udf("array<struct<at int, before double, after double>>")
    def breaks(all_counts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def of(counts):
            cuts = level_changes(counts, shortest, strength)
            ends = [0, *cuts, len(counts)]
            means = [sum(map(int, counts[a:b])) / (b - a) for a, b in zip(ends, ends[1:])] if cuts else []
            return [(cut, before, after) for cut, before, after in zip(cuts, means, means[1:])]

        for batch in all_counts:
            yield batch.map(of)

    found = series.select("kind", "name", "start", F.explode(breaks("counts")).alias("b"))
    return found.select("kind", "name", F.add_months("start", F.col("b.at")).alias("break_month"), F.col("b.before").alias("before_mean"), F.col("b.after").alias("after_mean"))


ship_with_tasks(__name__)
