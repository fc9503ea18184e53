"""Approximate reports within their stated bounds, against exact answers computed by brute force."""

import math
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.functions.lists import conformed_tokens
from reelhouse.plans import reports
from reelhouse.plans.catalogue import film_set


def test_distinct_studios_within_five_percent(spark, sf001):
    films = film_set(spark, sf001)
    exact = {
        r.y: r.n
        for r in films.select(F.year("release_date").alias("y"), F.explode(conformed_tokens("production_companies")).alias("c"))
        .filter(F.col("y").isNotNull())
        .groupBy("y")
        .agg(F.count_distinct("c").alias("n"))
        .collect()
    }
    est = {r.release_year: r.studios for r in reports.approx_distinct_studios_by_year(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_median_roi_rank_bound(spark, sf001):
    films = film_set(spark, sf001)
    budget, revenue = F.col("budget"), F.col("revenue")
    roi = F.when((budget > 0) & (revenue > 0), (revenue - budget.cast("bigint")).cast("double") / budget)
    rows = films.select(roi.alias("roi"), F.explode(conformed_tokens("genres")).alias("g")).filter(F.col("roi").isNotNull()).collect()
    per_genre = {}
    for r in rows:
        per_genre.setdefault(r.g, []).append(r.roi)
    got = {r.genre: (r.n_films, r.median_roi) for r in reports.approx_median_roi_by_genre(spark, sf001).collect()}
    assert set(got) == set(per_genre)
    for g, values in per_genre.items():
        values.sort()
        n, median = got[g]
        assert n == len(values)
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == median]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_top_keywords_bounds(spark, sf001):
    films = film_set(spark, sf001)
    n_films = films.count()
    truth = Counter(
        r.k for r in films.select(F.explode(conformed_tokens("keywords")).alias("k")).collect()
    )
    got = {r.keyword: r.est_films for r in reports.approx_top_keywords(spark, sf001).collect()}
    assert len(got) <= 50
    assert all(abs(got[k] - truth[k]) <= 0.001 * n_films for k in got)
    fiftieth = sorted(truth.values(), reverse=True)[49]
    assert all(k in got for k, c in truth.items() if c > fiftieth + 0.002 * n_films)
