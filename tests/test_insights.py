"""Names, periods, trend breaks, influence and column profiles against SQL or brute force."""

import datetime
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from reelhouse.layout import KEY
from reelhouse.operators import influence, periods, reports


def test_films_are_first_ranked_under_their_own_values_alone(spark):
    # Made-up films with more genres and countries than any real one.
    many = [(str(i), f"film {i}", 5.0, i, 1.0, datetime.date(2000 + i % 2, 1, 1), "a,b,c,d", "x,y,z") for i in range(40)]
    films = spark.createDataFrame(many, f"{KEY} string, title string, vote_average double, vote_count int, popularity double, release_date date, genres string, production_countries string")
    best = reports.top_films_by_filter(films)
    found = [r.id for r in best.filter("all_years AND all_genres AND all_countries AND ranking = 'rated'").orderBy("rank").collect()]
    assert found == [str(i) for i in range(39, 29, -1)]
    assert best.count() == 3 * 5 * 4 * 2 * 10
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    # The innermost lists, those of all films, hold no choice with a filter off.
    assert "true" not in plan[plan.rindex("WindowGroupLimit"):]


def trigrams(name):
    text = name.lower()
    return {text[i : i + 3] for i in range(max(1, len(text) - 2))}


def changes_by_definition(counts, low=0):
    n, total = len(counts), sum(counts)
    scores = [(Fraction((n * sum(counts[:k]) - k * total) ** 2, k * (n - k)), -k) for k in range(12, n - 11)]
    if not total or not scores or max(scores)[0] < 12 * total:
        return []
    k = -max(scores)[1]
    return changes_by_definition(counts[:k], low) + [low + k] + changes_by_definition(counts[k:], low + k)


def test_level_changes_follow_their_definition():
    rng = random.Random(4)
    for _ in range(30):
        counts = [c for _ in range(rng.randint(1, 4)) for c in rng.choices(range(rng.choice([1, 2, 9])), k=rng.randint(5, 40))]
        assert periods.level_changes(counts, 12, 12) == changes_by_definition(counts)


def test_planted_trend_break_is_found(spark):
    months = [datetime.date(2000 + m // 12, m % 12 + 1, 9) for m in range(60)]
    films = [(d, "Drama, Quiet") if i == 0 else (d, "Drama") for m, d in enumerate(months) for i in range(1 if m < 30 else 6)]
    table = spark.createDataFrame(films, "release_date date, genres string")
    found = periods.trend_breaks(periods.monthly_series(table, {"genre": "genres"})).collect()
    assert [tuple(r) for r in found] == [("genre", "Drama", datetime.date(2002, 7, 1), 1.0, 6.0)]


def test_influence_solves_its_equations(spark):
    rng = random.Random(2)
    people = [f"p{i}" for i in range(60)]
    casts = [rng.sample(people[:50], rng.randint(1, 6)) + ["hub"] * (i % 2) for i in range(80)] + [["alone"], ["alone", "alone"], [], people[50:52]]
    films = [(str(i), ", ".join(c[:2]), ",".join(c[2:]), c[0] if c else None) for i, c in enumerate(casts)]
    found = {r.name: r for r in influence.credit_influence(spark.createDataFrame(films, "id string, actors string, directors string, writers string")).collect()}
    listed = sorted({p for c in casts for p in c})
    at, n = {p: i for i, p in enumerate(listed)}, len(listed)
    w = np.zeros((n, n))
    for c in casts:
        for a, b in itertools.permutations(set(c), 2):
            w[at[a], at[b]] += 1
    flow = np.where(w.sum(1, keepdims=True) > 0, w / np.maximum(w.sum(1, keepdims=True), 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * flow.T, np.full(n, 0.15 / n))
    assert sorted(found) == listed
    assert [found[p].influence for p in listed] == pytest.approx(list(expected), rel=1e-4)
    assert [found[p].partners for p in listed] == [int((row > 0).sum()) for row in w]
    assert sum(r.influence for r in found.values()) == pytest.approx(1, abs=1e-4)


def test_influence_moves_one_number_for_each_person_of_a_block():
    films = [([1, other],) for other in range(2, 102)]
    block = next(influence._film_block(2)(0, films))
    moved = {int(p): n for _, (_, ids, links) in influence._links(block) for p, n in zip(ids, links)}
    assert sum(len(ids) for _, (_, ids, _) in influence._links(block)) == 101  # not one for each of the 200 credits
    assert moved[1] == 100 and all(moved[p] == 1 for p in range(2, 102))
