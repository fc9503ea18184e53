"""Duplicate film groups against a brute-force union-find on hand-made films."""

import datetime

from reelhouse.operators import groups
from reelhouse.operators.groups import duplicate_film_groups


def brute_force(films):
    parent = {f[0]: f[0] for f in films}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def norm(t):
        return t.strip(" ").lower()

    for a in films:
        for b in films:
            linked = (a[1] is not None and a[1] == b[1]) or (
                a[3] is not None and b[3] is not None and a[3] == b[3] and norm(a[2]) != "" and norm(a[2]) == norm(b[2])
            )
            if linked:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for f in films:
        groups.setdefault(find(f[0]), []).append(f[0])
    out = set()
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_components_match_brute_force(spark):
    d = datetime.date(2001, 5, 1)
    # made-up films for the test
    films = [
        ("1", "tt1", "Alpha", d),
        ("2", None, " alpha ", d),  # same title and date as 1
        ("3", "tt3", "Other", None),
        ("4", "tt3", "Different", None),  # shares tt3 with 3
        ("5", None, "Beta", d),
        ("6", "tt6", "beta", d),  # links to 5 by title
        ("7", "tt6", "Gamma", None),  # links to 6 by imdb: chain 5-6-7
        ("8", None, "", d),
        ("9", None, "  ", d),  # empty titles never link
        ("10", None, "Solo", None),
        ("11", "tt1", "Alpha", None),  # links to 1 by imdb
    ]
    df = spark.createDataFrame(films, "id string, imdb_id string, title string, release_date date")
    got = {tuple(r) for r in duplicate_film_groups(df).collect()}
    assert got == brute_force(films)


def test_hot_key_shared_by_a_third_of_films(spark):
    d = datetime.date(2010, 1, 1)
    films = [(str(i), "tt-hot" if i % 3 == 0 else None, f"Title {i % 50}", d if i % 7 == 0 else None) for i in range(300)]
    df = spark.createDataFrame(films, "id string, imdb_id string, title string, release_date date")
    got = {tuple(r) for r in duplicate_film_groups(df).collect()}
    assert got == brute_force(films)


def test_long_chains_need_few_rounds(spark, monkeypatch):
    rounds, step = [], groups._star_round
    monkeypatch.setattr(groups, "_star_round", lambda links: rounds.append(1) or step(links))
    # Each film shares one key with the film before it and another with the film after it.
    order = [f"{i * 7919 % 10_007:05d}" for i in range(10_000)]
    edges = spark.createDataFrame([(f, k) for i, f in enumerate(order) for k in (i, i + 1)], "id string, key long")
    labels = groups.connected_labels(edges)
    assert labels.count() == 10_000 and [r.label for r in labels.select("label").distinct().collect()] == [min(order)]
    assert len(rounds) <= 16
