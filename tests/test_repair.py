"""Repair of shifted records against every possible repair, tried one by one on made-up records."""

import random
from collections import Counter

import pytest

from reelhouse.functions.parsing import parse_value
from reelhouse.layout import RAW_COLUMNS, TYPED_COLUMNS
from reelhouse.operators.repair import PATHS, repair_shifted

TEXT = {
    "vote_average": ["7.5", "0.0", "bad"],
    "vote_count": ["12", "0", None],
    "release_date": ["1998-02-01", "1998", "", None],
    "revenue": ["0", "123456789012"],
    "runtime": ["90", " 90 "],
    "adult": ["False", "True"],
    "backdrop_path": ["/a.jpg", None],
    "budget": ["0", "1000"],
    "popularity": ["1.5", "2e1"],
    "poster_path": ["/b.jpg"],
    "title": ["Run", "Run, Lola, Run", "I, Robot", "1,2", ",", None, ""],
    "original_title": ["Lauf", "7, 8, 9", "Eins, Zwei", None, ",".join("abcdefghijklmnopqrstuvwxyz123")],
}


def repairs(fields, parses):
    """(score, first, second, record) of every repair."""
    for a in range(len(fields) - 1):
        for b in range(len(fields) - 1 - a):
            def joined(at, more):
                return fields[at] if not more else ",".join(f or "" for f in fields[at : at + more + 1])

            second = RAW_COLUMNS.index("original_title") + a
            rest = fields[:1] + [joined(1, a)] + fields[2 + a : second]
            if second < len(fields):
                rest += [joined(second, b)] + fields[second + b + 1 :]
            record = dict(zip(RAW_COLUMNS, rest + [None] * (len(fields) - len(rest))))
            score = sum((c, record[c]) in parses for c in TYPED_COLUMNS) + sum((record[c] or "").startswith("/") for c in PATHS)
            yield score, a + b, tuple(record.values())


@pytest.fixture()
def shifted():
    rng, rows = random.Random(6), []
    for i in range(120):
        fields = [str(i)]
        for c in RAW_COLUMNS[1:]:
            value = rng.choice(TEXT.get(c, ["text", None, "5", "/x"]))
            fields += value.split(",") if value is not None and c in ("title", "original_title") else [value]
        rows.append(tuple((fields + [None] * len(RAW_COLUMNS))[: len(RAW_COLUMNS)]))
    return rows + [(None,) * len(RAW_COLUMNS), rows[0], rows[0]]


def test_the_single_best_repair_is_taken(spark, shifted):
    values = spark.createDataFrame([(v,) for v in {v for row in shifted for v in row if v is not None}], "v string")
    parsed = values.select("v", *[parse_value("v", t).isNotNull().alias(c) for c, t in TYPED_COLUMNS.items()]).collect()
    parses = {(c, r.v) for r in parsed for c in TYPED_COLUMNS if r[c]}
    expected, undecided = Counter(), Counter()
    for row in shifted:
        tried = list(repairs(list(row), parses))
        top = max(score for score, _, _ in tried)
        best = [r for r in tried if r[0] == top]
        if len(best) == 1:
            expected[(*best[0][2], "file", best[0][1])] += 1
        else:
            undecided[(*row, "file")] += 1
    records = spark.createDataFrame([(*r, "file") for r in shifted], ", ".join(f"{c} string" for c in (*RAW_COLUMNS, "src_file")))
    repaired, quarantine = repair_shifted(records)
    assert Counter(tuple(r) for r in repaired.collect()) == expected
    assert Counter(tuple(r) for r in quarantine.collect()) == undecided
    assert expected and undecided
