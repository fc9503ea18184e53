"""Periods of a film as records of earlier and later exports come in, whatever their order."""

import datetime
import itertools
import json
import os
from reelhouse.streaming import history
from reelhouse.streaming.history import periods, with_record


def film(title, src_file, votes=1):
    return json.dumps({"id": "1", "title": title, "vote_count": votes, "src_file": src_file})


RECORDS = [
    ("2026-01-01", "2026-01-01", film("A", "a")),
    ("2026-01-03", "2026-01-03", film("B", "b")),
    ("2026-01-05", "2026-01-05", film("B", "c")),  # nothing changes but the file
    ("2026-01-04", "2026-01-20", film("A", "late")),  # splits a period that was written already
    ("2026-01-04", "2026-01-19", film("C", "late too")),  # arrived before the one above, which therefore counts
    ("2026-01-04", "2026-01-20", film("D", "late", votes=None)),
]


def test_late_records_correct_periods_in_any_order():
    for order in itertools.permutations(RECORDS):
        states = {}
        for record in order:
            with_record(states, *record)
        found = [(json.loads(f)["title"], start, end) for f, start, end in periods(states)]
        assert found == [("A", "2026-01-01", "2026-01-03"), ("B", "2026-01-03", "2026-01-04"), ("A", "2026-01-04", "2026-01-05"), ("B", "2026-01-05", None)]
