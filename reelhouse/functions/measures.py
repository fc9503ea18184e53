"""Shared KPI measures.

Zero in `vote_average` means "unrated" and zero in `budget` or `revenue` means
"unknown"; the helpers below turn those sentinels into nulls so that Spark's
null-skipping aggregates do the rest. Means are taken over an exact decimal sum,
which makes them independent of row order (a plain double sum is not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rated(c: Column | str = "vote_average") -> Column:
    """The rating, or null when it is missing or 0 (unrated)."""
    c = _as_column(c)
    return F.when(c != 0, c)


def known_amount(c: Column | str) -> Column:
    """The amount, or null when it is missing or not positive (0 = unknown)."""
    c = _as_column(c)
    return F.when(c > 0, c)


def exact_mean(c: Column | str) -> Column:
    """Mean of the values that fit an exact decimal, summed as such; null when there are none."""
    c = _as_column(c)
    exact = c.try_cast("decimal(24,6)")
    return F.sum(exact).cast("double") / F.count(exact)
