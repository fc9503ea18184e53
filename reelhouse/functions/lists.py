"""Expressions over separator-delimited list columns such as `genres`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_tokens(c: Column | str, sep: str = ",") -> Column:
    """Split on the separator (a regular expression) and strip U+0020 spaces from each piece.

    Empty and repeated pieces stay, so a list yields one token per separator
    plus one; a null list yields null.
    """
    return F.transform(F.split(_as_column(c), sep), lambda t: F.trim(t))


def conformed_tokens(c: Column | str, sep: str = ",") -> Column:
    """Distinct, non-empty stripped tokens of a list, in first-seen order; exact case."""
    return F.array_distinct(F.filter(list_tokens(c, sep), lambda t: t != ""))
