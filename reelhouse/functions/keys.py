"""Stable surrogate keys for the star schema.

A key is the lower-case hex MD5 of the UTF-8 bytes of the natural key, so it is
the same in every run and every engine, and needs no global sort or sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column | str, sep: str = "|") -> Column:
    """MD5 of the parts joined with `sep` (a single part is hashed as is)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = cols[0] if len(cols) == 1 else F.concat_ws(sep, *cols)
    return F.md5(text)


def date_key(c: Column | str) -> Column:
    """`yyyymmdd` as an int, null for a null date."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
