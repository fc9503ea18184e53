"""Repair of records whose fields moved right, because a title with commas was sent without quotes.

Such a record has its title, or its original title, spread over several fields, and every later field stands too
far right. Each possible repair joins some fields to a title and moves the rest back. A repair is as good as
the number of fields that then hold what their column asks for: numbers, dates and flags that parse, and image
paths. Fields between the two titles depend only on the first title's commas and later ones on both together, so
each is scored once per distance and not once per repair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import parse_value
from reelhouse.layout import RAW_COLUMNS, TYPED_COLUMNS
from reelhouse.session import ship_with_tasks

TITLES = ("title", "original_title")
PATHS = ("backdrop_path", "poster_path")
_FIELDS, _REPAIR = "_fields", "_repair"
#: What a field can hold, one bit each: the types of typed columns, and image paths.
_KINDS = [*dict.fromkeys(TYPED_COLUMNS.values()), "path"]


def _field(at: Column) -> Column:
    return F.get(_FIELDS, at.cast("int"))


def _holds(field: str) -> Column:
    """Bits of the kinds whose form the field has."""
    fits = [F.col(field).startswith("/") if kind == "path" else parse_value(field, kind).isNotNull() for kind in _KINDS]
    return reduce(add, [F.when(fit, 1 << bit).otherwise(0) for bit, fit in enumerate(fits)])


def best_repairs(holds: np.ndarray, columns: Sequence[str], second: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per record: how many repairs are best, and one of them as fields joined to the first title and to both.

    `holds` has a row per record and the kinds of each of its fields; `second` is the place of the second title.
    """
    furthest = len(columns) - 1
    beyond = np.concatenate((holds, np.zeros_like(holds)), axis=1)
    before, after = np.zeros((2, len(holds), furthest), np.int16)
    for at, column in enumerate(columns):
        kind = TYPED_COLUMNS.get(column, "path" if column in PATHS else None)
        if kind:
            part = before if at < second else after
            part += (beyond[:, at : at + furthest] >> _KINDS.index(kind)) & 1
    # All pairs of both distances; the second title cannot be moved by less than the first.
    scores = np.where(np.triu(np.ones((furthest, furthest), bool)), before[:, :, None] + after[:, None, :], -1).reshape(len(holds), -1)
    place = scores.argmax(axis=1)
    return (scores == scores.max(axis=1, keepdims=True)).sum(axis=1), place // furthest, place % furthest


def repair_shifted(records: DataFrame, columns: Sequence[str] = RAW_COLUMNS, titles: tuple[str, str] = TITLES) -> tuple[DataFrame, DataFrame]:
    """Records with one best repair, repaired and with their `shift`, and those with several, as they came.

    `columns` are the text fields of a record in order; other columns stay. A shift of 0 changes nothing.
    """
    others = [c for c in records.columns if c not in columns]
    second = columns.index(titles[1])

    @F.pandas_udf("struct<best int, first int, shift int>")
    def find(holds: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("best", "first", "shift"), best_repairs(np.stack(holds.to_numpy()), columns, second))))

    tried = records.withColumn(_REPAIR, find(F.array(*[_holds(c) for c in columns]))).withColumn(_FIELDS, F.array(*columns))
    first, shift = F.col(f"{_REPAIR}.first"), F.col(f"{_REPAIR}.shift")

    def joined(at: Column, more: Column) -> Column:
        parts = F.transform(F.slice(_FIELDS, at + 1, more + 1), lambda part: F.coalesce(part, F.lit("")))
        return F.when(more > 0, F.array_join(parts, ",")).otherwise(_field(at))

    def repaired(c: str) -> Column:
        at = columns.index(c)
        if c == titles[0]:
            return joined(F.lit(at), first)
        if c == titles[1]:
            return joined(F.lit(at) + first, shift - first)
        return _field(at + (F.lit(0) if at < columns.index(titles[0]) else first if at < second else shift))

    single = F.col(f"{_REPAIR}.best") == 1
    return tried.filter(single).select(*[repaired(c).alias(c) for c in columns], *others, shift.alias("shift")), tried.filter(~single).select(records.columns)


ship_with_tasks(__name__)
