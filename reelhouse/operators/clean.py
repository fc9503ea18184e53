"""Row filters, typing and column pruning for raw records.

All of these are narrow DataFrame transforms (no shuffle): filters reach the
Parquet scan, and the casts collapse into a single projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import parse_value, unparseable
from reelhouse.layout import KEY, REQUIRED, TYPED_COLUMNS, VALIDATION_ORDER


def filter_required(df: DataFrame, columns: Sequence[str] = REQUIRED) -> DataFrame:
    """Drop rows where any of `columns` is null. Blank text is kept; nothing is trimmed."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def cast_columns(df: DataFrame, types: Mapping[str, str] = TYPED_COLUMNS, on_error: str = "null") -> DataFrame:
    """Type the listed text columns in place; other columns keep their text.

    `on_error="null"` turns text that does not parse into null.
    `on_error="fail"` raises instead when a non-empty value does not parse.
    Columns absent from `df` are skipped.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    present = {c: t for c, t in types.items() if c in df.columns}
    typed: dict[str, Column] = {}
    for c, t in present.items():
        value = parse_value(c, t)
        if on_error == "fail":
            value = F.when(
                unparseable(c, t),
                F.raise_error(F.concat(F.lit(f"cannot parse {c} as {t}: "), F.col(c))).cast(t),
            ).otherwise(value)
        typed[c] = value
    return df.withColumns(typed)


def prune_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the listed columns; names that do not exist are ignored."""
    return df.drop(*columns)


def ensure_key(df: DataFrame, key: str = KEY, parts: Sequence[str] = ("title", "release_date"), sep: str = "_") -> DataFrame:
    """Add a fallback key when the key column is missing.

    The key is the parts joined with `sep`, dates as `yyyy-mm-dd`; null parts
    are skipped, so a film with no date is keyed by its title alone. Such keys
    can collide; nothing is deduplicated. A frame that already has the key is
    returned unchanged, null keys included.
    """
    if key in df.columns:
        return df
    return df.withColumn(key, F.concat_ws(sep, *[F.col(p).cast("string") for p in parts]))


def find_suspect_rows(df: DataFrame, column: str = "vote_average", pattern: str = '%"%', ids: Sequence[str] = (), key: str = KEY) -> DataFrame:
    """Rows whose `column` text matches a LIKE `pattern`, or whose key is one of `ids` (exact text).

    Meant for hunting records whose fields were shifted by bad quoting. Nulls
    match neither test.
    """
    cond = F.col(column).like(pattern)
    if ids:
        cond = cond | F.col(key).isin([str(i) for i in ids])
    return df.filter(F.coalesce(cond, F.lit(False)))


def rejection_reason(types: Mapping[str, str] = TYPED_COLUMNS, required: Sequence[str] = REQUIRED, order: Sequence[str] = VALIDATION_ORDER) -> Column:
    """Name of the first failing check of a raw row, or null when the row loads.

    A required column fails when null; a typed column fails when its text is
    non-empty after trimming yet does not parse.
    """
    reason = F.lit(None).cast("string")
    checks = [(c, F.col(c).isNull()) for c in required]
    checks += [(c, unparseable(c, types[c])) for c in order if c in types]
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_quarantine(df: DataFrame, reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (loadable rows, quarantined rows with a `reason` column).

    Both halves come from one projection of the input; callers that write both
    should persist or write the tagged frame once to avoid a second scan.
    """
    tagged = df.withColumn(reason_col, rejection_reason())
    good = tagged.filter(F.col(reason_col).isNull()).drop(reason_col)
    bad = tagged.filter(F.col(reason_col).isNotNull())
    return good, bad
