"""Choosing one delivery per film when a film id arrives more than once.

A re-delivered film appears in several landing files with moved measures. The
first delivery (earliest arrival) defines the catalogue's film set; the latest
one defines the current state. Both are picked with `min_by`/`max_by` over a
per-id aggregation rather than a window: the aggregation combines map-side,
so a hot id costs one partial row per task instead of one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.layout import KEY, SOURCE_FILE


_RANKED = ("vote_count", "popularity")


def _rest(columns: Sequence[str], arrival: str, file_col: str, key: str) -> list[Column]:
    # Remaining columns break any tie left, so the pick is the same on every run
    # and every task retry (struct order puts nulls first).
    used = {arrival, file_col, key, *_RANKED}
    return [F.col(c) for c in columns if c not in used]


def _first_order(arrival: str, file_col: str, rest: Sequence[Column] = ()) -> Column:
    # Earliest arrival, then smaller path, then smallest vote_count and popularity, nulls last.
    return F.struct(
        F.col(arrival),
        F.col(file_col),
        F.col("vote_count").isNull(),
        F.col("vote_count"),
        F.col("popularity").isNull(),
        F.col("popularity"),
        *rest,
    )


def _latest_order(arrival: str, file_col: str, rest: Sequence[Column] = ()) -> Column:
    # Latest arrival, then larger path, then largest vote_count and popularity, nulls last.
    return F.struct(
        F.col(arrival),
        F.col(file_col),
        F.col("vote_count").isNotNull(),
        F.col("vote_count"),
        F.col("popularity").isNotNull(),
        F.col("popularity"),
        *rest,
    )


def _pick(df: DataFrame, key: str, columns: Sequence[str], order: Column, latest: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in columns])
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    return df.groupBy(key).agg(pick.alias("_row")).select("_row.*")


def first_delivery(records: DataFrame, key: str = KEY, arrival: str = "arrived_at", file_col: str = SOURCE_FILE, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: the row from the earliest-arriving file.

    Ties go to the smaller file path, then the smallest `vote_count`, then the
    smallest `popularity` (typed values, nulls last), then the remaining
    columns in order. `records` must be typed and carry the arrival column;
    the output has `columns` (default: all but the arrival column).
    """
    everything = [c for c in records.columns if c != arrival]
    cols = list(columns) if columns is not None else everything
    keyed = records.filter(F.col(key).isNotNull())
    return _pick(keyed, key, cols, _first_order(arrival, file_col, _rest(everything, arrival, file_col, key)), latest=False)


def tied_keys(records: DataFrame, pick: Sequence[str], columns: Sequence[str], key: str = KEY) -> DataFrame:
    """Keys with rows that are alike in the `pick` columns but differ in `columns`, once each."""
    content = F.xxhash64(*columns)
    groups = records.groupBy(*pick).agg(F.min(content).alias("_low"), F.max(content).alias("_high"))
    return groups.filter(F.col("_low") != F.col("_high")).select(key).distinct()


def latest_delivery(records: DataFrame, key: str = KEY, arrival: str = "arrived_at", file_col: str = SOURCE_FILE, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: the row from the latest-arriving file.

    Ties go to the larger file path, then the largest `vote_count`, then the
    largest `popularity` (nulls last), then the remaining columns in order.
    """
    everything = [c for c in records.columns if c != arrival]
    cols = list(columns) if columns is not None else everything
    keyed = records.filter(F.col(key).isNotNull())
    return _pick(keyed, key, cols, _latest_order(arrival, file_col, _rest(everything, arrival, file_col, key)), latest=True)


def redelivery_changes(records: DataFrame, key: str = KEY, arrival: str = "arrived_at", file_col: str = SOURCE_FILE) -> DataFrame:
    """Change log of ids delivered as two or more distinct rows.

    `deliveries` counts an id's distinct typed rows; the first and latest
    deliveries follow `first_delivery` and `latest_delivery`, and the moving
    measures of both are reported side by side. Exact copies are collapsed by
    a whole-row aggregation first, so the per-id step sees few rows.
    """
    keyed = records.filter(F.col(key).isNotNull())
    distinct_rows = keyed.dropDuplicates([c for c in keyed.columns if c != arrival])
    measures = F.struct(F.col(file_col), F.col("vote_count"), F.col("vote_average"), F.col("popularity"))
    rest = _rest([c for c in keyed.columns if c != arrival], arrival, file_col, key)
    per_id = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(measures, _first_order(arrival, file_col, rest)).alias("f"),
        F.max_by(measures, _latest_order(arrival, file_col, rest)).alias("l"),
    )
    return per_id.filter(F.col("deliveries") >= 2).select(
        F.col(key),
        F.col("deliveries"),
        F.col(f"f.{file_col}").alias("first_file"),
        F.col(f"l.{file_col}").alias("latest_file"),
        F.col("f.vote_count").alias("first_vote_count"),
        F.col("l.vote_count").alias("latest_vote_count"),
        F.col("f.vote_average").alias("first_vote_average"),
        F.col("l.vote_average").alias("latest_vote_average"),
        F.col("f.popularity").alias("first_popularity"),
        F.col("l.popularity").alias("latest_popularity"),
    )


def one_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per non-null key, chosen deterministically (smallest whole row); null keys all stay.

    For merge sources that must not insert a key twice but carry no arrival
    time to choose by.
    """
    cols = df.columns
    order = F.struct(*[F.col(c) for c in cols if c != key])
    keyed = _pick(df.filter(F.col(key).isNotNull()), key, cols, order, latest=False)
    return keyed.unionByName(df.filter(F.col(key).isNull()))


def film_history(records: DataFrame, columns: Sequence[str], key: str = KEY, arrival: str = "arrived_at", file_col: str = SOURCE_FILE) -> DataFrame:
    """One row per state a film had: `columns`, `valid_from`, `valid_to` (null for the last) and `is_current`.

    Of the rows that arrived together, the one `latest_delivery` would take counts. A state ends when
    a later delivery differs in any of `columns` but the file. Only one row per arrival time
    reaches the per-film window, however often a film is repeated.
    """
    everything = [c for c in records.columns if c != arrival]
    order = _latest_order(arrival, file_col, _rest(everything, arrival, file_col, key))
    row = F.struct(*[F.col(c) for c in columns])
    states = records.filter(F.col(key).isNotNull()).groupBy(key, arrival).agg(F.max_by(row, order).alias("_row")).select("_row.*", F.col(arrival).alias("valid_from"))
    by_film = Window.partitionBy(key).orderBy("valid_from")
    content = F.struct(*[F.col(c) for c in columns if c != file_col])
    opened = states.withColumn("_before", F.lag(content).over(by_film)).filter(F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before")))
    ends = F.lead("valid_from").over(by_film)
    return opened.select(*columns, "valid_from", ends.alias("valid_to"), ends.isNull().alias("is_current"))
