"""File layouts that let Parquet readers skip files.

Parquet keeps each file's min and max per column; a filter skips every file
whose range cannot match. These transforms arrange rows before a write:

* `cluster_by_range`: range-partition on the columns and sort within each
  partition, so file ranges do not overlap (one column: a plain sort);
* `zorder`: interleave the bits of per-column quantile buckets (a Z-order
  curve), so filters on any one of several columns skip files;
* `compact`: fewer, larger files without a shuffle, for tables without a layout
  (a clustered table is compacted by clustering it into fewer files).

Range partitioning samples the data for its bounds, so these cost one extra
light pass plus the shuffle of the rewrite itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType


def spread_key(df: DataFrame, spread: Sequence[str] | None = None) -> Column:
    """A hash used as the last range key, so that one value holding a third of all rows is split
    over several files instead of landing in one task and one file.

    `spread` names a few narrow columns that vary within a heavy value (say,
    an id); by default the whole row is hashed.
    """
    return F.xxhash64(*[F.col(c) for c in (spread or df.columns)])


def cluster_by_range(df: DataFrame, columns: Sequence[str], num_files: int, spread: Sequence[str] | None = None) -> DataFrame:
    """Range-partition on `columns` into `num_files` partitions and sort each (nulls first).

    Files then cover disjoint ranges of `columns`, except that a heavy value
    may be shared by neighbouring files at their boundary.
    """
    cols = [F.col(c).asc_nulls_first() for c in columns]
    keyed = df.withColumn("_spread", spread_key(df, spread))
    return (
        keyed.repartitionByRange(max(1, num_files), *cols, F.col("_spread"))
        .sortWithinPartitions(*cols, "_spread")
        .drop("_spread")
    )


def _numeric(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(c)).cast("double")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
    if isinstance(dtype, NumericType):
        return F.col(c).cast("double")
    raise TypeError(f"z-order needs numeric, date or timestamp columns; {c} is {dtype.simpleString()}")


def _bucket(value: Column, bounds: list[float]) -> Column:
    """Index of the quantile bucket of `value` as a balanced tree of comparisons (codegen-friendly)."""

    def build(lo: int, hi: int) -> Column:
        # buckets lo..hi; bound i separates bucket i and i + 1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return F.when(value.isNull(), F.lit(0)).otherwise(build(0, len(bounds)))


def with_zorder_key(df: DataFrame, columns: Sequence[str], name: str = "_zorder", bits: int = 8, relative_error: float = 0.001) -> DataFrame:
    """`df` with a Z-order value over `columns`: quantile bucket ids of each column, bits interleaved.

    Bucket bounds come from `approxQuantile` (one pass; at most 2^bits - 1
    bounds per column reach the driver). Nulls share the lowest bucket.
    """
    nums = df.select(*[_numeric(df, c).alias(c) for c in columns])
    probs = [i / (1 << bits) for i in range(1, 1 << bits)]
    quantiles = nums.approxQuantile(list(columns), probs, relative_error)
    # The bucket ids are columns of their own, so each is searched once per row and not once per bit.
    found = {f"_bucket{j}": _bucket(_numeric(df, c), sorted(set(qs))).cast("long") for j, (c, qs) in enumerate(zip(columns, quantiles))}
    m = len(columns)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, b in enumerate(found):
            bit = F.shiftright(F.col(b), i).bitwiseAND(F.lit(1))
            z = z + F.shiftleft(bit, i * m + (m - 1 - j))
    return df.withColumns(found).withColumn(name, z).drop(*found)


def zorder(df: DataFrame, columns: Sequence[str], num_files: int, bits: int = 8, spread: Sequence[str] | None = None) -> DataFrame:
    """Rows ordered along a Z-curve over `columns`, range-partitioned into `num_files` partitions."""
    keyed = with_zorder_key(df, columns, bits=bits).withColumn("_spread", spread_key(df, spread))
    return (
        keyed.repartitionByRange(max(1, num_files), F.col("_zorder"), F.col("_spread"))
        .sortWithinPartitions("_zorder", "_spread")
        .drop("_zorder", "_spread")
    )


def compact(df: DataFrame, num_files: int) -> DataFrame:
    """Merge input partitions into at most `num_files` without a shuffle."""
    return df.coalesce(max(1, num_files))


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """Per data file of a table read: row count and the min and max of `column` (what Parquet keeps)."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(column).alias("lo"), F.max(column).alias("hi")
    )


def overlapping_files(df: DataFrame, column: str) -> DataFrame:
    """Per data file of a table read: file_path, rows and `stretch`, the group of files that must be sorted together.

    An interval sweep over the files in order of their lowest value: a file that starts below the highest value
    so far joins the stretch before it, one that only shares this value opens a new one. Nulls are lowest.
    Files alone in their stretch are in order already. One row per file is sorted here, not the data.
    """
    value = F.struct(F.col(column).isNotNull().alias("known"), F.col(column).alias("value"))
    ranges = df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    in_order = Window.orderBy("lo", "hi", "file_path")
    highest = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(highest.isNull() | (F.col("lo") >= highest), 1).otherwise(0)
    return ranges.withColumn("_opens", opens).select("file_path", "rows", F.sum("_opens").over(in_order).alias("stretch"))


def files_to_read(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Files whose min-max range of `column` meets [lo, hi]: those a filter on it cannot skip.

    Returns one row: `files` in the table and `files_read` for the filter.
    Files holding only nulls in `column` are skipped by such a filter.
    """
    ranges = file_ranges(df, column)
    meets = F.col("hi").isNotNull() & (F.col("lo") <= F.lit(hi)) & (F.col("hi") >= F.lit(lo))
    return ranges.agg(F.count(F.lit(1)).alias("files"), F.count(F.when(meets, 1)).alias("files_read"))
