"""File layouts: range clustering, Z-order and compaction, checked on the files written."""

import os

from pyspark.sql import functions as F

from reelhouse.operators.layout import cluster_by_range, compact, zorder
from reelhouse.sources.tables import TableStore


def _grid(spark):
    return spark.range(256 * 256).select((F.col("id") % 256).alias("x"), (F.col("id") / 256).cast("long").alias("y"))


def _file_ranges(df):
    return df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.count(F.lit(1)).alias("n")
    ).collect()


def _covering(ranges, col, value):
    return sum(1 for r in ranges if getattr(r, f"{col}0") <= value <= getattr(r, f"{col}1"))


def test_cluster_on_one_column(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    store.save(cluster_by_range(_grid(spark), ["x"], 16), "gold.grid")
    ranges = _file_ranges(store.read("gold.grid"))
    assert len(ranges) == 16
    assert _covering(ranges, "x", 100) <= 2
    assert _covering(ranges, "y", 100) == 16
    ordered = sorted((r.x0, r.x1) for r in ranges)
    assert all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:]))


def test_zorder_helps_both_columns(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    store.save(zorder(_grid(spark), ["x", "y"], 16), "gold.grid")
    ranges = _file_ranges(store.read("gold.grid"))
    assert store.read("gold.grid").count() == 256 * 256
    avg_x = sum(_covering(ranges, "x", v) for v in range(256)) / 256
    avg_y = sum(_covering(ranges, "y", v) for v in range(256)) / 256
    assert avg_x < 16 / 2 and avg_y < 16 / 2


def test_compact_bounds_file_count(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    store.save(_grid(spark).repartition(40), "gold.grid")
    store.rewrite("gold.grid", lambda df: compact(df, 2), "compact", max_records_per_file=40000)
    df = store.read("gold.grid")
    sizes = [r.n for r in _file_ranges(df)]
    assert sum(sizes) == 256 * 256
    assert max(sizes) <= 40000
    assert len(sizes) <= 2 + 2
    assert [r.operation for r in store.history("gold.grid").collect()] == ["overwrite", "compact"]


def test_cluster_splits_a_hot_value_over_files(spark, workdir):
    # a third of the rows share one date; it must not end up in a single file
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    rows = spark.range(30000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("2020-01-01")).otherwise(F.date_add(F.lit("2000-01-01"), (F.col("id") % 5000).cast("int"))).cast("date").alias("d"),
    )
    store.save(cluster_by_range(rows, ["d"], 12), "gold.hot")
    files = store.read("gold.hot").groupBy(F.col("_metadata.file_path")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert max(r.n for r in files) < 10000
    ordered = sorted((r.lo, r.hi) for r in files)
    assert all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:]))


def test_files_to_read_counts_overlapping_ranges(spark, workdir):
    from reelhouse.operators.layout import files_to_read

    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    store.save(cluster_by_range(_grid(spark), ["x"], 16), "gold.sorted")
    store.save(_grid(spark).repartition(16), "gold.spread")
    sorted_read = files_to_read(store.read("gold.sorted"), "x", 100, 110).first()
    spread_read = files_to_read(store.read("gold.spread"), "x", 100, 110).first()
    assert sorted_read.files == 16 and sorted_read.files_read <= 2
    assert spread_read.files == 16 and spread_read.files_read == 16


def test_gold_date_skipping_job(spark, sf001):
    from reelhouse.plans.pipeline import gold_date_skipping

    rows = {r.layout: (r.files, r.files_read) for r in gold_date_skipping(spark, sf001).collect()}
    assert rows["clustered_by_release_date"][1] < rows["landing_order"][1]
