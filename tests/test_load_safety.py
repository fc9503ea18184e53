"""Loads lose nothing: wrong field counts, rows without ids, failed upserts, save modes, version diffs."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.layout import file_ranges
from reelhouse.plans import incremental, layers
from reelhouse.plans.pipeline import compact_table
from reelhouse.session import shared_dir
from reelhouse.sources.tables import TableExists, TableStore


@pytest.fixture()
def store(spark, workdir):
    return TableStore.create(spark, os.path.join(workdir, "wh"))


def test_a_deduplicating_run_sets_rows_without_an_id_aside(spark, sf0001, store):
    from reelhouse.sources.landing import load_landing

    bronze = load_landing(spark, sf0001)
    layers.silver_load(store, bronze.withColumn("id", F.when(F.col("id") > "5", F.col("id"))), deduplicate=True)
    expected = bronze.filter("title IS NOT NULL AND (id IS NULL OR id <= '5')").count()
    assert store.read(layers.REJECTED).count() == expected > 0
    assert store.read(layers.SILVER).filter("id IS NULL").count() == 0


def test_a_failed_upsert_leaves_the_quarantine_as_it_was(spark, sf0001, store, monkeypatch):
    from reelhouse.plans.catalogue import typed_records
    from reelhouse.sources.landing import load_landing

    records = typed_records(load_landing(spark, sf0001, with_arrival=True).filter("title IS NOT NULL"))
    with monkeypatch.context() as broken:
        broken.setattr(TableStore, "stage_upsert", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.upsert_latest(store, records)
    assert not store.exists("silver.rejected_films")
    incremental.upsert_latest(store, records)
    assert store.read("silver.rejected_films").count() == records.filter("id IS NULL").count()


def test_save_modes(spark, store):
    one, two = spark.range(1), spark.range(2)
    store.save(one, "a.t", "error")
    with pytest.raises(TableExists):
        store.save(two, "a.t", "error")
    assert store.save(two, "a.t", "ignore").version == 0 and store.read("a.t").count() == 1
    store.save(two, "a.t", "append")
    assert store.read("a.t").count() == 3


def test_diff_matches_columns_by_name(spark, store):
    store.save(spark.sql("SELECT 1 AS a, 2 AS b"), "a.t")
    store.save(spark.sql("SELECT 2 AS b, 1 AS a"), "a.t")
    store.save(spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c"), "a.t")
    assert store.diff("a.t", 0, 1).count() == 0
    assert sorted(map(tuple, store.diff("a.t", 1, 2).collect()), key=lambda r: r[3], reverse=True) == [(2, 1, None, "removed"), (2, 1, 3, "added")]


def test_compaction_keeps_the_date_layout(spark, sf001):
    ranges = sorted((r.lo, r.hi) for r in file_ranges(compact_table(spark, sf001, rows_per_file=900), "release_date").collect() if r.hi)
    assert len(ranges) > 2
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_cluster_session_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
