"""Versioned tables: merges, history, snapshot reads, restore and failed writes."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.layout import RAW_COLUMNS
from reelhouse.plans import layers
from reelhouse.sources.tables import TableStore, VersionNotFound

SCHEMA = "id string, title string"


def ids(df):
    return sorted((r.id, r.title) for r in df.collect())


def test_insert_only_merge_sequence(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    t = "silver.films"
    r = store.create_or_merge(spark.createDataFrame([("1", "A"), ("2", "B")], SCHEMA), t)
    assert (r.rows_before, r.rows_inserted, r.rows_after) == (0, 2, 2)
    r = store.create_or_merge(spark.createDataFrame([("2", "changed"), ("3", "C")], SCHEMA), t)
    assert (r.rows_inserted, r.rows_after) == (1, 3)
    assert ("2", "B") in ids(store.read(t))
    r = store.create_or_merge(spark.createDataFrame([("2", "changed"), ("3", "C")], SCHEMA), t)
    assert r.rows_inserted == 0
    r = store.create_or_merge(spark.createDataFrame([("4", "D"), ("4", "E")], SCHEMA), t)
    assert r.rows_inserted == 2
    for _ in range(2):
        r = store.create_or_merge(spark.createDataFrame([(None, "F")], SCHEMA), t)
        assert r.rows_inserted == 1
    assert store.read(t).count() == 7


def test_failed_merge_leaves_table_unchanged(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    t = "silver.films"
    store.save(spark.createDataFrame([("1", "A")], SCHEMA), t)
    # made-up failure: a source column that raises while the merge writes
    bad = spark.createDataFrame([("9", "Z")], SCHEMA).withColumn("title", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        store.merge_insert_only(bad, t, ["id"])
    assert ids(store.read(t)) == [("1", "A")]
    assert [r.version for r in store.history(t).collect()] == [0]
    fresh = TableStore(spark, store.root)
    assert ids(fresh.read(t)) == [("1", "A")]


def test_versions_restore_and_compact(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    t = "silver.films"

    def one(*v):
        return spark.createDataFrame([(x, x) for x in v], SCHEMA)

    store.save(one("1", "2"), t)
    store.merge_insert_only(one("2", "3"), t, ["id"])
    store.save(one("9"), t)
    store.restore(t, 1)
    store.rewrite(t, lambda df: df.coalesce(1), "compact")
    hist = [(r.version, r.operation, r.rows_written, r.row_count, r.base_version) for r in store.history(t).collect()]
    assert hist == [(0, "overwrite", 2, 2, 0), (1, "merge", 1, 3, 0), (2, "overwrite", 1, 1, 2), (3, "restore", 3, 3, 3), (4, "compact", 3, 3, 4)]
    assert [i for i, _ in ids(store.read(t, 0))] == ["1", "2"]
    assert [i for i, _ in ids(store.read(t, 1))] == ["1", "2", "3"]
    assert [i for i, _ in ids(store.read(t, 2))] == ["9"]
    assert [i for i, _ in ids(store.read(t))] == ["1", "2", "3"]
    with pytest.raises(VersionNotFound):
        store.read(t, 9)


def test_replace_changes_schema(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    store.save(spark.createDataFrame([("1", "A")], SCHEMA), "gold.films")
    store.replace(spark.createDataFrame([("1", 2020)], "id string, release_year int"), "gold.films")
    assert store.read("gold.films").columns == ["id", "release_year"]
    assert store.read("gold.films", 0).columns == ["id", "title"]


def test_overwrite_twice_does_not_append(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    df = spark.createDataFrame([("1", "A"), ("1", "A")], SCHEMA)
    store.save(df, "reports.copy")
    store.save(df, "reports.copy")
    assert store.read("reports.copy").count() == 2


def test_multi_table_commit_is_all_or_nothing(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    a = store.stage(spark.createDataFrame([("1", "A")], SCHEMA), "silver.a")
    with pytest.raises(Exception):
        store.stage(spark.createDataFrame([("1", "A")], SCHEMA).withColumn("title", F.raise_error(F.lit("x")).cast("string")), "silver.b")
    assert not store.exists("silver.a")
    store.commit(a, txn="run-1")
    assert store.committed("run-1") and store.exists("silver.a")


def test_upsert_file_by_file_equals_all_at_once(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    batches = [[("1", "a1"), ("2", "b1")], [("2", "b2"), ("3", "c2")], [("1", "a3")]]
    for b in batches:
        store.upsert(spark.createDataFrame(b, SCHEMA), "silver.current", ["id"])
    assert ids(store.read("silver.current")) == [("1", "a3"), ("2", "b2"), ("3", "c2")]


def test_register_view_for_sql(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    store.save(spark.createDataFrame([("1", "A"), ("2", "B")], SCHEMA), "gold.films")
    name = store.register_view("gold.films")
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE title <> 'A'").first()[0] == 1


def test_silver_load_deduplicate_option(spark, workdir):
    from reelhouse.layout import RAW_COLUMNS

    cols = list(RAW_COLUMNS) + ["src_file"]

    def rec(i, title):
        row = dict.fromkeys(cols)
        row.update(id=i, title=title, src_file="a.csv")
        return tuple(row[c] for c in cols)

    bronze = spark.createDataFrame([rec("1", "B"), rec("1", "A"), rec(None, "N"), rec("2", "C")], ", ".join(f"{c} string" for c in cols))
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    layers.silver_load(store, bronze, deduplicate=True)
    assert sorted((r.id or "", r.title) for r in store.read(layers.SILVER).collect()) == [("1", "A"), ("2", "C")]
    store2 = TableStore.create(spark, os.path.join(workdir, "wh2"))
    layers.silver_load(store2, bronze)
    assert store2.read(layers.SILVER).count() == 4


def test_log_records_only_added_folders(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    t = "silver.films"
    store.save(spark.createDataFrame([("0", "x")], SCHEMA), t)
    for i in range(1, 6):
        store.save(spark.createDataFrame([(str(i), "x")], SCHEMA), t, mode="append")
    store.restore(t, 2)
    store.save(spark.createDataFrame([("9", "x")], SCHEMA), t, mode="append")
    fresh = TableStore(spark, store.root)
    log = spark.read.parquet(store.log_path).filter(F.col("table") == t).orderBy("version").collect()
    assert [len(r.loads) for r in log] == [1, 1, 1, 1, 1, 1, 0, 1]
    assert sorted(r.id for r in fresh.read(t).collect()) == ["0", "1", "2", "9"]
    assert sorted(r.id for r in fresh.read(t, 5).collect()) == ["0", "1", "2", "3", "4", "5"]


def test_diff_between_versions_keeps_repeats(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    t = "silver.films"
    store.save(spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B")], SCHEMA), t)
    store.save(spark.createDataFrame([("1", "A"), ("3", "C")], SCHEMA), t)
    got = sorted((r.id, r.title, r.change) for r in store.diff(t, 0, 1).collect())
    assert got == [("1", "A", "removed"), ("2", "B", "removed"), ("3", "C", "added")]


def test_a_silver_run_searches_the_film_table_once(spark, workdir, monkeypatch):
    store = TableStore.create(spark, f"{workdir}/wh")
    others = [F.lit("x, y").alias(c) for c in RAW_COLUMNS if c not in ("id", "title")]
    bronze = spark.createDataFrame([("1", "One"), (None, "No id"), ("2", None)], "id string, title string").select("*", *others, F.lit("f.csv").alias("src_file"))
    layers.silver_load(store, bronze)
    reads, read = [], TableStore.read
    monkeypatch.setattr(TableStore, "read", lambda self, table, version=None: reads.append(table) or read(self, table, version))
    run = layers.silver_load(store, bronze)
    assert reads == [layers.SILVER]
    assert (run.report.rows_before, run.report.rows_inserted, run.report.rows_after) == (2, 1, 3)
