"""Tables that grow by many small loads stay quick to search, and their versions stay as they were."""

from reelhouse.plans import layers
from reelhouse.sources import tables
from reelhouse.sources.tables import TableStore


def test_folded_loads_keep_every_version(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "FOLDED_LOADS", 3)
    store = TableStore.create(spark, f"{workdir}/wh")
    for i in range(14):
        store.commit(store.stage(spark.range(i, i + 1), "a.b", "append", fold=True))
    assert len(store.load_folders(store.current("a.b"))) <= 6
    for version in (1, 4, 9, 13):
        assert sorted(r.id for r in store.read("a.b", version).collect()) == list(range(version + 1))
    assert [r.id for r in store.read_added("a.b", 9).collect()] == [9]
    found = [(r.version, r.rows_written, r.row_count) for r in store.history("a.b").collect()]
    assert found == [(i, 1, i + 1) for i in range(14)]
    assert sorted(r.id for r in TableStore(spark, store.root).read("a.b").collect()) == list(range(14))


def test_a_run_merges_on_top_of_one_whose_bridges_are_not_written(spark, workdir):
    store = TableStore.create(spark, f"{workdir}/wh")
    # Made-up films for the test.
    columns = "id string, title string, vote_average string, release_date string, genres string, src_file string"
    first = layers.begin_silver_load(store, spark.createDataFrame([("1", "A", "5", None, "x,y", "f")], columns))
    rows = [("1", "again", "5", None, "z", "g"), ("2", "B", "5", None, "x", "g"), (None, "C", "5", None, "x", "g")]
    second = layers.begin_silver_load(store, spark.createDataFrame(rows, columns), first.commit)
    assert not store.exists(layers.SILVER)
    reports = [layers.finish_silver_load(store, run).report for run in (first, second)]
    assert [(r.rows_before, r.rows_inserted, r.rows_after) for r in reports] == [(0, 1, 1), (1, 2, 3)]
    assert sorted(r.title for r in store.read(layers.SILVER).collect()) == ["A", "B", "C"]
    assert sorted((r.id or "", r.genre) for r in store.read(layers.bridge_table("genre")).collect()) == [("", "x"), ("1", "x"), ("1", "y"), ("2", "x")]
