"""Files as their senders wrote them, and corrected files; all file contents are made up for the tests."""

import os

import pytest

from reelhouse.plans import incremental, layers
from reelhouse.sources.landing import load_landing, read_table
from reelhouse.sources.sent_files import sent_records
from reelhouse.sources.tables import TableStore

COLUMNS = ["a", "b", "c"]


def _read(spark, *files):
    return sorted(map(tuple, sent_records(spark.createDataFrame(list(files), "file_name string, charset string, content binary"), COLUMNS).collect()), key=str)


def test_each_file_is_read_by_its_own_header_and_charset(spark):
    found = _read(
        spark,
        ("a b%20+[1].csv", "utf-8", b'\xef\xbb\xbf"b","a","c"\r\n"x, ""y""\r\nz",  1 ,""\r\n'),
        ("é.csv", "utf-16", "c,a,b\né,,  q".encode("utf-16")),
        ("latin.csv", "iso-8859-1", "a,b,c\né,2,3\né,2,3\n".encode("latin-1")),
        ("none.csv", None, None),
    )
    assert found == sorted(
        [
            ("1 ", 'x, "y"\r\nz', None, "a b%20+[1].csv", None),
            (None, "q", "é", "é.csv", None),
            ("é", "2", "3", "latin.csv", None),
            ("é", "2", "3", "latin.csv", None),
        ],
        key=str,
    )


def test_records_that_do_not_fit_come_whole(spark):
    found = _read(spark, ("f.csv", "utf-8", b"a,b,c\n1,2\n1,2,3,4\n1,2,3"))
    assert sorted(r[4] for r in found if r[4]) == [["1", "2"], ["1", "2", "3", "4"]]
    assert ("1", "2", "3", "f.csv", None) in found and len(found) == 3


def test_other_columns_are_an_error(spark):
    with pytest.raises(Exception, match="differ from the expected"):
        _read(spark, ("f.csv", "utf-8", b"a,b,d\n1,2,3"))


def test_written_and_quarantined_records_are_all_that_were_sent(spark, sf001, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    files = read_table(spark, sf001, "raw_files")
    written, rejected = layers.ingest_sent_files(store, files)
    assert written == store.read(layers.BRONZE).count() == incremental.sent_file_ingest(spark, sf001).count()
    assert rejected == store.read(layers.REJECTED_RECORDS).count()
    assert written + rejected == sent_records(files).count()


def test_a_corrected_file_replaces_its_rows_everywhere(spark, sf0001, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    records = load_landing(spark, sf0001)
    layers.bronze_load(store, records)
    layers.silver_load(store)
    before = store.read(layers.SILVER)
    file = "full_catalogue.csv"
    new = records.filter(f"src_file = '{file}'").selectExpr("* EXCEPT (genres)", "'Corrected' AS genres").select(*records.columns).limit(5)
    for _ in range(2):  # again: no effect
        layers.reload_file(store, new, file)
        films = store.read(layers.SILVER)
        assert films.filter(f"src_file = '{file}'").count() == new.filter("title IS NOT NULL").count()
        assert films.filter(f"src_file <> '{file}'").exceptAll(before).count() == 0
        assert store.read("silver.genre").filter("genre = 'Corrected'").count() == 5
    assert store.read(layers.SILVER, 0).count() == before.count()
    layers.bronze_load(store, new)
    with pytest.raises(ValueError, match="Bronze lacks files"):
        layers.reload_file(store, new, file)
