"""Merges into tables kept in buckets."""

import uuid

import pytest

from oracle import assert_same
from reelhouse.plans import incremental
from reelhouse.sources.buckets import BucketedTable


@pytest.fixture()
def films(spark, workdir):
    table = BucketedTable(f"films_{uuid.uuid4().hex}", f"{workdir}/films", buckets=4)
    yield table
    spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def test_only_unseen_keys_are_added(spark, films):
    def load(*rows):
        films.merge_insert_only(spark.createDataFrame(rows, "title string, id string"))

    load(("a", "1"), ("b", "1"), ("c", None), ("d", "2"))
    load(("e", "1"), ("f", "3"), ("g", "3"), ("h", None), ("i", "2 "))
    films.merge_insert_only(spark.table(films.name).filter("id = '1'"))
    assert sorted(r.title for r in spark.table(films.name).collect()) == list("abcdfghi")
    assert films.forget(spark).count() == 8 and not spark.catalog.tableExists(films.name)


def test_an_empty_load_changes_nothing(spark, films):
    none = spark.createDataFrame([], "title string, id string")
    films.merge_insert_only(none)
    films.merge_insert_only(none)
    assert films.forget(spark).count() == 0


def test_merges_do_not_move_the_table(spark, films):
    films.append(spark.range(1000).selectExpr("string(id) AS id", "'x' AS title"))
    known = films.known_keys(spark.range(990, 1010).selectExpr("string(id) AS id"))
    assert known.count() == 10
    plan = known._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].splitlines()
    join, scan = (next(i for i, line in enumerate(plan) if name in line) for name in ("SortMergeJoin", films.name))
    assert "Bucketed: true" in plan[scan]
    assert join < scan and not any("Exchange" in line for line in plan[join:scan])


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_daily_loads_by_bucket_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(incremental.daily_load_by_bucket(spark, folder), folder, incremental.DAILY_LOADS_SQL)


def test_buckets_are_few_enough_for_many_loads(spark):
    assert [incremental.bucket_count(spark.range(files)) for files in (50, 5_000, 50_000)] == [8, 8, 50]
