"""Strict parsing of typed columns, list tokens and fallback keys on small hand-made rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.lists import conformed_tokens, list_tokens
from reelhouse.operators.clean import cast_columns, ensure_key, filter_required, find_suspect_rows, prune_columns, split_quarantine
from reelhouse.operators.multivalue import explode_multivalue


@pytest.mark.parametrize(
    "text,type_name,expected",
    [
        (" 12 ", "int", 12),
        ("+12", "int", 12),
        ("", "int", None),
        ("3000000000", "int", None),
        ("3000000000", "bigint", 3000000000),
        ("7.5", "int", None),
        ("1e3", "int", None),
        ("12\n", "int", None),
        ("\t12", "int", None),
        ("abc", "double", None),
        ("NaN", "double", None),
        ("7.5d", "double", None),
        ("1.234e+01", "double", 12.34),
        ("-0.5", "double", -0.5),
        ("2010-7-5", "date", datetime.date(2010, 7, 5)),
        ("2019-02-30", "date", None),
        ("2010", "date", datetime.date(2010, 1, 1)),
        ("2010-07", "date", None),
        ("2010-07-15 junk", "date", None),
        ("2010/07/15", "date", None),
        ("False", "boolean", False),
        ("TRUE", "boolean", True),
        ("0", "boolean", None),
        ("yes", "boolean", None),
    ],
)
def test_strict_cast(spark, text, type_name, expected):
    df = spark.createDataFrame([(text,)], "v string")
    got = cast_columns(df, {"v": type_name}).first()[0]
    assert got == expected


def test_cast_fail_mode_raises(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        cast_columns(df, {"v": "int"}, on_error="fail").collect()
    assert cast_columns(spark.createDataFrame([("",)], "v string"), {"v": "int"}, on_error="fail").first()[0] is None


def test_filter_required_keeps_blank_titles(spark):
    df = spark.createDataFrame([("1", None), ("2", ""), ("3", "   "), ("4", "A")], "id string, title string")
    assert sorted(r.id for r in filter_required(df, ["title"]).collect()) == ["2", "3", "4"]


def test_prune_ignores_unknown(spark):
    df = spark.createDataFrame([("1", "a", "b")], "id string, x string, y string")
    assert prune_columns(df, ["x", "nope"]).columns == ["id", "y"]


@pytest.mark.parametrize(
    "text,tokens,conformed",
    [
        ("Action, Drama", ["Action", "Drama"], ["Action", "Drama"]),
        (None, None, None),
        ("", [""], []),
        ("a,,b,", ["a", "", "b", ""], ["a", "b"]),
        ("Drama, Drama", ["Drama", "Drama"], ["Drama"]),
        ("Acme, Inc.", ["Acme", "Inc."], ["Acme", "Inc."]),
        ("\tx , y", ["\tx", " y"], ["\tx", " y"]),
    ],
)
def test_list_tokens(spark, text, tokens, conformed):
    df = spark.createDataFrame([(text,)], "g string")
    row = df.select(list_tokens("g").alias("t"), conformed_tokens("g").alias("c")).first()
    assert row.t == tokens
    assert row.c == conformed


def test_explode_rows_per_record(spark):
    rows = [("1", "a, b"), ("1", "a, b"), (None, "x"), ("2", None), ("3", ",,")]
    df = spark.createDataFrame(rows, "id string, genres string")
    out = explode_multivalue(df, "id", "genres", "genre").collect()
    # law: commas + 1 rows per non-null list; repeats and null keys stay
    assert len(out) == 2 + 2 + 1 + 3
    assert sum(1 for r in out if r.id is None) == 1


def test_ensure_key(spark):
    df = spark.createDataFrame([("Alpha", datetime.date(2010, 7, 15)), ("Alpha", None)], "title string, release_date date")
    assert [r.id for r in ensure_key(df).collect()] == ["Alpha_2010-07-15", "Alpha"]
    keyed = spark.createDataFrame([(None, "x")], "id string, title string")
    assert ensure_key(keyed) is keyed


def test_find_suspect_rows(spark):
    # made-up shifted record for the test: a title fragment landed in vote_average
    df = spark.createDataFrame([("1", 'name"'), ("100", "7.0"), ("5", None), (None, "6")], "id string, vote_average string")
    assert sorted(r.id for r in find_suspect_rows(df, "vote_average", '%"%', ["100"]).collect()) == ["1", "100"]


def test_quarantine_reason_order(spark):
    cols = "title string, vote_average string, vote_count string, release_date string, revenue string, runtime string, budget string, adult string, popularity string"
    rows = [
        (None, "x", "1", "2000", "1", "1", "1", "True", "1"),
        ("t", "7.1", "Released", "2019-02-30", "1", "1", "1", "True", "1"),
        ("t", "7.1", "3", "2019-02-30", "1", "1", "1", "True", "1"),
        ("t", " ", "", None, "1", "1", "1", "True", "1"),
    ]
    good, bad = split_quarantine(spark.createDataFrame(rows, cols))
    assert [r.reason for r in bad.orderBy(F.col("vote_count")).collect()] == ["title", "release_date", "vote_count"]
    assert good.count() == 1
