"""Skewed inputs: one key holding a third of all rows must give whole, correct results."""

import datetime
import os

from pyspark.sql import functions as F

from reelhouse.layout import RAW_COLUMNS
from reelhouse.operators import reports
from reelhouse.plans.catalogue import film_set_from
from reelhouse.sources.tables import TableStore

COLS = list(RAW_COLUMNS) + ["src_file", "arrived_at"]


def _records(spark, n=3000):
    # made-up landing records for the test: id "hot" is delivered in a third of all rows
    rows = []
    base = datetime.datetime(2026, 1, 1)
    for i in range(n):
        r = dict.fromkeys(COLS)
        hot = i % 3 == 0
        r.update(
            id="hot" if hot else str(i),
            title=f"T{i}",
            vote_average="7.5",
            vote_count=str(i),
            popularity="1.0",
            release_date="2001-01-01",
            genres="Drama" if i % 2 else "Drama, Comedy",
            src_file=f"f{i % 10}.csv",
            arrived_at=base + datetime.timedelta(hours=i % 10),
        )
        rows.append(tuple(r[c] for c in COLS))
    schema = ", ".join(f"{c} string" for c in COLS[:-1]) + ", arrived_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_hot_id_picks_its_first_delivery(spark):
    films = film_set_from(_records(spark))
    assert films.count() == 1 + 2000
    hot = films.filter(F.col("id") == "hot").first()
    # earliest arrival is hour 0 (file f0.csv); among its rows the smallest vote_count wins
    assert (hot.src_file, hot.vote_count) == ("f0.csv", 0)


def test_hot_genre_counts_every_film(spark):
    films = film_set_from(_records(spark))
    got = {r.genre: r.film_count for r in reports.agg_by_genre(films).collect()}
    assert got["Drama"] == 2001
    assert got["Comedy"] == films.filter(F.col("genres").contains("Comedy")).count()


def test_merge_with_a_hot_key(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    target = spark.createDataFrame([("hot", "old"), ("1", "one")], "id string, title string")
    store.save(target, "silver.films")
    source = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("id"),
        F.lit("new").alias("title"),
    )
    report = store.merge_insert_only(source, "silver.films", ["id"])
    # the hot key and "1" exist already; every other source row is new
    assert report.rows_inserted == 2000 - 1
    assert store.read("silver.films").filter(F.col("id") == "hot").count() == 1
