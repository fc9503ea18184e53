"""Bridges and counts over several runs, with hand-made records and hand-written answers."""

from pyspark.sql import functions as F

from reelhouse.operators.audit import row_fingerprint
from reelhouse.operators.star import genre_profitability
from reelhouse.plans import layers
from reelhouse.sources.tables import TableStore

LISTS = "id string, title string, genres string, production_companies string, production_countries string, spoken_languages string, release_date string"


def test_bridges_keep_films_of_earlier_runs(spark, workdir):
    store = TableStore.create(spark, workdir)
    first = spark.createDataFrame([("1", "One", "Drama, War", None, None, None, None), (None, "None", "Noir", None, None, None, None)], LISTS)
    second = spark.createDataFrame([("1", "One again", "Comedy", None, None, None, None), ("2", "Two", "Crime", None, None, None, None)], LISTS)
    layers.silver_load(store, first)
    layers.silver_load(store, second)
    layers.silver_load(store, second)  # run again: nothing for known ids
    bridge = store.read(layers.bridge_table(layers.BRIDGES[0][2]))
    assert sorted((r.id or "", r.genre.strip()) for r in bridge.collect()) == [("", "Noir"), ("1", "Drama"), ("1", "War"), ("2", "Crime")]


def test_rows_that_differ_in_which_column_is_null_are_distinct(spark):
    rows = spark.createDataFrame([("0", None), (None, "0")], "budget string, revenue string")
    assert rows.select(*row_fingerprint(rows)).distinct().count() == 2


def test_three_genre_film_counts_once_in_total(spark):
    facts = spark.createDataFrame([(7, g, 100, 400, 1 / 3) for g in "abc"], "film_id int, genre_id string, budget long, revenue long, genre_weight double")
    genres = spark.createDataFrame([(g, g) for g in "abc"], "genre_id string, genre_name string")
    total = genre_profitability(facts, genres).agg(F.sum("weighted_films"), F.sum("weighted_budget"), F.sum("weighted_profit")).first()
    assert [round(v, 9) for v in total] == [1.0, 100.0, 300.0]
