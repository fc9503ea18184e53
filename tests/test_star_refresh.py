"""Monthly refreshes of the star schema against one build over all films."""

from reelhouse.operators.star import build_star
from reelhouse.plans.catalogue import film_set
from reelhouse.plans.pipeline import new_store
from reelhouse.plans.star import refresh_star, star_incremental_refresh


def test_refreshes_add_up_to_one_build(spark, sf0001):
    films = film_set(spark, sf0001).persist()
    store = new_store(spark, "refresh-test")
    # Old films first, so that the calendar has a gap to fill when the recent ones arrive.
    refresh_star(store, films.filter("release_date < '1990-01-01'"))
    refresh_star(store, films)
    for name, expected in build_star(films).items():
        found = store.read(f"star.{name}")
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name
    assert all(added == 0 for added, _ in refresh_star(store, films).values())


def test_monthly_report_counts_every_row_once(spark, sf0001):
    rows = star_incremental_refresh(spark, sf0001).orderBy("arrival_month").collect()
    last = {}
    for r in rows:
        assert r.rows_after == last.get(r.table_name, 0) + r.rows_added
        last[r.table_name] = r.rows_after
    assert last["dim_film"] == film_set(spark, sf0001).count()


def test_refresh_copies_only_what_the_star_holds(spark, sf0001):
    store = new_store(spark, "refresh-columns")
    refresh_star(store, film_set(spark, sf0001))
    copied = set(spark.read.parquet(f"{store.root}/_staging/new-films-*").columns)
    assert {"id", "overview", "writers"} <= copied and not copied & {"homepage", "tagline", "keywords", "poster_path"}
