"""Every report picks the same row of a film, also where a film came twice in one file with other values."""

import pytest

from oracle import assert_same
from reelhouse.plans import catalogue, reports, star
from reelhouse.plans.catalogue import film_set

JOBS = [
    (reports.agg_by_genre, reports.FILMS_PER_GENRE_SQL),
    (reports.trend_by_genre, reports.GENRE_TREND_SQL),
    (reports.film_profitability, reports.FILM_PROFIT_SQL),
    (reports.dashboard_cube, reports.DASHBOARD_CUBE_SQL),
    (star.dim_film, star.DIM_FILM_SQL),
    (star.dim_casting, star.DIM_CASTING_SQL),
    (star.fact_films, star.FACT_FILMS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_reports_break_ties_on_all_columns(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_narrow_film_set_is_a_projection_of_the_whole(spark, odd):
    columns = [c for c in catalogue.film_set_columns(("genres", "revenue"))]
    narrow = film_set(spark, odd, ("genres", "revenue")).select(*columns)
    whole = film_set(spark, odd).select(*columns)
    assert narrow.exceptAll(whole).isEmpty() and whole.exceptAll(narrow).isEmpty()
