"""Report jobs over the landing tables of a data folder.

Each job takes `(spark, data_dir)`, derives the film set from `film_rows` and
`landing_files` and returns the report as a DataFrame. Beside each job, a SQL
constant states the same report for DuckDB over the same tables; the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.layout import KEY, SILVER_COLUMNS, SOURCE_FILE
from reelhouse.operators import deliveries, reports
from reelhouse.operators.clean import filter_required
from reelhouse.plans.catalogue import (
    FILM_SET_SQL,
    TYPED_RECORDS_SQL,
    conformed_sql,
    film_set,
    tie_break_sql,
    typed_records,
    with_sets,
)
from reelhouse.sources.landing import load_landing, read_table

# Shared SQL fragments: rating and money measures with the 0 sentinels removed.
_AVG = "CAST(SUM(TRY_CAST(CASE WHEN vote_average <> 0 THEN vote_average END AS DECIMAL(24,6))) AS DOUBLE) / COUNT(TRY_CAST(CASE WHEN vote_average <> 0 THEN vote_average END AS DECIMAL(24,6)))"
_BUDGET = "CAST(SUM(CASE WHEN budget > 0 THEN budget END) AS BIGINT)"
_REVENUE = "CAST(SUM(CASE WHEN revenue > 0 THEN revenue END) AS BIGINT)"

# Columns each report reads from the film set (the pick columns are always added).
REPORT_BASE_COLUMNS = ("release_date", "vote_average", "budget", "revenue")
AGG_BY_YEAR_COLUMNS = REPORT_BASE_COLUMNS
AGG_BY_GENRE_COLUMNS = REPORT_BASE_COLUMNS + ("genres",)
AGG_BY_COUNTRY_COLUMNS = REPORT_BASE_COLUMNS + ("production_countries",)
TREND_BY_GENRE_COLUMNS = REPORT_BASE_COLUMNS + ("genres",)
TREND_BY_STUDIO_COLUMNS = REPORT_BASE_COLUMNS + ("production_companies",)
AGG_BY_ORIGINAL_LANGUAGE_COLUMNS = REPORT_BASE_COLUMNS + ("original_language",)
FILM_PROFITABILITY_COLUMNS = ("title", "budget", "revenue")
TOP_RATED_COLUMNS = ("title", "vote_average", "vote_count")
TOP_POPULAR_COLUMNS = ("title", "popularity")
GENRE_YEAR_ROLLUP_COLUMNS = REPORT_BASE_COLUMNS + ("genres",)
STUDIO_RANK_BY_YEAR_COLUMNS = REPORT_BASE_COLUMNS + ("production_companies",)
COLLECTION_SUMMARY_COLUMNS = REPORT_BASE_COLUMNS + ("collection_name",)
APPROX_DISTINCT_STUDIOS_BY_YEAR_COLUMNS = REPORT_BASE_COLUMNS + ("production_companies",)
APPROX_MEDIAN_ROI_BY_GENRE_COLUMNS = ("budget", "revenue", "genres")
APPROX_TOP_KEYWORDS_COLUMNS = ("keywords",)


def dedupe_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film set: one typed row per film id, taken from its first delivery."""
    return film_set(spark, data_dir)


FILM_SET_QUERY_SQL = FILM_SET_SQL


def agg_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film count and mean rating per release year."""
    return reports.agg_by_year(film_set(spark, data_dir, AGG_BY_YEAR_COLUMNS))


FILMS_PER_YEAR_SQL = with_sets(
    f"SELECT CAST(year(release_date) AS INTEGER) AS release_year, COUNT(id) AS film_count, {_AVG} AS avg_rating "
    "FROM f GROUP BY 1",
    AGG_BY_YEAR_COLUMNS,
)


def agg_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film count and mean rating per genre; a film counts once in each of its genres."""
    return reports.agg_by_genre(film_set(spark, data_dir, AGG_BY_GENRE_COLUMNS))


FILMS_PER_GENRE_SQL = with_sets(
    f"SELECT b.genre, COUNT(f.id) AS film_count, {_AVG} AS avg_rating "
    f"FROM f JOIN ({conformed_sql('f', 'genres', 'genre')}) b ON b.id = f.id GROUP BY 1",
    AGG_BY_GENRE_COLUMNS,
)


def agg_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, mean rating and total known revenue per production country."""
    return reports.agg_by_country(film_set(spark, data_dir, AGG_BY_COUNTRY_COLUMNS))


FILMS_PER_COUNTRY_SQL = with_sets(
    f"SELECT b.production_country, COUNT(f.id) AS film_count, {_AVG} AS avg_rating, {_REVENUE} AS total_revenue "
    f"FROM f JOIN ({conformed_sql('f', 'production_countries', 'production_country')}) b ON b.id = f.id GROUP BY 1",
    AGG_BY_COUNTRY_COLUMNS,
)


def trend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly series per genre: films, mean rating, total budget and revenue."""
    return reports.trend_by_genre(film_set(spark, data_dir, TREND_BY_GENRE_COLUMNS))


GENRE_TREND_SQL = with_sets(
    f"SELECT b.genre, CAST(year(f.release_date) AS INTEGER) AS release_year, COUNT(f.id) AS film_count, "
    f"{_AVG} AS avg_rating, {_BUDGET} AS total_budget, {_REVENUE} AS total_revenue "
    f"FROM f JOIN ({conformed_sql('f', 'genres', 'genre')}) b ON b.id = f.id GROUP BY 1, 2",
    TREND_BY_GENRE_COLUMNS,
)


def trend_by_studio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly series per production company."""
    return reports.trend_by_studio(film_set(spark, data_dir, TREND_BY_STUDIO_COLUMNS))


STUDIO_TREND_SQL = with_sets(
    f"SELECT b.production_company, CAST(year(f.release_date) AS INTEGER) AS release_year, COUNT(f.id) AS film_count, "
    f"{_AVG} AS avg_rating, {_BUDGET} AS total_budget, {_REVENUE} AS total_revenue "
    f"FROM f JOIN ({conformed_sql('f', 'production_companies', 'production_company')}) b ON b.id = f.id GROUP BY 1, 2",
    TREND_BY_STUDIO_COLUMNS,
)


def trends_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and quarterly series per genre and per production company."""
    return reports.trends_by_period(film_set(spark, data_dir, REPORT_BASE_COLUMNS + ("genres", "production_companies")))


PERIOD_TRENDS_SQL = with_sets(
    " UNION ALL ".join(
        f"SELECT '{name}' AS kind, b.{name} AS name, '{period}' AS period, CAST(date_trunc('{period}', f.release_date) AS DATE) AS period_start, "
        f"COUNT(f.id) AS film_count, {_AVG} AS avg_rating, {_BUDGET} AS total_budget, {_REVENUE} AS total_revenue "
        f"FROM f JOIN ({conformed_sql('f', column, name)}) b ON b.id = f.id GROUP BY ALL"
        for column, name in (("genres", "genre"), ("production_companies", "production_company"))
        for period in ("month", "quarter")
    ),
    REPORT_BASE_COLUMNS + ("genres", "production_companies"),
)


def agg_by_original_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films and mean rating per original language, with its English name."""
    return reports.agg_by_original_language(film_set(spark, data_dir, AGG_BY_ORIGINAL_LANGUAGE_COLUMNS), read_table(spark, data_dir, "language_codes"))


FILMS_PER_LANGUAGE_SQL = with_sets(
    f"SELECT g.original_language, l.english_name, g.film_count, g.avg_rating FROM "
    f"(SELECT original_language, COUNT(id) AS film_count, {_AVG} AS avg_rating FROM f GROUP BY 1) g "
    f"LEFT JOIN language_codes l ON l.iso_639_1 = g.original_language",
    AGG_BY_ORIGINAL_LANGUAGE_COLUMNS,
)


LANGUAGE_CODE_AUDIT_COLUMNS = ("original_language",)


def language_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per original language code, and whether the language lookup knows the code."""
    return reports.language_code_audit(film_set(spark, data_dir, LANGUAGE_CODE_AUDIT_COLUMNS), read_table(spark, data_dir, "language_codes"))


LANGUAGE_CODE_AUDIT_SQL = with_sets(
    "SELECT g.original_language, CASE WHEN g.original_language IS NULL THEN 'missing' "
    "WHEN l.iso_639_1 = g.original_language THEN 'exact' WHEN l.iso_639_1 IS NOT NULL THEN 'case' ELSE 'unknown' END AS match, "
    "g.film_count FROM (SELECT original_language, COUNT(id) AS film_count FROM f GROUP BY 1) g "
    "LEFT JOIN language_codes l ON l.iso_639_1 = lower(g.original_language)",
    LANGUAGE_CODE_AUDIT_COLUMNS,
)


def film_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and return on investment per film."""
    return reports.film_profitability(film_set(spark, data_dir, FILM_PROFITABILITY_COLUMNS))


FILM_PROFIT_SQL = with_sets(
    "SELECT id, title, budget, revenue, "
    "CASE WHEN budget > 0 AND revenue > 0 THEN revenue - CAST(budget AS BIGINT) END AS profit, "
    "CAST(CASE WHEN budget > 0 AND revenue > 0 THEN revenue - CAST(budget AS BIGINT) END AS DOUBLE) / budget AS roi "
    "FROM f",
    FILM_PROFITABILITY_COLUMNS,
)


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best-rated films."""
    return reports.top_rated(film_set(spark, data_dir, TOP_RATED_COLUMNS), k=100, min_votes=0)


TOP_RATED_SQL = with_sets(
    "SELECT CAST(row_number() OVER (ORDER BY vote_average DESC, coalesce(vote_count, 0) DESC, id ASC) AS INTEGER) AS rank, "
    "id, title, vote_average, vote_count FROM f WHERE vote_average <> 0 AND coalesce(vote_count, 0) >= 0 "
    "ORDER BY rank LIMIT 100",
    TOP_RATED_COLUMNS,
)


def top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most popular films."""
    return reports.top_popular(film_set(spark, data_dir, TOP_POPULAR_COLUMNS), k=100)


TOP_POPULAR_SQL = with_sets(
    "SELECT CAST(row_number() OVER (ORDER BY popularity DESC, id ASC) AS INTEGER) AS rank, id, title, popularity "
    "FROM f WHERE popularity IS NOT NULL ORDER BY rank LIMIT 100",
    TOP_POPULAR_COLUMNS,
)


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre by year measures with per-genre subtotals and a grand total."""
    return reports.genre_year_rollup(film_set(spark, data_dir, GENRE_YEAR_ROLLUP_COLUMNS))


GENRE_YEAR_ROLLUP_SQL = with_sets(
    f"SELECT 'genre_year' AS level, b.genre, CAST(year(f.release_date) AS INTEGER) AS release_year, COUNT(f.id) AS film_count, {_AVG} AS avg_rating "
    f"FROM f JOIN ({conformed_sql('f', 'genres', 'genre')}) b ON b.id = f.id GROUP BY 2, 3 "
    f"UNION ALL SELECT 'genre', b.genre, CAST(NULL AS INTEGER), COUNT(f.id), {_AVG} "
    f"FROM f JOIN ({conformed_sql('f', 'genres', 'genre')}) b ON b.id = f.id GROUP BY 2 "
    f"UNION ALL SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), COUNT(id), {_AVG} FROM f",
    GENRE_YEAR_ROLLUP_COLUMNS,
)


def studio_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, the ten studios with the highest total known revenue."""
    return reports.studio_rank_by_year(film_set(spark, data_dir, STUDIO_RANK_BY_YEAR_COLUMNS), k=10)


STUDIO_RANK_SQL = with_sets(
    "SELECT release_year, rank, production_company, total_revenue, film_count FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY release_year ORDER BY total_revenue DESC, production_company ASC) AS INTEGER) AS rank FROM ("
    f"SELECT CAST(year(f.release_date) AS INTEGER) AS release_year, b.production_company, {_REVENUE} AS total_revenue, COUNT(f.id) AS film_count "
    f"FROM f JOIN ({conformed_sql('f', 'production_companies', 'production_company')}) b ON b.id = f.id "
    "WHERE f.release_date IS NOT NULL GROUP BY 1, 2) WHERE total_revenue IS NOT NULL) WHERE rank <= 10",
    STUDIO_RANK_BY_YEAR_COLUMNS,
)


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per franchise: films, year span, total known revenue and mean rating."""
    return reports.collection_summary(film_set(spark, data_dir, COLLECTION_SUMMARY_COLUMNS))


COLLECTION_SUMMARY_SQL = with_sets(
    f"SELECT collection_name, COUNT(id) AS film_count, CAST(min(year(release_date)) AS INTEGER) AS first_year, "
    f"CAST(max(year(release_date)) AS INTEGER) AS last_year, {_AVG} AS avg_rating, {_REVENUE} AS total_revenue "
    "FROM f WHERE collection_name IS NOT NULL GROUP BY 1",
    COLLECTION_SUMMARY_COLUMNS,
)


def approx_distinct_studios_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct studios active per release year (within a few percent)."""
    return reports.approx_distinct_studios_by_year(film_set(spark, data_dir, APPROX_DISTINCT_STUDIOS_BY_YEAR_COLUMNS))


def approx_median_roi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median ROI per genre, with exact film counts."""
    return reports.approx_median_roi_by_genre(film_set(spark, data_dir, APPROX_MEDIAN_ROI_BY_GENRE_COLUMNS))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 keywords carried by the most films."""
    return reports.top_keywords(film_set(spark, data_dir, APPROX_TOP_KEYWORDS_COLUMNS), k=50)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest values of the moving measures of films delivered more than once."""
    records = filter_required(load_landing(spark, data_dir, with_arrival=True), ("title", "id"))
    return deliveries.redelivery_changes(typed_records(records))


REDELIVERY_CHANGES_SQL = with_sets(
    "SELECT d.id, d.deliveries, fi.src_file AS first_file, la.src_file AS latest_file, "
    "fi.vote_count AS first_vote_count, la.vote_count AS latest_vote_count, "
    "fi.vote_average AS first_vote_average, la.vote_average AS latest_vote_average, "
    "fi.popularity AS first_popularity, la.popularity AS latest_popularity FROM "
    "(SELECT id, COUNT(*) AS deliveries FROM (SELECT DISTINCT * FROM typed WHERE title IS NOT NULL AND id IS NOT NULL) GROUP BY id HAVING COUNT(*) >= 2) d "
    "JOIN f fi ON fi.id = d.id JOIN ("
    "SELECT * EXCLUDE (rn) FROM (SELECT t.*, row_number() OVER (PARTITION BY t.id ORDER BY l.arrived_at DESC, t.src_file DESC, "
    f"t.vote_count DESC NULLS LAST, t.popularity DESC NULLS LAST, {tie_break_sql('t', descending=True)}) AS rn FROM typed t JOIN landing_files l ON l.file_path = t.src_file "
    "WHERE t.title IS NOT NULL AND t.id IS NOT NULL) WHERE rn = 1) la ON la.id = d.id"
)


DASHBOARD_COLUMNS = REPORT_BASE_COLUMNS + ("genres", "production_countries")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film measures for every combination of year, genre and country filters."""
    return reports.dashboard_cube(film_set(spark, data_dir, DASHBOARD_COLUMNS))


DASHBOARD_CUBE_SQL = with_sets(
    ", g AS (SELECT id, true AS all_genres, NULL AS genre FROM f UNION ALL "
    f"SELECT f.id, false, b.genre FROM f LEFT JOIN ({conformed_sql('f', 'genres', 'genre')}) b ON b.id = f.id), "
    "c AS (SELECT id, true AS all_countries, NULL AS production_country FROM f UNION ALL "
    f"SELECT f.id, false, b.country FROM f LEFT JOIN ({conformed_sql('f', 'production_countries', 'country')}) b ON b.id = f.id) "
    "SELECT all_years, all_genres, all_countries, CASE WHEN NOT all_years THEN CAST(year(release_date) AS INTEGER) END AS release_year, "
    f"genre, production_country, count(*) AS film_count, {_AVG} AS avg_rating, {_BUDGET} AS total_budget, {_REVENUE} AS total_revenue, "
    "CAST(sum(CASE WHEN budget > 0 AND revenue > 0 THEN revenue - budget END) AS BIGINT) AS total_profit "
    "FROM f JOIN g ON g.id = f.id JOIN c ON c.id = f.id CROSS JOIN (VALUES (true), (false)) y(all_years) GROUP BY 1, 2, 3, 4, 5, 6",
    DASHBOARD_COLUMNS,
)

COLLABORATOR_COLUMNS = ("vote_average", "revenue", "actors", "directors", "writers")


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """People credited together on two or more films."""
    return reports.frequent_collaborators(film_set(spark, data_dir, COLLABORATOR_COLUMNS))


COLLABORATORS_SQL = with_sets(
    ", p AS (" + " UNION ".join(conformed_sql("f", c, "name") for c in ("actors", "directors", "writers")) + ") "
    f"SELECT a.name AS person_a, b.name AS person_b, count(*) AS films, {_AVG} AS avg_rating, {_REVENUE} AS total_revenue "
    "FROM p a JOIN p b ON a.id = b.id AND a.name < b.name JOIN f ON f.id = a.id GROUP BY 1, 2 HAVING count(*) >= 2",
    COLLABORATOR_COLUMNS,
)


def film_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each film had, with the period in which it was current."""
    titled = filter_required(load_landing(spark, data_dir, with_arrival=True), ("title", KEY))
    return deliveries.film_history(typed_records(titled).select(*SILVER_COLUMNS, "arrived_at"), SILVER_COLUMNS)


_CONTENT = ", ".join(c for c in SILVER_COLUMNS if c != SOURCE_FILE)
FILM_HISTORY_SQL = (
    "WITH t AS (SELECT t.*, l.arrived_at AS valid_from, row_number() OVER (PARTITION BY t.id, l.arrived_at ORDER BY t.src_file DESC, "
    f"t.vote_count DESC NULLS LAST, t.popularity DESC NULLS LAST, {tie_break_sql('t', descending=True, columns=SILVER_COLUMNS)}) AS rn "
    f"FROM ({TYPED_RECORDS_SQL}) t JOIN landing_files l ON l.file_path = t.src_file WHERE t.title IS NOT NULL AND t.id IS NOT NULL), "
    f"s AS (SELECT *, row({_CONTENT}) AS content FROM t WHERE rn = 1), "
    "o AS (SELECT *, lag(content) OVER w AS before, row_number() OVER w AS nth FROM s WINDOW w AS (PARTITION BY id ORDER BY valid_from)), "
    "k AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM o WHERE nth = 1 OR content IS DISTINCT FROM before) "
    f"SELECT {', '.join(SILVER_COLUMNS)}, valid_from, valid_to, valid_to IS NULL AS is_current FROM k"
)
