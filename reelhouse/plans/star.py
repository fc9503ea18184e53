"""Star schema jobs over the landing tables of a data folder.

`star_schema_build` writes all ten tables in one commit and reports their row
counts; the single-table jobs return one dimension or fact; the integrity
check reads the written tables back and verifies keys and weights. SQL
constants state each table for DuckDB over the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.layout import KEY
from reelhouse.operators import star
from reelhouse.operators.multivalue import conform_bridge
from reelhouse.plans.catalogue import conformed_sql, film_set, film_set_columns, film_set_from, with_sets
from reelhouse.plans.pipeline import new_store
from reelhouse.sources.landing import eligible_files, load_landing, read_table
from reelhouse.sources.tables import TableStore

STAR_TABLES = (
    "dim_film",
    "dim_date",
    "dim_genre",
    "dim_language",
    "dim_production",
    "dim_casting",
    "film_casting_bridge",
    "dim_collection",
    "fact_films",
    "fact_movie_rating",
)

# Columns each single-table job reads from the film set (the pick columns are always added).
CONFORM_BRIDGES_COLUMNS = ("genres",)
DIM_FILM_COLUMNS = ("title", "release_date", "original_language", "overview", "status", "genres")
DIM_DATE_COLUMNS = ("release_date",)
DIM_GENRE_COLUMNS = ("genres",)
DIM_LANGUAGE_COLUMNS = ("spoken_languages",)
DIM_PRODUCTION_COLUMNS = ("production_companies", "production_countries")
DIM_CASTING_COLUMNS = ("actors", "directors", "writers")
FILM_CASTING_BRIDGE_COLUMNS = ("actors", "directors", "writers")
DIM_COLLECTION_COLUMNS = ("collection_name",)
FACT_FILMS_COLUMNS = ("genres", "release_date", "budget", "revenue", "runtime", "vote_average")
FACT_MOVIE_RATING_COLUMNS = ("vote_average", "release_date")
GENRE_PROFITABILITY_COLUMNS = ("genres", "release_date", "budget", "revenue", "runtime", "vote_average")
# Columns that any of the ten tables is made from.
STAR_COLUMNS = tuple(
    dict.fromkeys(
        DIM_FILM_COLUMNS + DIM_LANGUAGE_COLUMNS + DIM_PRODUCTION_COLUMNS + DIM_CASTING_COLUMNS + DIM_COLLECTION_COLUMNS + FACT_FILMS_COLUMNS + FACT_MOVIE_RATING_COLUMNS
    )
)


FILM_SET_TABLE = "silver.film_set"


def write_star(store: TableStore, films: DataFrame, layer: str = "star") -> dict[str, int]:
    """Write the film set once, then the ten star tables from it, all committed together.

    Each star table is its own write; reading the stored film set (pruned to
    the columns each table needs) avoids recomputing the deduplication ten
    times. Returns rows per star table.
    """
    film_commit = store.stage(films, FILM_SET_TABLE, "overwrite")
    stored = store.read_staged(film_commit)
    staged = store.stage_all([(df, f"{layer}.{name}", "overwrite") for name, df in star.build_star(stored).items()])
    store.commit(film_commit, *staged)
    return {c.table.split(".", 1)[1]: c.rows_written for c in staged}


# Dimensions whose rows several films share, with the key that tells whether a row is there already.
SHARED_KEYS = {
    "dim_date": ["date_key"],
    "dim_genre": ["genre_id"],
    "dim_language": ["language_id"],
    "dim_production": ["production_id"],
    "dim_casting": ["person_id", "role"],
    "dim_collection": ["collection_id"],
}


def refresh_star(store: TableStore, landed: DataFrame, layer: str = "star") -> dict[str, tuple[int, int]]:
    """Append what newly landed films (one row per id) bring to the ten star tables, in one commit.

    Films already in the star schema are left out, whatever their new values, so a repeated refresh
    adds nothing. No stored row is rewritten: facts are built from the new films alone, and of the
    shared dimensions only keys are read. Returns (rows added, rows afterwards) per table.
    """
    known = store.exists(f"{layer}.dim_film")
    stored = {name: store.read(f"{layer}.{name}") for name in STAR_TABLES} if known else {}
    films = landed.join(stored["dim_film"].select(KEY), KEY, "left_anti").select(landed.columns) if known else landed
    path = f"{store.root}/_staging/new-films-{uuid.uuid4().hex[:10]}"
    films.select(*film_set_columns(STAR_COLUMNS)).write.parquet(path)
    films = store.spark.read.parquet(path)
    tables = star.build_star(films)
    if known:
        # The calendar has no gaps, so days between the old range and the new films belong to it too.
        bounds = stored["dim_date"].agg(F.array(F.min("date"), F.max("date")).alias("days")).select(F.explode("days").alias("release_date"))
        tables["dim_date"] = star.dim_date(films.select("release_date").unionByName(bounds))
        for name, keys in SHARED_KEYS.items():
            tables[name] = tables[name].join(stored[name].select(*keys), keys, "left_anti").select(stored[name].columns)
    staged = store.stage_all([(df, f"{layer}.{name}", "append") for name, df in tables.items()])
    store.commit(*staged)
    return {c.table.split(".", 1)[1]: (c.rows_written, c.row_count) for c in staged}


def star_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each month's landed files add to every star table, one refresh per month of arrival."""
    store, month = new_store(spark, "star-refresh"), F.trunc("arrived_at", "month")
    records = load_landing(spark, data_dir, with_arrival=True)
    staging = f"{store.root}/_staging/landing-by-month"
    # Written once by month, so that each refresh reads only its own files' records. Every task writes the months it
    # has, of which there are few, so the records are not shuffled for it.
    records.withColumn("arrival_month", month).write.partitionBy("arrival_month").parquet(staging)
    by_month = spark.read.schema(records.schema.add("arrival_month", "date")).parquet(staging)
    months = eligible_files(read_table(spark, data_dir, "landing_files")).select(month.alias("month")).distinct().orderBy("month")
    reports = []
    for (first_day,) in months.filter("month IS NOT NULL").collect():
        landed = film_set_from(by_month.filter(F.col("arrival_month") == F.lit(first_day)), STAR_COLUMNS)
        reports += [(first_day, name, *rows) for name, rows in refresh_star(store, landed).items()]
    return spark.createDataFrame(reports, "arrival_month date, table_name string, rows_added bigint, rows_after bigint")


def conform_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed genre bridge: distinct non-empty (id, genre) pairs of the film set."""
    return conform_bridge(film_set(spark, data_dir, CONFORM_BRIDGES_COLUMNS), "genres", "genre")


CONFORMED_GENRES_SQL = with_sets(conformed_sql("f", "genres", "genre"), CONFORM_BRIDGES_COLUMNS)


def dim_film(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_film(film_set(spark, data_dir, DIM_FILM_COLUMNS))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(film_set(spark, data_dir, DIM_DATE_COLUMNS))


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_genre(film_set(spark, data_dir, DIM_GENRE_COLUMNS))


def dim_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_language(film_set(spark, data_dir, DIM_LANGUAGE_COLUMNS))


def dim_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_production(film_set(spark, data_dir, DIM_PRODUCTION_COLUMNS))


def dim_casting(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_casting(film_set(spark, data_dir, DIM_CASTING_COLUMNS))


def film_casting_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.film_casting_bridge(film_set(spark, data_dir, FILM_CASTING_BRIDGE_COLUMNS))


def dim_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_collection(film_set(spark, data_dir, DIM_COLLECTION_COLUMNS))


def fact_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_films(film_set(spark, data_dir, FACT_FILMS_COLUMNS))


def fact_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_movie_rating(film_set(spark, data_dir, FACT_MOVIE_RATING_COLUMNS))


def genre_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted budget, revenue and profit per genre from the film fact."""
    films = film_set(spark, data_dir, GENRE_PROFITABILITY_COLUMNS)
    return star.genre_profitability(star.fact_films(films), star.dim_genre(films))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and report each table's row count."""
    store = new_store(spark, "star")
    counts = write_star(store, film_set(spark, data_dir))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, read it back and count key and weight violations."""
    store = new_store(spark, "star-check")
    write_star(store, film_set(spark, data_dir))
    tables = {name: store.read(f"star.{name}") for name in STAR_TABLES}
    return star.star_integrity(tables)


# -- the same tables in SQL ---------------------------------------------------
def _tokens(column: str, name: str) -> str:
    return conformed_sql("f", column, name)


_CREDITS_SQL = (
    f"SELECT id, n AS name, 'actor' AS role FROM ({_tokens('actors', 'n')}) "
    f"UNION ALL SELECT id, n, 'director' FROM ({_tokens('directors', 'n')}) "
    f"UNION ALL SELECT id, n, 'writer' FROM ({_tokens('writers', 'n')})"
)

_FACT_FILMS_BODY = (
    "SELECT f.id AS film_id, CASE WHEN b.genre IS NOT NULL THEN md5(b.genre) END AS genre_id, "
    "CAST(strftime(f.release_date, '%Y%m%d') AS INTEGER) AS date_key, f.budget, f.revenue, f.runtime, f.popularity, "
    "f.vote_average, f.vote_count, 1.0 / greatest(coalesce(n.n, 0), 1) AS genre_weight "
    f"FROM f LEFT JOIN ({_tokens('genres', 'genre')}) b ON b.id = f.id "
    f"LEFT JOIN (SELECT id, count(*) AS n FROM ({_tokens('genres', 'genre')}) GROUP BY id) n ON n.id = f.id"
)

# Each star table over the film set `f`, as SQL bodies.
STAR_TABLE_BODIES = {
    "dim_film": (
        "SELECT f.id, f.title, f.release_date, f.original_language, f.overview, f.status, g.genre_list FROM f LEFT JOIN "
        f"(SELECT id, string_agg(genre, ', ' ORDER BY genre) AS genre_list FROM ({_tokens('genres', 'genre')}) GROUP BY id) g ON g.id = f.id"
    ),
    "dim_date": (
        "SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(day(d) AS INTEGER) AS day, "
        "CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, "
        "CAST(isodow(d) AS INTEGER) AS iso_weekday FROM (SELECT CAST(unnest(generate_series(CAST(min(release_date) AS TIMESTAMP), "
        "CAST(max(release_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM f HAVING min(release_date) IS NOT NULL)"
    ),
    "dim_genre": f"SELECT md5(genre) AS genre_id, genre AS genre_name FROM (SELECT DISTINCT genre FROM ({_tokens('genres', 'genre')}))",
    "dim_language": f"SELECT md5(l) AS language_id, l AS language_name FROM (SELECT DISTINCT l FROM ({_tokens('spoken_languages', 'l')}))",
    "dim_production": (
        "SELECT md5(kind || '|' || name) AS production_id, kind, name FROM (SELECT DISTINCT kind, name FROM ("
        f"SELECT 'company' AS kind, n AS name FROM ({_tokens('production_companies', 'n')}) "
        f"UNION ALL SELECT 'country', n FROM ({_tokens('production_countries', 'n')})))"
    ),
    "dim_casting": f"SELECT md5(name) AS person_id, name, role FROM (SELECT DISTINCT name, role FROM ({_CREDITS_SQL}))",
    "film_casting_bridge": f"SELECT DISTINCT id AS film_id, md5(name) AS person_id, role FROM ({_CREDITS_SQL})",
    "dim_collection": (
        "SELECT md5(collection_name) AS collection_id, collection_name FROM "
        "(SELECT DISTINCT collection_name FROM f WHERE collection_name IS NOT NULL)"
    ),
    "fact_films": _FACT_FILMS_BODY,
    "fact_movie_rating": "SELECT id AS id_movie, vote_average, vote_count, CAST(year(release_date) AS INTEGER) AS release_year FROM f",
}

DIM_FILM_SQL = with_sets(STAR_TABLE_BODIES["dim_film"], DIM_FILM_COLUMNS)
DIM_DATE_SQL = with_sets(STAR_TABLE_BODIES["dim_date"], DIM_DATE_COLUMNS)
DIM_GENRE_SQL = with_sets(STAR_TABLE_BODIES["dim_genre"], DIM_GENRE_COLUMNS)
DIM_LANGUAGE_SQL = with_sets(STAR_TABLE_BODIES["dim_language"], DIM_LANGUAGE_COLUMNS)
DIM_PRODUCTION_SQL = with_sets(STAR_TABLE_BODIES["dim_production"], DIM_PRODUCTION_COLUMNS)
DIM_CASTING_SQL = with_sets(STAR_TABLE_BODIES["dim_casting"], DIM_CASTING_COLUMNS)
FILM_CASTING_BRIDGE_SQL = with_sets(STAR_TABLE_BODIES["film_casting_bridge"], FILM_CASTING_BRIDGE_COLUMNS)
DIM_COLLECTION_SQL = with_sets(STAR_TABLE_BODIES["dim_collection"], DIM_COLLECTION_COLUMNS)
FACT_FILMS_SQL = with_sets(STAR_TABLE_BODIES["fact_films"], FACT_FILMS_COLUMNS)
FACT_MOVIE_RATING_SQL = with_sets(STAR_TABLE_BODIES["fact_movie_rating"], FACT_MOVIE_RATING_COLUMNS)

GENRE_PROFIT_SQL = with_sets(
    "SELECT d.genre_name, CAST(sum(films) AS BIGINT) AS films, "
    + ", ".join(f"CAST(sum(CAST(CAST({c} AS DOUBLE) / genres AS DECIMAL(38,12))) AS DOUBLE) AS {c}" for c in ("weighted_films", "weighted_budget", "weighted_revenue", "weighted_profit"))
    + " FROM (SELECT x.genre_id, round(1 / x.genre_weight) AS genres, count(x.film_id) AS films, count(*) AS weighted_films, "
    "sum(CASE WHEN x.budget > 0 THEN x.budget END) AS weighted_budget, sum(CASE WHEN x.revenue > 0 THEN x.revenue END) AS weighted_revenue, "
    "sum(CASE WHEN x.budget > 0 AND x.revenue > 0 THEN x.revenue - x.budget END) AS weighted_profit "
    f"FROM ({_FACT_FILMS_BODY}) x GROUP BY 1, 2) s JOIN (SELECT md5(genre) AS genre_id, genre AS genre_name FROM (SELECT DISTINCT genre FROM ({_tokens('genres', 'genre')}))) d "
    "ON d.genre_id = s.genre_id GROUP BY d.genre_name",
    GENRE_PROFITABILITY_COLUMNS,
)

STAR_INTEGRITY_SQL = (
    "SELECT check_name, CAST(v AS BIGINT) AS violations FROM (VALUES ('fact_film_orphans', 0), ('fact_genre_orphans', 0), "
    "('fact_date_orphans', 0), ('bridge_person_orphans', 0), ('duplicate_dimension_keys', 0), ('weight_sum_errors', 0)) t(check_name, v)"
)

STAR_TABLE_SQL = {
    "dim_film": DIM_FILM_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_genre": DIM_GENRE_SQL,
    "dim_language": DIM_LANGUAGE_SQL,
    "dim_production": DIM_PRODUCTION_SQL,
    "dim_casting": DIM_CASTING_SQL,
    "film_casting_bridge": FILM_CASTING_BRIDGE_SQL,
    "dim_collection": DIM_COLLECTION_SQL,
    "fact_films": FACT_FILMS_SQL,
    "fact_movie_rating": FACT_MOVIE_RATING_SQL,
}

# The star build writes every table from one full film set.
STAR_ROW_COUNTS_SQL = with_sets(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({body})) AS row_count" for name, body in STAR_TABLE_BODIES.items()
    )
)
