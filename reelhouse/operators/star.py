"""Star schema over the film set: film, date, genre, language, production, casting and
collection dimensions, a film fact per (film, genre) and a rating fact.

Surrogate keys are MD5 hashes of the natural key (see `functions.keys`), so
every dimension and fact computes its keys independently: no dimension has to
be joined back to a fact to look a key up, and keys stay stable across runs.
List columns are exploded in place from the one-row-per-film set, so the
dimensions are a projection plus a distinct (a map-side combined aggregation)
and the facts need no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.keys import date_key, surrogate_key
from reelhouse.functions.lists import conformed_tokens
from reelhouse.layout import CASTING_ROLES, KEY


def dim_film(films: DataFrame) -> DataFrame:
    """One descriptive row per film; `genre_list` is its sorted distinct genres joined with ', '."""
    genres = F.array_sort(conformed_tokens("genres"))
    return films.select(
        KEY,
        "title",
        "release_date",
        "original_language",
        "overview",
        "status",
        F.when(F.size(genres) > 0, F.array_join(genres, ", ")).alias("genre_list"),
    )


def dim_date(films: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last release date, with its parts.

    The day list is generated from the two bounds, so its size follows the
    date span, not the number of films.
    """
    bounds = films.agg(F.min("release_date").alias("lo"), F.max("release_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        (F.weekday("date") + 1).alias("iso_weekday"),
    )


def _names(films: DataFrame, column: str) -> DataFrame:
    return films.select(F.explode(conformed_tokens(column)).alias("name")).distinct()


def dim_genre(films: DataFrame) -> DataFrame:
    """Distinct genres with `genre_id = md5(genre_name)`."""
    return _names(films, "genres").select(surrogate_key("name").alias("genre_id"), F.col("name").alias("genre_name"))


def dim_language(films: DataFrame) -> DataFrame:
    """Distinct spoken languages with `language_id = md5(language_name)`."""
    return _names(films, "spoken_languages").select(
        surrogate_key("name").alias("language_id"), F.col("name").alias("language_name")
    )


def dim_production(films: DataFrame) -> DataFrame:
    """Studios (kind 'company') and countries (kind 'country'); `production_id = md5(kind|name)`.

    The two lists are independent, so studios and countries are never paired.
    """
    kinds = films.select(
        F.explode(
            F.array(
                F.struct(F.lit("company").alias("kind"), conformed_tokens("production_companies").alias("names")),
                F.struct(F.lit("country").alias("kind"), conformed_tokens("production_countries").alias("names")),
            )
        ).alias("k")
    )
    pairs = kinds.select(F.col("k.kind").alias("kind"), F.explode("k.names").alias("name")).distinct()
    return pairs.select(surrogate_key("kind", "name").alias("production_id"), "kind", "name")


def _credits(films: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """(film id, name, role) for every conformed name of every role column."""
    entries = F.array(
        *[F.struct(F.lit(role).alias("role"), conformed_tokens(col).alias("names")) for col, role in roles.items()]
    )
    per_role = films.select(F.col(KEY), F.explode(entries).alias("r"))
    return per_role.select(F.col(KEY), F.explode("r.names").alias("name"), F.col("r.role").alias("role"))


def dim_casting(films: DataFrame, roles: Mapping[str, str] | None = None) -> DataFrame:
    """People by role: one row per distinct (name, role), `person_id = md5(name)`."""
    credits = _credits(films, dict(roles or CASTING_ROLES))
    return credits.select("name", "role").distinct().select(surrogate_key("name").alias("person_id"), "name", "role")


def film_casting_bridge(films: DataFrame, roles: Mapping[str, str] | None = None) -> DataFrame:
    """(film_id, person_id, role) for every person credited on a film."""
    credits = _credits(films, dict(roles or CASTING_ROLES))
    return credits.select(F.col(KEY).alias("film_id"), surrogate_key("name").alias("person_id"), "role")


def dim_collection(films: DataFrame, column: str = "collection_name") -> DataFrame:
    """Distinct franchises with `collection_id = md5(collection_name)`."""
    names = films.select(column).filter(F.col(column).isNotNull()).distinct()
    return names.select(surrogate_key(column).alias("collection_id"), column)


def fact_films(films: DataFrame) -> DataFrame:
    """One row per (film, genre); a film without genres keeps one row with a null genre.

    `genre_weight` is 1 / the film's row count, computed from the list size,
    so summing a measure times its weight across genres counts each film once.
    """
    genres = conformed_tokens("genres")
    rows = films.select(
        "*",
        (F.lit(1.0) / F.greatest(F.coalesce(F.size(genres), F.lit(0)), F.lit(1))).alias("genre_weight"),
        F.explode_outer(genres).alias("_genre"),
    )
    return rows.select(
        F.col(KEY).alias("film_id"),
        F.when(F.col("_genre").isNotNull(), surrogate_key("_genre")).alias("genre_id"),
        date_key("release_date").alias("date_key"),
        "budget",
        "revenue",
        "runtime",
        "popularity",
        "vote_average",
        "vote_count",
        "genre_weight",
    )


def fact_movie_rating(films: DataFrame) -> DataFrame:
    """Votes and score per film with its release year."""
    return films.select(
        F.col(KEY).alias("id_movie"), "vote_average", "vote_count", F.year("release_date").alias("release_year")
    )


def _whole_sum(value: Column) -> Column:
    return F.sum(value.try_cast("decimal(38,0)"))


def genre_profitability(facts: DataFrame, genres: DataFrame) -> DataFrame:
    """Weighted budget, revenue and profit per genre; a film split over genres counts once in total.

    Whole amounts are summed per number of genres and divided once, so that thirds do not lose digits
    row by row and totals do not depend on row order.
    """
    both = (F.col("budget") > 0) & (F.col("revenue") > 0)
    per_share = (
        facts.filter(F.col("genre_id").isNotNull())
        .groupBy("genre_id", F.round(1 / F.col("genre_weight")).cast("int").alias("genres"))
        .agg(
            F.count("film_id").alias("films"),
            _whole_sum(F.lit(1)).alias("weighted_films"),
            _whole_sum(F.when(F.col("budget") > 0, F.col("budget"))).alias("weighted_budget"),
            _whole_sum(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("weighted_revenue"),
            _whole_sum(F.when(both, F.col("revenue") - F.col("budget"))).alias("weighted_profit"),
        )
    )
    weighted = ("weighted_films", "weighted_budget", "weighted_revenue", "weighted_profit")
    per_genre = per_share.groupBy("genre_id").agg(
        F.sum("films").alias("films"),
        *[F.sum((F.col(c).cast("double") / F.col("genres")).cast("decimal(38,12)")).cast("double").alias(c) for c in weighted],
    )
    return per_genre.join(genres, "genre_id").select(
        "genre_name", "films", "weighted_films", "weighted_budget", "weighted_revenue", "weighted_profit"
    )


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def _duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def star_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Integrity checks over the star tables; every `violations` must be 0.

    Orphan checks are anti-joins on deduplicated dimension keys; duplicate
    keys and weight sums are aggregations that combine map-side.
    """
    facts = tables["fact_films"]
    checks = [
        _count_rows(facts.join(tables["dim_film"].select(F.col(KEY).alias("film_id")), "film_id", "left_anti"), "fact_film_orphans"),
        _count_rows(
            facts.filter(F.col("genre_id").isNotNull()).join(tables["dim_genre"].select("genre_id"), "genre_id", "left_anti"),
            "fact_genre_orphans",
        ),
        _count_rows(
            facts.filter(F.col("date_key").isNotNull()).join(tables["dim_date"].select("date_key"), "date_key", "left_anti"),
            "fact_date_orphans",
        ),
        _count_rows(
            tables["film_casting_bridge"].join(tables["dim_casting"].select("person_id").distinct(), "person_id", "left_anti"),
            "bridge_person_orphans",
        ),
    ]
    dim_keys = {
        "dim_film": [KEY],
        "dim_date": ["date_key"],
        "dim_genre": ["genre_id"],
        "dim_language": ["language_id"],
        "dim_production": ["production_id"],
        "dim_casting": ["person_id", "role"],
        "dim_collection": ["collection_id"],
    }
    dups = [_duplicate_rows(tables[t], k) for t, k in dim_keys.items()]
    total = dups[0]
    for d in dups[1:]:
        total = total.unionByName(d)
    checks.append(total.agg(F.sum("violations").cast("bigint").alias("violations")).select(F.lit("duplicate_dimension_keys").alias("check_name"), "violations"))
    weights = facts.groupBy("film_id").agg(F.sum("genre_weight").alias("w")).filter(F.abs(F.col("w") - 1) > 1e-9)
    checks.append(_count_rows(weights, "weight_sum_errors"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def build_star(films: DataFrame) -> dict[str, DataFrame]:
    """All ten star tables from the film set, by table name."""
    return {
        "dim_film": dim_film(films),
        "dim_date": dim_date(films),
        "dim_genre": dim_genre(films),
        "dim_language": dim_language(films),
        "dim_production": dim_production(films),
        "dim_casting": dim_casting(films),
        "film_casting_bridge": film_casting_bridge(films),
        "dim_collection": dim_collection(films),
        "fact_films": fact_films(films),
        "fact_movie_rating": fact_movie_rating(films),
    }
