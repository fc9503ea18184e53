"""Catalogue reports over the film set (one typed row per film id).

Conformed list bridges (genres, studios, countries) are projections of the
film set, so the reports explode the list in place instead of joining the film
set to a stored bridge: each report is one scan, one `explode` and one
aggregation that combines map-side before the shuffle. Skewed groups (one
genre holding a third of all films) therefore cost one partial row per task.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.lists import conformed_tokens
from reelhouse.functions.measures import exact_mean, known_amount, rated
from reelhouse.layout import KEY

YEAR = "release_year"


def _year() -> Column:
    return F.year("release_date").alias(YEAR)


def _rating_measures() -> list[Column]:
    return [F.count(F.col(KEY)).alias("film_count"), exact_mean("_rating").alias("avg_rating")]


def _money_measures() -> list[Column]:
    return [
        F.sum("_budget").cast("bigint").alias("total_budget"),
        F.sum("_revenue").cast("bigint").alias("total_revenue"),
    ]


def _base(films: DataFrame, *extra: Column) -> DataFrame:
    """Film columns the reports need, with sentinels turned into nulls."""
    return films.select(
        F.col(KEY),
        _year(),
        rated("vote_average").alias("_rating"),
        known_amount("budget").alias("_budget"),
        known_amount("revenue").alias("_revenue"),
        *extra,
    )


def _exploded(films: DataFrame, column: str, name: str) -> DataFrame:
    return _base(films, F.explode(conformed_tokens(column)).alias(name))


def agg_by_year(films: DataFrame) -> DataFrame:
    """`film_count` and `avg_rating` per release year; a null date is its own group."""
    return _base(films).groupBy(YEAR).agg(*_rating_measures())


def agg_by_list(films: DataFrame, column: str, name: str) -> DataFrame:
    """`film_count` and `avg_rating` per token of a list column; a film counts once per token."""
    return _exploded(films, column, name).groupBy(name).agg(*_rating_measures())


def agg_by_genre(films: DataFrame) -> DataFrame:
    """Films and mean rating per genre."""
    return agg_by_list(films, "genres", "genre")


def agg_by_country(films: DataFrame) -> DataFrame:
    """Films, mean rating and total known revenue per production country."""
    return (
        _exploded(films, "production_countries", "production_country")
        .groupBy("production_country")
        .agg(*_rating_measures(), F.sum("_revenue").cast("bigint").alias("total_revenue"))
    )


def trend_by_list(films: DataFrame, column: str, name: str) -> DataFrame:
    """Yearly series per token: films, mean rating, total known budget and revenue."""
    return _exploded(films, column, name).groupBy(name, YEAR).agg(*_rating_measures(), *_money_measures())


def trends_by_period(films: DataFrame, periods: tuple[str, ...] = ("month", "quarter")) -> DataFrame:
    """Series per genre and studio over calendar periods: one row per kind, name, period and its first day.

    Films without a release date form a group of their own in each period.
    """
    kinds = (("genre", "genres"), ("production_company", "production_companies"))
    listed = reduce(DataFrame.unionByName, [_base(films, F.col("release_date"), F.lit(kind).alias("kind"), F.explode(conformed_tokens(column)).alias("name")) for kind, column in kinds])
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("release_date", p).alias("period_start")) for p in periods])
    return (
        listed.withColumn("p", F.explode(starts))
        .groupBy("kind", "name", "p.period", "p.period_start")
        .agg(*_rating_measures(), *_money_measures())
    )


def trend_by_genre(films: DataFrame) -> DataFrame:
    return trend_by_list(films, "genres", "genre")


def trend_by_studio(films: DataFrame) -> DataFrame:
    return trend_by_list(films, "production_companies", "production_company")


def agg_by_original_language(films: DataFrame, language_codes: DataFrame) -> DataFrame:
    """Films and mean rating per original language text (exact; null is a group), with its English name.

    The lookup is joined after the aggregation, when both sides are small.
    """
    per_lang = _base(films, F.col("original_language")).groupBy("original_language").agg(*_rating_measures())
    names = language_codes.select(F.col("iso_639_1").alias("original_language"), "english_name")
    return per_lang.join(names, "original_language", "left").select(
        "original_language", "english_name", "film_count", "avg_rating"
    )


def language_code_audit(films: DataFrame, language_codes: DataFrame) -> DataFrame:
    """Per original_language text: films, and whether the lookup knows the code exactly,
    only after lower-casing ('case'), or not at all; a missing code is 'missing'.

    The lookup is joined after the aggregation, on the lower-cased code.
    """
    per_code = films.groupBy("original_language").agg(F.count(F.col(KEY)).alias("film_count"))
    codes = language_codes.select(F.col("iso_639_1").alias("_code"))
    joined = per_code.join(codes, F.lower(F.col("original_language")) == F.col("_code"), "left")
    match = (
        F.when(F.col("original_language").isNull(), F.lit("missing"))
        .when(F.col("_code") == F.col("original_language"), F.lit("exact"))
        .when(F.col("_code").isNotNull(), F.lit("case"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select("original_language", match.alias("match"), "film_count")


def _profit() -> Column:
    known = (F.col("budget") > 0) & (F.col("revenue") > 0)
    return F.when(known, F.col("revenue") - F.col("budget").cast("bigint"))


def _roi() -> Column:
    return _profit().cast("double") / F.col("budget")


def film_profitability(films: DataFrame) -> DataFrame:
    """Per film: `profit = revenue - budget` and `roi = profit / budget` when both are known (> 0)."""
    return films.select(KEY, "title", "budget", "revenue", _profit().alias("profit"), _roi().alias("roi"))


def _ranked(candidates: DataFrame, sort_key: list[Column], columns: list[str], k: int) -> DataFrame:
    """The first `k` rows by ascending `sort_key`, numbered 1..k.

    `orderBy(...).limit(k)` runs as a per-task top-k and a merge of at most
    k rows per task. The k winners are then gathered into one sorted array and
    numbered with `posexplode`, a bounded step of k rows (no unpartitioned
    window over the data).
    """
    keyed = candidates.select(F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(sort_key)]).alias("_key"), *columns)
    top = keyed.orderBy("_key").limit(k)
    gathered = top.agg(F.array_sort(F.collect_list(F.struct("_key", *columns))).alias("_rows"))
    return gathered.select(F.posexplode("_rows").alias("_pos", "_row")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"), *[F.col(f"_row.{c}").alias(c) for c in columns]
    )


def top_rated(films: DataFrame, k: int = 100, min_votes: int = 0) -> DataFrame:
    """The `k` best-rated films: rating desc, then votes desc (null as 0), then id."""
    votes = F.coalesce(F.col("vote_count"), F.lit(0))
    cand = films.filter((F.col("vote_average") != 0) & (votes >= min_votes))
    sort_key = [-F.col("vote_average"), -votes.cast("bigint"), F.col(KEY)]
    return _ranked(cand, sort_key, [KEY, "title", "vote_average", "vote_count"], k)


def top_popular(films: DataFrame, k: int = 100) -> DataFrame:
    """The `k` most popular films: popularity desc, then id."""
    cand = films.filter(F.col("popularity").isNotNull())
    return _ranked(cand, [-F.col("popularity"), F.col(KEY)], [KEY, "title", "popularity"], k)


def genre_year_rollup(films: DataFrame) -> DataFrame:
    """Genre by year measures, per-genre subtotals and a grand total in one result.

    The two genre levels come from one grouping-sets aggregation of the
    exploded rows. The grand total counts each film once, films without a
    genre included, so it aggregates the film set directly.
    """
    per_genre = (
        _exploded(films, "genres", "genre")
        .rollup("genre", YEAR)
        .agg(*_rating_measures(), F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") < 3)
        .select(
            F.when(F.col("_gid") == 0, F.lit("genre_year")).otherwise(F.lit("genre")).alias("level"),
            "genre",
            YEAR,
            "film_count",
            "avg_rating",
        )
    )
    total = _base(films).agg(*_rating_measures()).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("genre"),
        F.lit(None).cast("int").alias(YEAR),
        "film_count",
        "avg_rating",
    )
    return per_genre.unionByName(total)


def studio_rank_by_year(films: DataFrame, k: int = 10) -> DataFrame:
    """Per release year, the `k` studios with the highest total known revenue.

    The window runs over the per-(year, studio) aggregate, whose groups are
    bounded by the number of studios active in a year, not by film volume.
    """
    per_studio = (
        _exploded(films, "production_companies", "production_company")
        .filter(F.col(YEAR).isNotNull())
        .groupBy(YEAR, "production_company")
        .agg(F.sum("_revenue").cast("bigint").alias("total_revenue"), F.count(F.col(KEY)).alias("film_count"))
        .filter(F.col("total_revenue").isNotNull())
    )
    w = Window.partitionBy(YEAR).orderBy(F.col("total_revenue").desc(), F.col("production_company").asc())
    return (
        per_studio.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(YEAR, "rank", "production_company", "total_revenue", "film_count")
    )


def collection_summary(films: DataFrame) -> DataFrame:
    """Per franchise: films, first and last release year, mean rating and total known revenue."""
    return (
        _base(films, F.col("collection_name"))
        .filter(F.col("collection_name").isNotNull())
        .groupBy("collection_name")
        .agg(
            F.count(F.col(KEY)).alias("film_count"),
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            exact_mean("_rating").alias("avg_rating"),
            F.sum("_revenue").cast("bigint").alias("total_revenue"),
        )
    )


def approx_distinct_studios_by_year(films: DataFrame) -> DataFrame:
    """Distinct studios active per release year.

    Counted exactly: HyperLogLog++ misses the required 5% bound on years with
    only a few studios (one of 8 is already 12.5%), while the exact count is
    a two-phase aggregation over distinct (year, studio) pairs that combines
    map-side and shuffles at most one row per pair and task.
    """
    return (
        _exploded(films, "production_companies", "production_company")
        .filter(F.col(YEAR).isNotNull())
        .groupBy(YEAR)
        .agg(F.count_distinct("production_company").cast("bigint").alias("studios"))
    )


def approx_median_roi_by_genre(films: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median ROI per genre (rank error at most n / `accuracy`), with exact film counts."""
    rows = (
        films.select(_roi().alias("roi"), F.explode(conformed_tokens("genres")).alias("genre"))
        .filter(F.col("roi").isNotNull())
    )
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.percentile_approx("roi", 0.5, accuracy).alias("median_roi"),
    )


def top_keywords(films: DataFrame, k: int = 50) -> DataFrame:
    """The `k` keywords carried by the most films, with their film counts.

    Counts are exact: a per-keyword aggregation combines map-side, so its
    shuffle is bounded by the number of distinct keywords per task.
    """
    kw = films.select(F.explode(conformed_tokens("keywords")).alias("keyword"))
    counts = kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("est_films"))
    return counts.orderBy(F.col("est_films").desc(), F.col("keyword").asc()).limit(k)


def _by_filter_choice(films: DataFrame, *measures: Column, with_off: bool = True) -> DataFrame:
    """The measures of each film once per combination of year, genre and country filters that it falls into.

    `all_years`, `all_genres` and `all_countries` are true where a filter is off; its column is then
    null. With a filter on, null stands for films without a date, genre or country. Without `with_off`, only
    the combinations with all three filters on are listed.
    """

    def choices(column: str) -> Column:
        tokens = F.coalesce(conformed_tokens(column), F.array().cast("array<string>"))
        on = F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(None).cast("string")))
        listed = F.transform(on, lambda t: F.struct(F.lit(False).alias("all"), t.alias("value")))
        off = F.array(F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("value")))
        return F.concat(off, listed) if with_off else listed

    off_year = [F.struct(F.lit(True).alias("all"), F.lit(None).cast("int").alias("value"))] if with_off else []
    years = F.array(*off_year, F.struct(F.lit(False).alias("all"), F.year("release_date").alias("value")))
    listed = films.select(*measures, years.alias("years"), choices("genres").alias("_genres"), choices("production_countries").alias("_countries"))
    for column, name in (("years", "y"), ("_genres", "g"), ("_countries", "c")):
        listed = listed.withColumn(name, F.explode(column)).drop(column)
    return listed.select(
        F.col("y.all").alias("all_years"),
        F.col("g.all").alias("all_genres"),
        F.col("c.all").alias("all_countries"),
        F.col("y.value").alias(YEAR),
        F.col("g.value").alias("genre"),
        F.col("c.value").alias("production_country"),
        *[c for c in listed.columns if c not in ("y", "g", "c")],
    )


FILTER_CHOICE = ("all_years", "all_genres", "all_countries", YEAR, "genre", "production_country")


def dashboard_cube(films: DataFrame) -> DataFrame:
    """Film measures for every combination of year, genre and country filters, each on or off.

    Each film is listed once per combination it falls into, so it counts once however many genres it has.
    """
    measures = (F.col(KEY), rated("vote_average").alias("_rating"), known_amount("budget").alias("_budget"), known_amount("revenue").alias("_revenue"), _profit().alias("_profit"))
    listed = _by_filter_choice(films, *measures)
    return listed.groupBy(*FILTER_CHOICE).agg(*_rating_measures(), *_money_measures(), F.sum("_profit").cast("bigint").alias("total_profit"))


def _with_filters_off(listed: DataFrame) -> DataFrame:
    """Rows listed with all three filters on, once for each way to switch some of them off."""
    names = FILTER_CHOICE[:3]
    switches = F.array(*[F.struct(*[F.lit(off).alias(n) for n, off in zip(names, way)]) for way in product((True, False), repeat=3)])
    switched = listed.drop(*names).withColumn("_off", F.explode(switches))
    values = [F.when(~F.col(f"_off.{n}"), F.col(value)).alias(value) for n, value in zip(names, FILTER_CHOICE[3:])]
    return switched.select("_off.*", *values, *[c for c in switched.columns if c not in ("_off", *FILTER_CHOICE)])


def top_films_by_filter(films: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best-rated and `k` most popular films for every combination of the dashboard's filters.

    Candidates and their order are those of `top_rated` and `top_popular`. Films are first ranked with all filters
    on, which lists each of them least often. Who is among the best with a filter off is so with it on, too, so the
    other rankings are made from these winners alone. Every task keeps the `k` best films it has for each choice, and
    only those are shuffled (a rank with a limit is pushed below the exchange).
    """
    votes = F.coalesce(F.col("vote_count"), F.lit(0)).cast("bigint")
    rated_rank = F.when((F.col("vote_average") != 0) & (votes >= 0), F.struct((-F.col("vote_average")).alias("first"), (-votes).alias("then")))
    popular_rank = F.when(F.col("popularity").isNotNull(), F.struct((-F.col("popularity")).alias("first"), F.lit(0).cast("bigint").alias("then")))
    rankings = F.array(F.struct(F.lit("rated").alias("ranking"), rated_rank.alias("order")), F.struct(F.lit("popular").alias("ranking"), popular_rank.alias("order")))
    shown = [F.col(c) for c in (KEY, "title", "vote_average", "vote_count", "popularity")]
    candidates = films.withColumn("_r", F.explode(F.filter(rankings, lambda r: r["order"].isNotNull())))
    listed = _by_filter_choice(candidates, *shown, F.col("_r.ranking").alias("ranking"), F.col("_r.order").alias("_order"), with_off=False)
    best = Window.partitionBy(*FILTER_CHOICE, "ranking").orderBy("_order", KEY)
    winners = listed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).drop("rank")
    # A film can win under several genres or countries; with these filters off it takes one place.
    ranked = _with_filters_off(winners).withColumn("rank", F.dense_rank().over(best)).filter(F.col("rank") <= k)
    once = ranked.dropDuplicates([*FILTER_CHOICE, "ranking", "rank"])
    return once.select(*FILTER_CHOICE, "ranking", "rank", KEY, "title", "vote_average", "vote_count", "popularity")


def frequent_collaborators(films: DataFrame, min_films: int = 2) -> DataFrame:
    """Pairs of people credited together on at least `min_films` films, with those films' measures.

    Someone with several roles counts once per film. People with fewer films than that are left out
    before pairs are built, which removes most pairs.
    """
    empty = F.array().cast("array<string>")
    people = F.array_distinct(F.concat(*[F.coalesce(conformed_tokens(c), empty) for c in ("actors", "directors", "writers")]))
    credits = films.select(KEY, rated("vote_average").alias("_rating"), known_amount("revenue").alias("_revenue"), F.explode(people).alias("person"))
    active = credits.groupBy("person").agg(F.count(F.lit(1)).alias("_films")).filter(F.col("_films") >= min_films).select("person")
    casts = credits.join(active, "person", "left_semi").groupBy(KEY, "_rating", "_revenue").agg(F.array_sort(F.collect_list("person")).alias("people"))
    first = casts.select("_rating", "_revenue", "people", F.posexplode("people").alias("at", "person_a"))
    pairs = first.select("_rating", "_revenue", "person_a", F.explode(F.slice("people", F.col("at") + 2, F.size("people"))).alias("person_b"))
    return (
        pairs.groupBy("person_a", "person_b")
        .agg(F.count(F.lit(1)).alias("films"), exact_mean("_rating").alias("avg_rating"), F.sum("_revenue").cast("bigint").alias("total_revenue"))
        .filter(F.col("films") >= min_films)
    )
