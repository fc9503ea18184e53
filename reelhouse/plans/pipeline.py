"""End-to-end layer jobs over the landing tables of a data folder.

Each job takes `(spark, data_dir)`, runs the layer jobs it needs into a fresh
warehouse folder under the session's shared folder (`spark.checkpoint.dir`),
and returns the table it produced, read back from storage. The landing
records (`film_rows` restricted to eligible files) play the role of Bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.layout import BRIDGES, SILVER_COLUMNS, SPREAD_COLUMNS, TYPED_COLUMNS, VALIDATION_ORDER
from reelhouse.operators.clean import (
    cast_columns,
    filter_required,
    find_suspect_rows,
    prune_columns,
    split_quarantine,
)
from reelhouse.operators.layout import cluster_by_range, files_to_read, zorder
from reelhouse.operators.multivalue import explode_multivalue
from reelhouse.plans import layers
from reelhouse.plans.catalogue import LANDING_RECORDS_SQL, TYPED_RECORDS_SQL, sql_parse
from reelhouse.session import scratch_root
from reelhouse.sources.landing import load_landing
from reelhouse.sources.tables import TableExists, TableStore, files_for


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A warehouse in a new folder under the session's shared folder."""
    return TableStore.create(spark, scratch_root(spark, label))


def run_to_silver(spark: SparkSession, data_dir: str, label: str = "silver") -> TableStore:
    """Bronze from the landing records, then one Silver run onto an empty Silver."""
    store = new_store(spark, label)
    layers.bronze_load(store, load_landing(spark, data_dir))
    layers.silver_load(store)
    return store


def run_to_gold(spark: SparkSession, data_dir: str, label: str = "gold", rows_per_file: int = 1_000_000) -> TableStore:
    store = run_to_silver(spark, data_dir, label)
    layers.gold_publish(store, rows_per_file)
    return store


_SILVER_SELECT = ", ".join(SILVER_COLUMNS)
SILVER_ROWS_SQL = f"SELECT {_SILVER_SELECT} FROM ({TYPED_RECORDS_SQL}) WHERE title IS NOT NULL"


# -- record-level transforms ------------------------------------------------
def filter_required_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records that have a title; blank titles stay."""
    return filter_required(load_landing(spark, data_dir), ("title",))


TITLED_RECORDS_SQL = f"SELECT * FROM ({LANDING_RECORDS_SQL}) WHERE title IS NOT NULL"


def cast_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records with the eight typed columns parsed; junk becomes null."""
    return cast_columns(load_landing(spark, data_dir))


def prune_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records without the ten Silver-dropped columns (an unknown name is ignored)."""
    drop = list(layers.SILVER_DROPPED) + ["no_such_column"]
    return prune_columns(load_landing(spark, data_dir), drop)


PRUNED_RECORDS_SQL = f"SELECT {_SILVER_SELECT} FROM ({LANDING_RECORDS_SQL})"


def find_suspect_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose rating text holds a double quote (a shifted field), or whose id is 100 or 1000100."""
    return find_suspect_rows(load_landing(spark, data_dir), "vote_average", '%"%', ["100", "1000100"])


SUSPECT_ROWS_SQL = f"SELECT * FROM ({LANDING_RECORDS_SQL}) WHERE vote_average LIKE '%\"%' OR id IN ('100', '1000100')"


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic list splitter shown on keywords: one (id, keyword) row per raw token."""
    return explode_multivalue(load_landing(spark, data_dir), "id", "keywords", "keyword")


def _bridge_sql(column: str, name: str) -> str:
    return f"SELECT id, trim(tok, ' ') AS {name} FROM (SELECT id, unnest(string_split({column}, ',')) AS tok FROM ({LANDING_RECORDS_SQL}))"


KEYWORD_TOKENS_SQL = _bridge_sql("keywords", "keyword")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into loadable rows and a quarantine; returns the quarantine table.

    Rows without a title, or with a typed field whose non-blank text does not
    parse, go to quarantine with the first failing column as `reason`; the
    good rows are typed and stored as their own table.
    """
    store = new_store(spark, "quarantine")
    good, bad = split_quarantine(load_landing(spark, data_dir))
    good_commit = store.stage(cast_columns(good), "silver.loadable", "overwrite")
    bad_commit = store.stage(bad, "silver.quarantine", "overwrite")
    store.commit(good_commit, bad_commit)
    return store.read("silver.quarantine")


def _quarantine_reason_sql() -> str:
    whens = ["WHEN title IS NULL THEN 'title'"]
    for c in VALIDATION_ORDER:
        whens.append(f"WHEN trim({c}, ' ') <> '' AND ({sql_parse(c, TYPED_COLUMNS[c])}) IS NULL THEN '{c}'")
    return "CASE " + " ".join(whens) + " END"


QUARANTINE_SQL = (
    f"SELECT * FROM (SELECT *, {_quarantine_reason_sql()} AS reason FROM ({LANDING_RECORDS_SQL})) WHERE reason IS NOT NULL"
)


# -- layer jobs -----------------------------------------------------------
def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver film table after one run onto an empty Silver."""
    return run_to_silver(spark, data_dir).read(layers.SILVER)


def _bridge_job(column: str, name: str, table: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        store = new_store(spark, f"bridge-{table}")
        bridge = explode_multivalue(load_landing(spark, data_dir), "id", column, name)
        store.save(bridge, layers.bridge_table(table), "overwrite")
        return store.read(layers.bridge_table(table))

    job.__name__ = f"bridge_{table}"
    job.__doc__ = f"Overwrite the Silver `{table}` bridge: one (id, {name}) row per raw token of `{column}`."
    return job


_BRIDGE_JOBS = {table: _bridge_job(column, name, table) for column, name, table in BRIDGES}
bridge_genre = _BRIDGE_JOBS["genre"]
bridge_company = _BRIDGE_JOBS["production_company"]
bridge_country = _BRIDGE_JOBS["production_country"]
bridge_language = _BRIDGE_JOBS["spoken_language"]

GENRE_BRIDGE_SQL = _bridge_sql("genres", "genre")
COMPANY_BRIDGE_SQL = _bridge_sql("production_companies", "production_company")
COUNTRY_BRIDGE_SQL = _bridge_sql("production_countries", "production_country")
LANGUAGE_BRIDGE_SQL = _bridge_sql("spoken_languages", "spoken_language")


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold table after publishing Silver, read back."""
    return run_to_gold(spark, data_dir).read(layers.GOLD)


def rated_gold_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold films that have a rating (vote_average neither null nor 0)."""
    gold = run_to_gold(spark, data_dir).read(layers.GOLD)
    return gold.filter(F.col("vote_average") != 0)


RATED_GOLD_SQL = f"SELECT * FROM ({SILVER_ROWS_SQL}) WHERE vote_average <> 0"


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every layer table after Bronze, Silver and Gold runs onto empty tables."""
    store = run_to_gold(spark, data_dir, "row-counts")
    tables = [("bronze", layers.BRONZE), ("silver", layers.SILVER), ("gold", layers.GOLD)]
    tables += [(table, layers.bridge_table(table)) for _, _, table in BRIDGES]
    counts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LAYER_ROW_COUNTS_SQL = (
    f"SELECT 'bronze' AS table_name, COUNT(*) AS row_count FROM ({LANDING_RECORDS_SQL}) "
    f"UNION ALL SELECT 'silver', COUNT(*) FROM ({SILVER_ROWS_SQL}) "
    f"UNION ALL SELECT 'gold', COUNT(*) FROM ({SILVER_ROWS_SQL}) "
    f"UNION ALL SELECT 'genre', COUNT(*) FROM ({GENRE_BRIDGE_SQL}) "
    f"UNION ALL SELECT 'production_company', COUNT(*) FROM ({COMPANY_BRIDGE_SQL}) "
    f"UNION ALL SELECT 'production_country', COUNT(*) FROM ({COUNTRY_BRIDGE_SQL}) "
    f"UNION ALL SELECT 'spoken_language', COUNT(*) FROM ({LANGUAGE_BRIDGE_SQL})"
)


def table_save_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save Silver's rows to a table twice in overwrite mode and read it back (no doubling)."""
    store = run_to_silver(spark, data_dir, "roundtrip")
    rows = store.read(layers.SILVER)
    store.save(rows, "reports.films_copy", "overwrite")
    store.save(rows, "reports.films_copy", "overwrite")
    return store.read("reports.films_copy")


def table_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each save mode does to a table that exists and to one that does not: outcome and rows afterwards."""
    store = run_to_gold(spark, data_dir, "save-modes")
    films, rated = store.read(layers.SILVER), store.read(layers.GOLD).filter(F.col("vote_average") != 0)
    saves = [(films, "reports.a", "error"), (rated, "reports.a", "error"), (rated, "reports.a", "ignore"),
             (rated, "reports.a", "append"), (rated, "reports.a", "overwrite"), (films, "reports.b", "ignore")]
    steps = []
    for step, (rows, table, mode) in enumerate(saves, 1):
        before = store.current(table).version if store.exists(table) else None
        try:
            outcome = "skipped" if store.save(rows, table, mode).version == before else "written"
        except TableExists:
            outcome = "refused"
        steps.append((step, mode, outcome, store.current(table).row_count))
    return spark.createDataFrame(steps, "step int, mode string, outcome string, row_count bigint")


SAVE_MODES_SQL = (
    f"WITH s AS (SELECT count(*) AS n FROM ({SILVER_ROWS_SQL})), r AS (SELECT count(*) AS n FROM ({RATED_GOLD_SQL})) "
    "SELECT step, mode, outcome, s.n * films + r.n * rated AS row_count FROM s, r, (VALUES (1, 'error', 'written', 1, 0), "
    "(2, 'error', 'refused', 1, 0), (3, 'ignore', 'skipped', 1, 0), (4, 'append', 'written', 1, 1), (5, 'overwrite', 'written', 0, 1), "
    "(6, 'ignore', 'written', 1, 0)) t(step, mode, outcome, films, rated)"
)


def compact_table(spark: SparkSession, data_dir: str, rows_per_file: int = 100_000, small_files: int = 64) -> DataFrame:
    """Compact a Gold table of `small_files` times too many files, as a new version.

    The files stay clustered by release date, so date filters still skip them.
    """
    store = run_to_silver(spark, data_dir, "compact")
    rows = store.current(layers.SILVER).row_count
    files = files_for(rows, rows_per_file)
    layers.gold_publish(store, rows_per_file=files_for(rows, files * small_files))
    store.rewrite(layers.GOLD, lambda df: cluster_by_range(df, layers.GOLD_CLUSTER_COLUMNS, files, SPREAD_COLUMNS), "compact", rows_per_file)
    return store.read(layers.GOLD)


def cluster_table(spark: SparkSession, data_dir: str, columns=("release_date",), rows_per_file: int = 1_000_000, min_files: int = 16) -> DataFrame:
    """Rewrite Gold range-clustered by release date as a new version, in at least `min_files` files."""
    store = run_to_gold(spark, data_dir, "cluster")
    rows = store.current(layers.GOLD).row_count
    store.rewrite(layers.GOLD, lambda df: cluster_by_range(df, list(columns), max(min_files, files_for(rows, rows_per_file)), SPREAD_COLUMNS), "cluster")
    return store.read(layers.GOLD)


def zorder_multi_column(spark: SparkSession, data_dir: str, columns=("release_date", "popularity"), rows_per_file: int = 1_000_000, min_files: int = 16) -> DataFrame:
    """Rewrite Gold in Z-order over release date and popularity, as a new version of at least `min_files` files."""
    store = run_to_gold(spark, data_dir, "zorder")
    num_files = max(min_files, files_for(store.current(layers.GOLD).row_count, rows_per_file))
    store.rewrite(layers.GOLD, lambda df: zorder(df, list(columns), num_files, spread=SPREAD_COLUMNS), "zorder")
    return store.read(layers.GOLD)


def bridge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Silver bridge: its rows, and those whose id has no titled film in the Silver film table.

    Bridges are split from every Bronze record, untitled ones and null ids
    included, while the film table keeps titled records only; this report
    measures the gap that the star schema's conformed bridges close.
    """
    store = run_to_silver(spark, data_dir, "bridge-orphans")
    films = store.read(layers.SILVER).select("id").filter(F.col("id").isNotNull()).dropDuplicates()
    parts = []
    for _, name, table in BRIDGES:
        bridge = store.read(layers.bridge_table(table)).select("id")
        orphan = bridge.join(films.withColumn("_film", F.lit(True)), "id", "left").select(F.col("_film").isNull().alias("_orphan"))
        parts.append(
            orphan.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_orphan"), 1)).alias("orphan_rows")).select(
                F.lit(table).alias("bridge"), "rows", "orphan_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BRIDGE_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS bridge, count(*) AS rows, count(*) FILTER (WHERE b.id IS NULL OR b.id NOT IN "
    f"(SELECT id FROM ({SILVER_ROWS_SQL}) WHERE id IS NOT NULL)) AS orphan_rows FROM ({_bridge_sql(column, name)}) b"
    for column, name, table in BRIDGES
)


def gold_date_skipping(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000, min_files: int = 16, year: int = 2020) -> DataFrame:
    """How many Gold files a one-year release_date filter must read, by layout.

    The same Silver rows are written twice, as at least `min_files` files: in landing
    order (rows spread round-robin, as appends leave them) and range-clustered
    by release_date as Gold is published. For each layout the job counts the
    files whose release_date range meets the year, i.e. the files Parquet
    statistics cannot skip.
    """
    import datetime

    store = run_to_silver(spark, data_dir, "date-skipping")
    rows = store.read(layers.SILVER)
    num_files = max(min_files, files_for(store.current(layers.SILVER).row_count, rows_per_file))
    store.save(rows.repartition(num_files), "gold.landing_order")
    store.save(cluster_by_range(rows, ["release_date"], num_files, SPREAD_COLUMNS), "gold.clustered")
    lo, hi = datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    parts = [
        files_to_read(store.read(table), "release_date", lo, hi).select(F.lit(layout).alias("layout"), "files", "files_read")
        for layout, table in (("landing_order", "gold.landing_order"), ("clustered_by_release_date", "gold.clustered"))
    ]
    return parts[0].unionByName(parts[1])
