"""Incremental and audit jobs over the landing tables of a data folder.

* `daily_incremental_load`: one Bronze and Silver run per arrival day, in
  order, each taking only that day's newly landed files;
* `daily_load_by_bucket`: the same loads into a film table in buckets, which
  merges read in place;
* `merge_upsert_latest`: a current-state film table where the latest
  delivery of each id wins; keyless rows go to a quarantine table;
* `landing_file_audit`, `late_file_report`: per-file checks of the landing area;
* `duplicate_film_groups`, `merge_duplicate_films`: films entered twice under different ids;
* `load_reconciliation`: what became of every delivered record;
* `sent_file_ingest`: Bronze from files kept byte by byte as they were sent.
"""

from __future__ import annotations

import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.layout import BRIDGES, KEY, RAW_COLUMNS, SILVER_COLUMNS, SOURCE_FILE
from reelhouse.operators import audit, groups
from reelhouse.operators.clean import filter_required
from reelhouse.operators.deliveries import latest_delivery
from reelhouse.plans import layers
from reelhouse.plans.catalogue import TYPED_RECORDS_SQL, film_set, tie_break_sql, typed_records, with_sets
from reelhouse.plans.pipeline import new_store
from reelhouse.session import scratch_root
from reelhouse.sources.buckets import BucketedTable
from reelhouse.sources.landing import eligible_files, load_landing, read_table
from reelhouse.sources.tables import Commit, MergeReport, TableStore


#: Landed files for each bucket of the film table, so that a bucket's size does not grow with the catalogue. Every
#: load adds a file to each bucket and every merge opens them all, so buckets hold as many keys as a task sorts with ease.
FILES_PER_BUCKET = 1000


def bucket_count(landing_files: DataFrame) -> int:
    """Buckets of a film table that is loaded from the landed files."""
    return max(8, landing_files.count() // FILES_PER_BUCKET)


def arrival_days(landing_files: DataFrame) -> list:
    """Distinct arrival dates of eligible files, in order (one entry per day: small)."""
    days = eligible_files(landing_files).select(F.to_date("arrived_at").alias("day")).distinct().orderBy("day")
    return [r.day for r in days.collect()]


def by_arrival_day(records: DataFrame, landing_files: DataFrame, path: str) -> DataFrame:
    """The records written once under `path`, partitioned by their file's `arrival_date`, so that a day is read alone."""
    files = eligible_files(landing_files).select(F.col("file_path").alias(SOURCE_FILE), F.to_date("arrived_at").alias("arrival_date"))
    dated = records.join(files, SOURCE_FILE).select(*records.columns, "arrival_date")
    # Each day's rows come together first, in as many tasks as they need, so a day gets few files.
    dated.hint("rebalance", "arrival_date").write.partitionBy("arrival_date").parquet(path)
    return records.sparkSession.read.schema(records.schema.add("arrival_date", "date")).parquet(path)


def run_daily_loads(store: TableStore, records: DataFrame, landing_files: DataFrame) -> list[tuple]:
    """For each arrival day in order: Bronze from that day's files, then a Silver run.

    The records are first written once, partitioned by their file's arrival
    date, under the warehouse's staging folder; each day's run then reads only
    its own partition (partition pruning) instead of scanning all records.
    Returns (day, rows_before, rows_inserted, rows_after) per run; each run
    records one Silver film table version. Re-running a finished day inserts
    only its null-id rows again.
    """
    by_day = by_arrival_day(records, landing_files, f"{store.root}/_staging/landing-by-day-{uuid.uuid4().hex[:10]}")
    days, reports = arrival_days(landing_files), []

    def stage(day, after: Commit | None) -> Commit:
        return layers.stage_bronze(store, by_day.filter(F.col("arrival_date") == F.lit(day)).drop("arrival_date"), after=after)

    def finish(before: Future | None, bronze: Commit, merge: Future) -> MergeReport:
        if before is not None:
            before.result()  # no day becomes visible after one that failed
        store.commit(bronze)
        return layers.finish_silver_load(store, merge.result()).report

    # Three days are at work at once: the records of the next are written while the films of one are merged and the
    # bridges of the one before are filled. Days are committed in order.
    with ThreadPoolExecutor(1) as ahead, ThreadPoolExecutor(1) as merging, ThreadPoolExecutor(1) as behind:
        films = finished = None
        bronze = ahead.submit(stage, days[0], None) if days else None
        for day, following in zip(days, [*days[1:], None]):
            landed = bronze.result()
            bronze = ahead.submit(stage, following, landed) if following else None
            merge = merging.submit(layers.begin_silver_load, store, store.read_staged(landed), films)
            earlier, finished = finished, behind.submit(finish, finished, landed, merge)
            reports.append((day, finished))
            films = merge.result().commit
            if earlier is not None:
                earlier.result()  # the next merge reads this day's films on top of committed ones
    reports = [(day, r.rows_before, r.rows_inserted, r.rows_after) for day, r in ((day, run.result()) for day, run in reports)]
    return reports


def daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final Silver after one Bronze and Silver run per arrival day."""
    store = new_store(spark, "daily")
    run_daily_loads(store, load_landing(spark, data_dir), read_table(spark, data_dir, "landing_files"))
    return store.read(layers.SILVER)


def daily_load_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final Silver after one merge per arrival day into a film table in buckets, which no merge moves."""
    root, landing_files = scratch_root(spark, "buckets"), read_table(spark, data_dir, "landing_files")
    films = BucketedTable(f"films_{uuid.uuid4().hex}", f"{root}/films", KEY, bucket_count(landing_files))
    records = typed_records(filter_required(load_landing(spark, data_dir), ("title",))).select(*SILVER_COLUMNS)
    by_day = by_arrival_day(records, landing_files, f"{root}/landing-by-day")
    for day in arrival_days(landing_files):
        films.merge_insert_only(by_day.filter(F.col("arrival_date") == F.lit(day)).drop("arrival_date"))
    return films.forget(spark)


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, inserted and after for each arrival-day run of the incremental load."""
    store = new_store(spark, "daily-report")
    runs = run_daily_loads(store, load_landing(spark, data_dir), read_table(spark, data_dir, "landing_files"))
    return spark.createDataFrame(runs, "arrival_date date, rows_before bigint, rows_inserted bigint, rows_after bigint")


def daily_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four list bridges after one Bronze and Silver run per arrival day, as (bridge, id, value)."""
    store = new_store(spark, "daily-bridges")
    run_daily_loads(store, load_landing(spark, data_dir), read_table(spark, data_dir, "landing_files"))
    parts = [store.read(layers.bridge_table(table)).select(F.lit(name).alias("bridge"), KEY, F.col(name).alias("value")) for _, name, table in BRIDGES]
    return reduce(DataFrame.unionByName, parts)


_SILVER_SELECT = ", ".join(SILVER_COLUMNS)
DAILY_LOAD_COUNTS_SQL = (
    f"WITH s AS (SELECT t.id, CAST(l.arrived_at AS DATE) AS day FROM ({TYPED_RECORDS_SQL}) t "
    "JOIN landing_files l ON l.file_path = t.src_file WHERE t.title IS NOT NULL), "
    "firstb AS (SELECT id, min(day) AS d FROM s WHERE id IS NOT NULL GROUP BY id), "
    "ins AS (SELECT s.day, count(*) AS n FROM s LEFT JOIN firstb ON firstb.id = s.id WHERE s.id IS NULL OR s.day = firstb.d GROUP BY s.day), "
    "days AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS day FROM landing_files WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.csv'), "
    "j AS (SELECT days.day, coalesce(ins.n, 0) AS n FROM days LEFT JOIN ins ON ins.day = days.day) "
    "SELECT day AS arrival_date, CAST(coalesce(sum(n) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_before, "
    "CAST(n AS BIGINT) AS rows_inserted, CAST(sum(n) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_after FROM j"
)
DAILY_LOADS_SQL = (
    f"WITH s AS (SELECT t.*, CAST(l.arrived_at AS DATE) AS day FROM ({TYPED_RECORDS_SQL}) t "
    "JOIN landing_files l ON l.file_path = t.src_file WHERE t.title IS NOT NULL), "
    "firstb AS (SELECT id, min(day) AS d FROM s WHERE id IS NOT NULL GROUP BY id) "
    f"SELECT {_SILVER_SELECT} FROM s JOIN firstb USING (id) WHERE s.day = firstb.d "
    f"UNION ALL SELECT {_SILVER_SELECT} FROM s WHERE id IS NULL"
)


def upsert_latest(store: TableStore, records: DataFrame, table: str = "silver.current_films", quarantine: str = "silver.rejected_films") -> None:
    """Upsert typed, titled records into a current-state table where the latest delivery wins.

    Rows without an id cannot be matched and go to the quarantine table; the
    rest are reduced to their latest delivery per id and upserted. Both tables
    commit together, so a failed run can be repeated.
    """
    keyed = records.filter(F.col(KEY).isNotNull()).select(*SILVER_COLUMNS, "arrived_at")
    rejected = records.filter(F.col(KEY).isNull()).drop("arrived_at")
    latest = latest_delivery(keyed, columns=list(SILVER_COLUMNS))
    staged = store.stage(rejected, quarantine, "append" if store.exists(quarantine) else "overwrite")
    store.commit(staged, store.stage_upsert(latest, table, [KEY]))


def merge_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state film table: one row per id from its latest delivery."""
    store = new_store(spark, "upsert")
    records = typed_records(filter_required(load_landing(spark, data_dir, with_arrival=True), ("title",)))
    upsert_latest(store, records)
    return store.read("silver.current_films")


LATEST_STATE_SQL = (
    f"SELECT {_SILVER_SELECT} FROM (SELECT t.*, row_number() OVER (PARTITION BY t.id ORDER BY l.arrived_at DESC, t.src_file DESC, "
    f"t.vote_count DESC NULLS LAST, t.popularity DESC NULLS LAST, {tie_break_sql('t', descending=True, columns=SILVER_COLUMNS)}) AS rn "
    f"FROM ({TYPED_RECORDS_SQL}) t JOIN landing_files l ON l.file_path = t.src_file "
    "WHERE t.title IS NOT NULL AND t.id IS NOT NULL) WHERE rn = 1"
)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file: eligibility and what its records hold."""
    return audit.landing_file_audit(read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "film_rows"))


LANDING_AUDIT_SQL = (
    "SELECT l.file_path, (l.file_path NOT LIKE '%/%' AND l.file_path LIKE '%.csv') AS eligible, "
    "CASE WHEN l.file_path NOT LIKE '%/%' AND l.file_path LIKE '%.csv' THEN 'ok' WHEN l.file_path LIKE '%/%' THEN 'subfolder' ELSE 'suffix' END AS reason, "
    "coalesce(s.records, 0) AS records, coalesce(s.null_ids, 0) AS null_ids, coalesce(s.untitled, 0) AS untitled, "
    "coalesce(s.distinct_ids, 0) AS distinct_ids, coalesce(s.records - s.distinct_rows, 0) AS exact_repeats, "
    "CASE WHEN l.exported_at IS NOT NULL THEN epoch_us(l.arrived_at) - epoch_us(l.exported_at) > 86400000000 END AS late "
    "FROM landing_files l LEFT JOIN (SELECT src_file, count(*) AS records, count(*) FILTER (WHERE id IS NULL) AS null_ids, "
    "count(*) FILTER (WHERE title IS NULL) AS untitled, count(DISTINCT id) AS distinct_ids, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM film_rows d WHERE d.src_file = r.src_file)) AS distinct_rows "
    "FROM film_rows r GROUP BY src_file) s ON s.src_file = l.file_path"
)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that arrived more than a day after export."""
    return audit.late_file_report(read_table(spark, data_dir, "landing_files"), read_table(spark, data_dir, "film_rows"))


LATE_FILES_SQL = (
    "SELECT l.file_path, l.exported_at, l.arrived_at, (epoch_us(l.arrived_at) - epoch_us(l.exported_at)) / 3600000000.0 AS delay_hours, "
    "coalesce(c.records, 0) AS records, (l.file_path NOT LIKE '%/%' AND l.file_path LIKE '%.csv') AS eligible "
    "FROM landing_files l LEFT JOIN (SELECT src_file, count(*) AS records FROM film_rows GROUP BY src_file) c ON c.src_file = l.file_path "
    "WHERE l.exported_at IS NOT NULL AND epoch_us(l.arrived_at) - epoch_us(l.exported_at) > 86400000000"
)


DUPLICATE_GROUP_COLUMNS = ("imdb_id", "title", "release_date")


def duplicate_film_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films linked by a shared external id or the same title and date, grouped by component."""
    return groups.duplicate_film_groups(film_set(spark, data_dir, DUPLICATE_GROUP_COLUMNS))


_GROUPS_OF_F = (
    "SELECT id, group_id, group_size FROM (SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM ("
    "SELECT id, min(label) AS group_id FROM (WITH RECURSIVE edges AS ("
    "SELECT id, 'i|' || imdb_id AS k FROM f WHERE imdb_id IS NOT NULL UNION ALL "
    "SELECT id, 't|' || CAST(release_date AS VARCHAR) || '|' || lower(trim(title, ' ')) FROM f "
    "WHERE release_date IS NOT NULL AND trim(title, ' ') <> ''), "
    "cc(id, label) AS (SELECT id, id FROM edges UNION SELECT e1.id, cc.label FROM cc JOIN edges e2 ON e2.id = cc.id JOIN edges e1 ON e1.k = e2.k) "
    "SELECT * FROM cc) GROUP BY id)) WHERE group_size >= 2"
)
DUPLICATE_GROUPS_SQL = with_sets(_GROUPS_OF_F, DUPLICATE_GROUP_COLUMNS)


def merge_duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film set with films entered under several ids merged into one record each.

    The table `silver.merged_ids` leads from every film id to its merged one.
    """
    store = new_store(spark, "merged-films")
    store.save(film_set(spark, data_dir), "silver.film_set")
    films = store.read("silver.film_set").drop(SOURCE_FILE)
    found = groups.duplicate_film_groups(films)
    store.commit(*store.stage_all([(groups.merged_ids(films, found), "silver.merged_ids"), (groups.merge_duplicates(films, found), "silver.merged_films")]))
    return store.read("silver.merged_films")


def _first_known_sql(c: str) -> str:
    known = f"arg_min(f.{c}, f.id) FILTER (WHERE f.{c} IS NOT NULL)"
    return f"coalesce(arg_min(f.{c}, f.id) FILTER (WHERE f.{c} <> 0), {known}) AS {c}" if c in groups.ZERO_IS_UNKNOWN else f"{known} AS {c}"


MERGED_FILMS_SQL = with_sets(
    "SELECT coalesce(g.group_id, f.id) AS id, " + ", ".join(_first_known_sql(c) for c in RAW_COLUMNS if c != KEY)
    + f", count(*) AS members FROM f LEFT JOIN ({_GROUPS_OF_F}) g ON g.id = f.id GROUP BY 1"
)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered record after the daily loads and the publication of Gold, per file."""
    store = new_store(spark, "reconciliation")
    manifest = read_table(spark, data_dir, "landing_files")
    run_daily_loads(store, load_landing(spark, data_dir), manifest)
    layers.gold_publish(store)
    found = audit.load_reconciliation(manifest, read_table(spark, data_dir, "film_rows"), store.read(layers.SILVER), store.read(layers.GOLD))
    store.save(found, "reports.load_reconciliation")
    store.save(audit.unbalanced_files(store.read("reports.load_reconciliation")), "reports.unbalanced_files")
    return store.read("reports.load_reconciliation")


RECONCILIATION_SQL = (
    "WITH r AS (SELECT src_file, count(*) AS n, count(*) FILTER (WHERE title IS NULL) AS untitled FROM film_rows GROUP BY 1), "
    f"s AS (SELECT src_file, count(*) AS n FROM ({DAILY_LOADS_SQL}) GROUP BY 1), "
    "p AS (SELECT file_path, file_path NOT LIKE '%/%' AND file_path LIKE '%.csv' AS taken FROM landing_files "
    "UNION SELECT src_file, false FROM film_rows WHERE src_file NOT IN (SELECT file_path FROM landing_files)) "
    "SELECT file_path, coalesce(r.n, 0) AS records, CASE WHEN taken THEN 0 ELSE coalesce(r.n, 0) END AS ignored, "
    "CASE WHEN taken THEN coalesce(untitled, 0) ELSE 0 END AS untitled, coalesce(s.n, 0) AS inserted, "
    "CASE WHEN taken THEN coalesce(r.n, 0) - coalesce(untitled, 0) - coalesce(s.n, 0) ELSE 0 END AS already_known, coalesce(s.n, 0) AS in_gold "
    "FROM p LEFT JOIN r ON r.src_file = file_path LEFT JOIN s ON s.src_file = file_path"
)


def sent_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the files of `raw_files`, whatever their encoding, line ends and names."""
    store = new_store(spark, "sent-files")
    layers.ingest_sent_files(store, read_table(spark, data_dir, "raw_files"))
    return store.read(layers.BRONZE)
