"""The three layer jobs: Bronze (raw), Silver (typed, merged, bridged) and Gold (published).

* `bronze_load` stores landing records untouched, all text, as a new version.
* `silver_load` filters untitled rows, types and prunes the film table, merges
  it insert-only on `id`, and overwrites the four list bridges. All five
  writes are staged first and committed in one log append, so a run that
  fails anywhere leaves every Silver table as it was.
* `gold_publish` copies Silver to Gold laid out by release date, so date
  filters skip files; `gold_append` adds newly merged rows without a rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.layout import (
    BRIDGES,
    GOLD_CLUSTER_COLUMNS,
    KEY,
    LIST_SEPARATOR,
    RAW_COLUMNS,
    REQUIRED,
    SILVER_DROPPED,
    SOURCE_FILE,
    SPREAD_COLUMNS,
    TYPED_COLUMNS,
)
from reelhouse.operators.clean import cast_columns, ensure_key, filter_required, prune_columns
from reelhouse.operators.deliveries import one_per_key
from reelhouse.operators.layout import cluster_by_range
from reelhouse.operators.multivalue import explode_multivalue
from reelhouse.sources.csv_landing import csv_folder_ingest
from reelhouse.sources.sent_files import REJECTED_FIELDS, sent_records
from reelhouse.sources.tables import Commit, MergeReport, TableStore, files_for

BRONZE = "bronze.films"
SILVER = "silver.films"
GOLD = "gold.films"
#: Titled rows without an id that a deduplicating Silver run set aside.
REJECTED = "silver.rejected_films"
#: Records whose field count differs from their file's header.
REJECTED_RECORDS = "bronze.rejected_records"


def bridge_table(table: str) -> str:
    """Silver table name of a list bridge."""
    return f"silver.{table}"


@dataclass
class SilverRun:
    """Outcome of one Silver run: merge counts and the committed versions."""

    report: MergeReport
    commits: list[Commit]


def ingest_landing_folder(store: TableStore, folder: str, table: str = BRONZE) -> Commit:
    """Overwrite Bronze with every direct `.csv` file of a landing folder, aligned by header names."""
    records = csv_folder_ingest(store.spark, folder, RAW_COLUMNS, ".csv", SOURCE_FILE)
    return bronze_load(store, records, table)


def stage_bronze(store: TableStore, records: DataFrame, table: str = BRONZE, after: Commit | None = None) -> Commit:
    """Write the landing records as they are, as the Bronze version that comes next (or follows `after`) when it is committed."""
    return store.stage(records, table, "overwrite", "overwrite", after=after)


def bronze_load(store: TableStore, records: DataFrame, table: str = BRONZE) -> Commit:
    """Overwrite Bronze with the landing records as they are; returns the version (rows written)."""
    return store.commit(stage_bronze(store, records, table))[0]


def ingest_sent_files(store: TableStore, files: DataFrame) -> tuple[int, int]:
    """Overwrite Bronze with the records of files kept as bytes (file_name, charset, content).

    Records with a wrong field count go whole to a quarantine table, committed together with Bronze.
    Returns the number of records written and quarantined.
    """
    records = sent_records(files).persist()
    try:
        good = records.filter(F.col(REJECTED_FIELDS).isNull()).drop(REJECTED_FIELDS)
        bad = records.filter(F.col(REJECTED_FIELDS).isNotNull()).select(SOURCE_FILE, REJECTED_FIELDS)
        written, rejected = store.commit(*store.stage_all([(good, BRONZE), (bad, REJECTED_RECORDS)]))
    finally:
        records.unpersist()
    return written.rows_written, rejected.rows_written


def reload_file(store: TableStore, records: DataFrame, file: str) -> list[Commit]:
    """Replace all rows that came from one landing file by the `records` of its corrected delivery.

    Rows are replaced by file, not by id, in Bronze, the film table and the bridges, in one commit;
    a failed reload changes nothing and a repeated one has no effect. The bridges do not name
    their file, so they are split anew from Bronze, which must hold every file that Silver holds.
    """
    bronze, films = store.read(BRONZE), store.read(SILVER)
    if not films.select(SOURCE_FILE).distinct().join(bronze.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti").filter(F.col(SOURCE_FILE) != file).isEmpty():
        raise ValueError("Bronze lacks files that Silver was loaded from")

    def replaced(rows: DataFrame, new: DataFrame) -> DataFrame:
        return rows.filter(~F.col(SOURCE_FILE).eqNullSafe(F.lit(file))).unionByName(new)

    corrected = replaced(bronze, records)
    writes = [(corrected, BRONZE), (replaced(films, silver_films(records)), SILVER)]
    writes += [(frame, bridge_table(table)) for table, frame in silver_bridges(corrected).items()]
    return store.commit(*store.stage_all([(*w, "overwrite", "reload") for w in writes]))


def silver_films(bronze: DataFrame) -> DataFrame:
    """Bronze rows to Silver film rows: titled, typed, pruned, keyed."""
    typed = cast_columns(filter_required(bronze, REQUIRED), TYPED_COLUMNS, on_error="null")
    return ensure_key(prune_columns(typed, SILVER_DROPPED), KEY)


def keyed_records(bronze: DataFrame) -> DataFrame:
    """The raw Bronze rows with the key that the film table gives them."""
    return bronze if KEY in bronze.columns else ensure_key(cast_columns(bronze, {"release_date": "date"}), KEY)


def silver_bridges(bronze: DataFrame, known: DataFrame | None = None) -> dict[str, DataFrame]:
    """The raw list bridges of Bronze, untitled rows included, keyed like the film table.

    Records whose id is among the `known` ids are left out; a null id is never known.
    """
    keyed = keyed_records(bronze)
    if known is not None:
        keyed = keyed.join(known, KEY, "left_anti")
    return {
        table: explode_multivalue(keyed, KEY, column, name, LIST_SEPARATOR)
        for column, name, table in BRIDGES
        if column in keyed.columns
    }


def _bridge_writes(store: TableStore, bronze: DataFrame, known: DataFrame | None) -> list[tuple]:
    """The writes that let the bridges grow by a run's records; without a film table they start anew."""
    modes = {table: "append" if known is not None and store.exists(bridge_table(table)) else "overwrite" for _, _, table in BRIDGES}
    return [(frame, bridge_table(table), modes[table], modes[table]) for table, frame in silver_bridges(bronze, known).items()]


@dataclass
class FilmMerge:
    """The film table's part of a Silver run, written but not committed; `finish_silver_load` does the rest."""

    commit: Commit
    bronze: DataFrame
    known: DataFrame | None


def begin_silver_load(store: TableStore, bronze: DataFrame, after: Commit | None = None) -> FilmMerge:
    """Merge a run's films on top of `after`, the film table's version of the run before, committed or not.

    The next run can begin as soon as this returns, while the bridges of this one are still written.
    """
    films = silver_films(bronze)
    if after is None and store.exists(SILVER):
        after = store.current(SILVER)
    if after is None:
        return FilmMerge(store.stage(films, SILVER, "overwrite", "create"), bronze, None)
    known = store.known_keys(keyed_records(bronze), SILVER, [KEY], after).persist()
    try:
        new = store.unseen(films, SILVER, [KEY], known, after)
        return FilmMerge(store.stage(new, SILVER, "append", "merge", after=after, fold=True), bronze, known)
    except BaseException:
        known.unpersist()
        raise


def finish_silver_load(store: TableStore, merge: FilmMerge) -> SilverRun:
    """Write the bridges of a run that has begun, and commit them together with its films."""
    try:
        staged = [merge.commit, *store.stage_all(_bridge_writes(store, merge.bronze, merge.known))]
    finally:
        if merge.known is not None:
            merge.known.unpersist()
    store.commit(*staged)
    films = merge.commit
    return SilverRun(MergeReport(films.row_count - films.rows_written, films.rows_written, films.row_count), staged)


def silver_load(store: TableStore, bronze: DataFrame | None = None, deduplicate: bool = False) -> SilverRun:
    """One Silver run from Bronze (default: Bronze's current version).

    Creates the film table when absent, otherwise merges insert-only on `id`.
    The bridges grow with it: a record's list entries are added when the film
    table did not hold its id before the run. Errors are raised; nothing is committed unless
    every write succeeded. By default every titled row is merged as it comes,
    so an id repeated within one run is inserted repeatedly and null ids on
    every run; `deduplicate=True` keeps one row per id of the run (chosen
    deterministically) and puts rows without an id into a quarantine table, so
    that ids stay unique across runs.
    """
    if bronze is None:
        bronze = store.read(BRONZE)
    films = silver_films(bronze)
    writes = []
    if deduplicate:
        mode = "append" if store.exists(REJECTED) else "overwrite"
        writes.append((films.filter(F.col(KEY).isNull()), REJECTED, mode, mode))
        films = one_per_key(films.filter(F.col(KEY).isNotNull()), KEY)
    before = store.current(SILVER).row_count if store.exists(SILVER) else None
    # The film table is searched once for the ids of the run; the merge and the bridges share what is found.
    known = None if before is None else store.known_keys(keyed_records(bronze), SILVER, [KEY]).persist()
    try:
        writes += _bridge_writes(store, bronze, known)
        merge = (films, SILVER, "overwrite", "create") if known is None else (store.unseen(films, SILVER, [KEY], known), SILVER, "append", "merge")
        staged = store.stage_all([merge, *writes])
    finally:
        if known is not None:
            known.unpersist()
    store.commit(*staged)
    return SilverRun(MergeReport(before or 0, staged[0].rows_written, staged[0].row_count), staged)


def gold_publish(store: TableStore, rows_per_file: int = 1_000_000) -> Commit:
    """Overwrite Gold with Silver's rows, range-clustered by release date.

    The file count comes from Silver's recorded row count, so no extra pass
    over the data is needed to size the layout.
    """
    silver = store.current(SILVER)
    rows = store.read(SILVER)
    n = files_for(silver.row_count, rows_per_file)
    return store.save(cluster_by_range(rows, GOLD_CLUSTER_COLUMNS, n, SPREAD_COLUMNS), GOLD, "overwrite", "publish", rows_per_file)


def gold_append(store: TableStore, new_rows: DataFrame, rows: int, rows_per_file: int = 1_000_000) -> Commit:
    """Append newly merged Silver rows to Gold, the new files clustered by release date."""
    n = files_for(rows, rows_per_file)
    return store.save(cluster_by_range(new_rows, GOLD_CLUSTER_COLUMNS, n, SPREAD_COLUMNS), GOLD, "append", "append", rows_per_file)
