"""Versioned Parquet tables: overwrite, append, insert-only merge, history, snapshot reads, restore.

Plain Parquet has no table versions, so a warehouse folder keeps them by a
load-id convention:

* every write goes to a new folder `<root>/<layer>/<table>/data/load-<version>-<id>`;
  nothing is ever rewritten in place, so no job overwrites its own input;
* a version is the list of load folders that make it up: an overwrite starts a
  new list, an append or merge adds one folder to the previous version's list,
  a restore points at an old version (no data is copied). The log records only
  the folders each version adds, so it grows with the number of versions, not
  with its square;
* the warehouse's commit log `<root>/_log` holds one row per committed
  version. Data written by a job that fails before its log row is written is
  never read. Several tables can commit in one log append, so a multi-table
  run becomes visible all at once or not at all.

Readers take the log rows of a table (small metadata, one row per version)
and read the listed folders with the recorded schema. The convention assumes a
single writer per warehouse and detects no write conflicts.
"""

from __future__ import annotations

import datetime
import json
import math
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LOG_SCHEMA = (
    "table string, version int, base_version int, operation string, rows_written bigint, "
    "row_count bigint, loads array<string>, schema_json string, loaded_at timestamp, txn string, restored_from int"
)


#: Loads of about the same size that are folded into one.
FOLDED_LOADS = 16


@dataclass
class Commit:
    """One table version, staged (data written) or committed (in the log)."""

    table: str
    version: int
    base_version: int
    operation: str
    rows_written: int
    row_count: int
    added: list[str] = field(default_factory=list)
    schema_json: str = ""
    txn: str | None = None
    restored_from: int | None = None

    def as_row(self, loaded_at: datetime.datetime) -> tuple:
        return (
            self.table,
            self.version,
            self.base_version,
            self.operation,
            self.rows_written,
            self.row_count,
            self.added,
            self.schema_json,
            loaded_at,
            self.txn,
            self.restored_from,
        )


@dataclass
class MergeReport:
    """Row counts around an insert-only merge."""

    rows_before: int
    rows_inserted: int
    rows_after: int


class TableNotFound(LookupError):
    """The table has no committed version."""


class TableExists(ValueError):
    """The table has a version already."""


class VersionNotFound(LookupError):
    """The table has no such version."""


class TableStore:
    """A warehouse folder of versioned Parquet tables named `layer.table`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[Commit] | None = None
        self._txns: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "TableStore":
        """Start a new, empty warehouse at `root` (fails if one exists there)."""
        store = cls(spark, root)
        spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(store.log_path)
        store._known = []
        return store

    # -- metadata -----------------------------------------------------------
    def location(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def refresh(self) -> None:
        """Forget the cached commit log (needed only if another process wrote to the warehouse)."""
        self._known = None

    def _all_entries(self) -> list[Commit]:
        # The log is small (one row per version) and this object is its only
        # writer, so it is read once and then kept up to date by `commit`.
        if self._known is None:
            log = self._log()
            rows = [] if log is None else log.collect()
            self._known = [
                Commit(
                    r.table, r.version, r.base_version, r.operation, r.rows_written, r.row_count,
                    list(r.loads), r.schema_json, r.txn, r.restored_from,
                )
                for r in rows
            ]
            self._txns = {c.txn for c in self._known if c.txn is not None}
        return self._known

    def _entries(self, table: str) -> list[Commit]:
        return sorted((c for c in self._all_entries() if c.table == table), key=lambda c: c.version)

    def committed(self, txn: str) -> bool:
        """True when a commit tagged with `txn` (for example a stream's batch id) is in the log."""
        self._all_entries()
        return txn in self._txns

    def exists(self, table: str) -> bool:
        """True when the table has at least one committed version."""
        return bool(self._entries(table))

    def current(self, table: str) -> Commit:
        entries = self._entries(table)
        if not entries:
            raise TableNotFound(table)
        return entries[-1]

    def history(self, table: str) -> DataFrame:
        """One row per committed version: version, operation, rows_written, row_count, base_version, loaded_at."""
        log = self._log()
        if log is None:
            raise TableNotFound(table)
        return (
            log.filter(F.col("table") == table)
            .select("version", "operation", "rows_written", "row_count", "base_version", "loaded_at")
            .orderBy("version")
        )

    # -- reads --------------------------------------------------------------
    def read_staged(self, commit: Commit) -> DataFrame:
        """Rows of a staged (or committed) version, for jobs that build on their own uncommitted writes."""
        return self._read_commit(commit)

    def read_staged_load(self, commit: Commit) -> DataFrame:
        """Rows that a staged (or committed) write itself brought, without older rows."""
        return self.spark.read.schema(StructType.fromJson(json.loads(commit.schema_json))).parquet(commit.added[-1])

    def load_folders(self, commit: Commit) -> list[str]:
        """All load folders of a version: its own, then back along appends and restores."""
        by_version = {c.version: c for c in self._entries(commit.table)}
        by_version[commit.version] = commit
        folders: list[str] = []
        c = commit
        while True:
            if c.restored_from is not None:
                c = by_version[c.restored_from]
                continue
            folders = c.added + folders
            if c.base_version == c.version:
                return folders
            c = by_version[c.version - 1]

    def _read_commit(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(json.loads(commit.schema_json))
        return self.spark.read.schema(schema).parquet(*self.load_folders(commit))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The table's rows at `version` (default: the latest committed version)."""
        entries = self._entries(table)
        if not entries:
            raise TableNotFound(table)
        if version is None:
            return self._read_commit(entries[-1])
        for e in entries:
            if e.version == version:
                return self._read_commit(e)
        raise VersionNotFound(f"{table} has no version {version}")

    def read_added(self, table: str, version: int) -> DataFrame:
        """Rows that an append or merge `version` added (its own load only), without older rows."""
        entries = self._entries(table)
        e = next((x for x in entries if x.version == version), None)
        if e is None:
            raise VersionNotFound(f"{table} has no version {version}")
        return self.read_staged_load(e)

    def diff(self, table: str, from_version: int, to_version: int) -> DataFrame:
        """Rows added and removed between two versions, as multisets, with a `change` column.

        `exceptAll` keeps repeats: a row held twice before and once after
        is reported removed once. Columns are matched by name; one that a
        version lacks counts as null there.
        """
        old, new = self.read(table, from_version), self.read(table, to_version)
        columns = old.columns + [c for c in new.columns if c not in old.columns]
        old, new = (df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]) for df in (old, new))
        added = new.exceptAll(old).withColumn("change", F.lit("added"))
        removed = old.exceptAll(new).withColumn("change", F.lit("removed"))
        return added.unionByName(removed)

    def register_view(self, table: str, view: str | None = None, version: int | None = None) -> str:
        """Expose a table version to SQL users as a temporary view (default name: `layer_table`)."""
        name = view or table.replace(".", "_")
        self.read(table, version).createOrReplaceTempView(name)
        return name

    def export(self, table: str, catalog_table: str, mode: str = "overwrite") -> None:
        """Copy the current version into the session catalog (`saveAsTable`), creating its schema if needed."""
        if "." in catalog_table:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {catalog_table.rsplit('.', 1)[0]}")
        self.read(table).write.mode(mode).saveAsTable(catalog_table)

    # -- writes -------------------------------------------------------------
    def _write_load(self, df: DataFrame, table: str, version: int, max_records_per_file: int | None) -> tuple[str, int]:
        path = f"{self.location(table)}/data/load-{version:06d}-{uuid.uuid4().hex[:10]}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        writer.parquet(path)
        return path, int(obs.get["rows"])

    def _small_loads(self, commit: Commit) -> tuple[list[str], list[str], int]:
        """A version's folders in two parts, of which the second is due to be folded, and how often its rows then were.

        Folders folded equally often are folded again once there are enough of them, so a row is copied
        as often as the logarithm of the number of loads says.
        """
        folders, level = self.load_folders(commit), 0
        start = len(folders)
        while True:
            first = start
            while first > 0 and _times_folded(folders[first - 1]) == level:
                first -= 1
            if start - first + (level > 0) < FOLDED_LOADS:
                return folders[:start], folders[start:], level
            start, level = first, level + 1

    def _fold(self, commit: Commit, folders: Sequence[str], level: int) -> str:
        """Copy the rows of some of a version's folders into a new one."""
        path = f"{self.location(commit.table)}/data/fold{level}-{commit.version:06d}-{uuid.uuid4().hex[:10]}"
        schema = StructType.fromJson(json.loads(commit.schema_json))
        self.spark.read.schema(schema).parquet(*folders).write.mode("errorifexists").parquet(path)
        return path

    def stage(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        operation: str | None = None,
        max_records_per_file: int | None = None,
        after: Commit | None = None,
        fold: bool = False,
    ) -> Commit:
        """Write a load for `table` without committing it; `commit` makes it visible.

        `after` is the version the load builds on; by default the table's
        current version. Overwrite starts a new version list; append adds the
        load to the current list and requires the same schema. With `fold`, an
        append keeps the list short (see `_small_loads`).
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
        prev = after
        if prev is None:
            entries = self._entries(table)
            prev = entries[-1] if entries else None
        version = 0 if prev is None else prev.version + 1
        schema_json = df.schema.json()
        if mode == "append" and prev is not None:
            if _shape(StructType.fromJson(json.loads(prev.schema_json))) != _shape(df.schema):
                raise ValueError(f"append to {table}: schema differs from the table's")
        older, small, level = self._small_loads(prev) if fold and mode == "append" and prev is not None else ([], [], 0)
        if small:
            with ThreadPoolExecutor(1) as pool:
                folded = pool.submit(self._fold, prev, small, level)
                path, rows = self._write_load(df, table, version, max_records_per_file)
            return Commit(table, version, version, operation or "append", rows, prev.row_count + rows, [*older, folded.result(), path], prev.schema_json)
        path, rows = self._write_load(df, table, version, max_records_per_file)
        if mode == "append" and prev is not None:
            return Commit(table, version, prev.base_version, operation or "append", rows, prev.row_count + rows, [path], prev.schema_json)
        return Commit(table, version, version, operation or "overwrite", rows, rows, [path], schema_json)

    def stage_all(self, writes: Sequence[tuple], max_parallel: int = 8) -> list[Commit]:
        """Stage several independent writes at once, each a tuple of the arguments of `stage`.

        The writes run as concurrent Spark jobs (one driver thread each), so
        small jobs overlap and large ones share the cluster. Nothing is
        committed; the first error is raised after all writes have finished.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
            futures = [pool.submit(self.stage, *w) for w in writes]
            return [f.result() for f in futures]

    def commit(self, *commits: Commit, txn: str | None = None) -> list[Commit]:
        """Append the log rows of `commits` in one write, making them visible together.

        `txn` tags the rows so that a writer can tell a finished step (such as
        a stream's micro-batch) from one still to do; see `committed`.
        """
        if txn is not None:
            for c in commits:
                c.txn = txn
        now = datetime.datetime.now(datetime.timezone.utc)
        schema = StructType.fromDDL(LOG_SCHEMA)
        columns = zip(*[c.as_row(now) for c in commits])
        # An Arrow table needs no Python worker to become rows, which would take longer than writing them.
        rows = pa.table([pa.array(values, f.type) for values, f in zip(columns, to_arrow_schema(schema))], schema.names)
        known = self._all_entries()
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.log_path)
        known.extend(commits)
        self._txns.update(c.txn for c in commits if c.txn is not None)
        return list(commits)

    def save(self, df: DataFrame, table: str, mode: str = "overwrite", operation: str | None = None, max_records_per_file: int | None = None) -> Commit:
        """Write and commit one version. The layer folder is created as needed.

        Besides `overwrite` and `append`, `error` and `ignore` write only when
        the table does not exist; otherwise `error` raises `TableExists`, and
        `ignore` returns the current version untouched.
        """
        if mode in ("error", "errorifexists", "ignore"):
            if self.exists(table):
                if mode == "ignore":
                    return self.current(table)
                raise TableExists(table)
            mode = "overwrite"
        c = self.stage(df, table, mode, operation, max_records_per_file)
        self.commit(c)
        return c

    def replace(self, df: DataFrame, table: str) -> Commit:
        """Overwrite with a possibly different schema; the new schema alone is visible."""
        return self.save(df, table, mode="overwrite", operation="replace")

    # -- merges -------------------------------------------------------------
    def known_keys(self, source: DataFrame, table: str, keys: Sequence[str] = ("id",), version: Commit | None = None) -> DataFrame:
        """The keys of the source that the table (or a staged `version` of it) holds, as often as it holds them; never null.

        The target's key column is filtered down to the keys the source holds (a semi-join whose small
        side, the source's distinct keys, adaptive execution broadcasts when it is small), so an increment
        that is small next to the table shuffles neither the table nor its keys.
        """
        held = self.read(table) if version is None else self.read_staged(version)
        return held.select(*keys).join(source.select(*keys).dropDuplicates(), list(keys), "left_semi")

    def unseen(self, source: DataFrame, table: str, keys: Sequence[str] = ("id",), known: DataFrame | None = None, version: Commit | None = None) -> DataFrame:
        """The source rows, with the table's columns, whose key equals no key of the table.

        Null keys never match, so null-key rows are always among them, and so is every repeat of a new
        key. `known` are the source's `known_keys`, for a caller that has them already; a staged `version`
        takes the place of the current one.
        """
        columns = StructType.fromJson(json.loads((version or self.current(table)).schema_json)).names
        missing = [c for c in columns if c not in source.columns]
        if missing:
            raise ValueError(f"merge into {table}: source lacks columns {missing}")
        known = self.known_keys(source, table, keys, version) if known is None else known
        return source.join(known, list(keys), "left_anti").select(*columns)

    def stage_merge_insert_only(self, source: DataFrame, table: str, keys: Sequence[str]) -> tuple[Commit, MergeReport]:
        """Stage the `unseen` rows of the source as one appended load; target rows are never rewritten."""
        prev = self.current(table)
        c = self.stage(self.unseen(source, table, keys), table, mode="append", operation="merge", after=prev)
        return c, MergeReport(prev.row_count, c.rows_written, c.row_count)

    def merge_insert_only(self, source: DataFrame, table: str, keys: Sequence[str] = ("id",)) -> MergeReport:
        """Insert-only merge into an existing table (see `stage_merge_insert_only`)."""
        c, report = self.stage_merge_insert_only(source, table, keys)
        self.commit(c)
        return report

    def stage_create_or_merge(self, source: DataFrame, table: str, keys: Sequence[str] = ("id",)) -> tuple[Commit, MergeReport]:
        """Merge when the table exists; otherwise create it from the whole source.

        Existence is tested explicitly, so any other failure is raised and
        never turned into an overwrite.
        """
        if self.exists(table):
            return self.stage_merge_insert_only(source, table, keys)
        c = self.stage(source, table, mode="overwrite", operation="create")
        return c, MergeReport(0, c.rows_written, c.row_count)

    def create_or_merge(self, source: DataFrame, table: str, keys: Sequence[str] = ("id",)) -> MergeReport:
        c, report = self.stage_create_or_merge(source, table, keys)
        self.commit(c)
        return report

    def stage_upsert(self, source: DataFrame, table: str, keys: Sequence[str] = ("id",)) -> Commit:
        """Replace the target rows whose key appears in `source` by the source rows; insert new keys.

        `source` must hold at most one row per key (see `latest_delivery`).
        The new version is the untouched target rows plus the source rows,
        written as one overwrite; older versions stay readable.
        """
        if not self.exists(table):
            return self.stage(source, table, "overwrite", "upsert")
        prev = self.current(table)
        target = self._read_commit(prev)
        kept = target.join(source.select(*keys).dropDuplicates(), list(keys), "left_anti").select(*target.columns)
        return self.stage(kept.unionByName(source.select(*target.columns)), table, "overwrite", "upsert")

    def upsert(self, source: DataFrame, table: str, keys: Sequence[str] = ("id",)) -> Commit:
        """Commit an upsert (see `stage_upsert`)."""
        return self.commit(self.stage_upsert(source, table, keys))[0]

    # -- maintenance --------------------------------------------------------
    def restore(self, table: str, version: int) -> Commit:
        """Make an old version current again as a new version; no version is erased and no data copied."""
        entries = self._entries(table)
        old = next((e for e in entries if e.version == version), None)
        if old is None:
            raise VersionNotFound(f"{table} has no version {version}")
        new_version = entries[-1].version + 1
        c = Commit(table, new_version, new_version, "restore", old.row_count, old.row_count, [], old.schema_json, restored_from=version)
        self.commit(c)
        return c

    def rewrite(self, table: str, transform: Callable[[DataFrame], DataFrame], operation: str, max_records_per_file: int | None = None) -> Commit:
        """Rewrite the current rows through `transform` (a layout change) as a new version."""
        return self.save(transform(self.read(table)), table, "overwrite", operation, max_records_per_file)


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _times_folded(folder: str) -> int:
    name = folder.rsplit("/", 1)[-1]
    return int(name[len("fold"):name.index("-")]) if name.startswith("fold") else 0


def files_for(rows: int, rows_per_file: int) -> int:
    """Number of files needed for `rows` at `rows_per_file` each (at least one)."""
    return max(1, math.ceil(rows / max(1, rows_per_file)))
