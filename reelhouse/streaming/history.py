"""Film histories by export time, kept up to date as files stream in.

Files arrive late, so a record may belong before states that are known already. The stream keeps the different
records of each film. Where new ones come in, the film's periods are worked out again and written under the number
of the micro-batch; `film_history` reads each film's latest ones. No stored table is looked up or rewritten by a batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.layout import KEY, SILVER_COLUMNS, SOURCE_FILE, TYPED_COLUMNS
from reelhouse.operators.clean import cast_columns, filter_required
from reelhouse.session import ship_with_tasks
from reelhouse.sources.tables import TableStore
from reelhouse.streaming.landing import ARRIVAL, _run, _settings, _txn

TABLE = "silver.film_periods"
#: The states of all films are kept on the executors' disks; a trigger writes down only what it changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PERIODS = "film string, valid_from string, valid_to string"


def _precedence(arrived: str, film: str) -> list[tuple[bool, object]]:
    """Order among records of one film and time: latest arrival, then file, votes, popularity and all columns; nulls last."""
    values = json.loads(film)
    columns = [SOURCE_FILE, "vote_count", "popularity", *SILVER_COLUMNS]
    return [(v is not None, v) for v in (arrived, *map(values.get, columns))]


def with_record(states: dict[str, tuple[str, str]], time: str, arrived: str, film: str) -> None:
    """Let a record count at its time unless the one that does so already comes before it."""
    known = states.get(time)
    if known is None or _precedence(arrived, film) > _precedence(*known):
        states[time] = arrived, film


def periods(states: dict[str, tuple[str, str]]) -> list[tuple[str, str, str | None]]:
    """(film, valid_from, valid_to) of each state; one ends when another value than the file changes."""
    found, before = [], None
    for time in sorted(states):
        film = states[time][1]
        content = {c: v for c, v in json.loads(film).items() if c != SOURCE_FILE}
        if content != before:
            found.append((film, time))
        before = content
    ends = [time for _, time in found[1:]] + [None]
    return [(film, start, end) for (film, start), end in zip(found, ends)]


def _periods_of_films(films: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in films:
        found = []
        for records in part["records"]:
            states: dict[str, tuple[str, str]] = {}
            for record in records:
                with_record(states, record["time"], record["arrived"], record["film"])
            found += periods(states)
        yield pd.DataFrame(found, columns=["film", "valid_from", "valid_to"])


def film_history_stream(store: TableStore, records: DataFrame, manifest: DataFrame, checkpoint: str, table: str = TABLE, name: str = "film_history") -> None:
    """Write the periods of every film that new landing records touch, until the source is consumed.

    A record's time is the export time that `manifest` states for its file, or the arrival time where it has none.
    """
    files = manifest.select(F.col("file_path").alias(SOURCE_FILE), F.coalesce("exported_at", ARRIVAL).cast("string").alias("time"), F.col(ARRIVAL).cast("string").alias("arrived"))
    typed = cast_columns(filter_required(records.drop(ARRIVAL), ("title", KEY)), TYPED_COLUMNS).select(*SILVER_COLUMNS)
    timed = typed.join(files, SOURCE_FILE).select(KEY, "time", "arrived", F.to_json(F.struct(*SILVER_COLUMNS)).alias("film"))
    # Spark keeps the records as the state of an aggregation; calling Python for each film on its own takes far longer.
    films_touched = timed.groupBy(KEY).agg(F.collect_set(F.struct("time", "arrived", "film")).alias("records"))
    changed = films_touched.select("records").mapInPandas(_periods_of_films, _PERIODS)
    schema = typed.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        txn = _txn(name, checkpoint, batch_id)
        if store.committed(txn):
            return
        films = batch.withColumn("f", F.from_json("film", schema)).select("f.*", F.lit(batch_id).cast("bigint").alias("revision"), *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")])
        store.commit(store.stage(films, table, "append" if store.exists(table) else "overwrite", "stream append"), txn=txn)

    # Every partition of the state costs each trigger a task and a file, however few films it touches: one for each core.
    spark = store.spark
    with _settings(spark, {**STATE_ON_DISK, "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}):
        _run(changed, checkpoint, handle, name, "update")


def film_history(store: TableStore, table: str = TABLE) -> DataFrame:
    """Every state of every film with the period in which it was current, as last written."""
    written = store.read(table)
    latest = written.groupBy(KEY).agg(F.max("revision").alias("revision"))
    return written.join(latest, [KEY, "revision"]).select(*SILVER_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


ship_with_tasks(__name__)
