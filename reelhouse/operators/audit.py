"""Landing audits: what each landed file holds and whether ingest takes it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import unparseable
from reelhouse.layout import KEY, SOURCE_FILE, TYPED_COLUMNS
from reelhouse.sources.landing import is_direct_csv

LATE_AFTER_HOURS = 24


def _reason() -> Column:
    path = F.col("file_path")
    return (
        F.when(is_direct_csv(path), F.lit("ok"))
        .when(path.contains("/"), F.lit("subfolder"))
        .otherwise(F.lit("suffix"))
    )


def _delay_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("exported_at"), F.col("arrived_at"))


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of the whole row, as a 128-bit row identity.

    Hashes skip nulls, so each also takes in which columns are null.

    Counting distinct rows by fingerprint shuffles a few bytes per row instead
    of every text column; a false match needs two 64-bit collisions between
    rows of the same file.
    """
    cols = [F.col(c) for c in df.columns]
    cols = [F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols]), *cols]
    return [F.xxhash64(*cols).alias("_fp1"), F.xxhash64(*reversed(cols)).alias("_fp2")]


def _file_stats(film_rows: DataFrame) -> DataFrame:
    """Per file: records, null ids, untitled records, distinct ids and exact repeats.

    Whole-row duplicates are collapsed first by an aggregation on the file and
    the row's fingerprint (combined map-side), then a per-file aggregation
    counts the rest.
    """
    keyed = film_rows.select(SOURCE_FILE, KEY, F.col("title").isNull().alias("_untitled"), *row_fingerprint(film_rows))
    distinct_rows = keyed.groupBy(SOURCE_FILE, "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("_n"), F.first(KEY, ignorenulls=True).alias(KEY), F.first("_untitled").alias("_untitled")
    )
    return distinct_rows.groupBy(SOURCE_FILE).agg(
        F.sum("_n").alias("records"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("_n")).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col("_untitled"), F.col("_n")).otherwise(0)).alias("untitled"),
        F.count_distinct(KEY).alias("distinct_ids"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats"),
    )


def landing_file_audit(landing_files: DataFrame, film_rows: DataFrame) -> DataFrame:
    """One row per landed file: eligibility, why not, record counts and lateness (> 24 h after export)."""
    stats = _file_stats(film_rows).withColumnRenamed(SOURCE_FILE, "file_path")
    late = F.when(F.col("exported_at").isNotNull(), _delay_micros() > LATE_AFTER_HOURS * 3_600_000_000)
    out = landing_files.join(stats, "file_path", "left")
    return out.select(
        "file_path",
        is_direct_csv("file_path").alias("eligible"),
        _reason().alias("reason"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "null_ids", "untitled", "distinct_ids", "exact_repeats")],
        late.alias("late"),
    )


def late_file_report(landing_files: DataFrame, film_rows: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Files that arrived more than `hours` after their export, with delay and record count."""
    delay = _delay_micros()
    late = landing_files.filter(F.col("exported_at").isNotNull() & (delay > hours * 3_600_000_000))
    counts = film_rows.groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias("records"))
    return late.join(counts, "file_path", "left").select(
        "file_path",
        "exported_at",
        "arrived_at",
        (delay.cast("double") / 3_600_000_000).alias("delay_hours"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        is_direct_csv("file_path").alias("eligible"),
    )


def load_reconciliation(landing_files: DataFrame, film_rows: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """What became of every delivered record, per file.

    `records` = `ignored` + `untitled` + `inserted` + `already_known`. `inserted` and `in_gold` are
    counted in the stored tables. Files without records, and records without a listed file, have a row too.
    """
    sent = film_rows.groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("title").isNull(), 1)).alias("_untitled"))
    stored = [df.groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias(name)) for df, name in ((silver, "_silver"), (gold, "in_gold"))]
    listed = landing_files.select("file_path", is_direct_csv("file_path").alias("_taken")).distinct()
    joined = listed.join(sent, "file_path", "full").join(stored[0], "file_path", "left").join(stored[1], "file_path", "left")
    joined = joined.na.fill(0, ["records", "_untitled", "_silver", "in_gold"]).na.fill(False, ["_taken"])

    def if_taken(c: Column) -> Column:
        return F.when(F.col("_taken"), c).otherwise(0)

    return joined.select(
        "file_path",
        "records",
        F.when(F.col("_taken"), 0).otherwise(F.col("records")).alias("ignored"),
        if_taken(F.col("_untitled")).alias("untitled"),
        if_taken(F.col("_silver")).alias("inserted"),
        if_taken(F.col("records") - F.col("_untitled") - F.col("_silver")).alias("already_known"),
        "in_gold",
    )


def unbalanced_files(reconciliation: DataFrame) -> DataFrame:
    """Files with more rows in Silver than titled records, or with other counts in Gold than in Silver."""
    return reconciliation.filter((F.col("already_known") < 0) | (F.col("in_gold") != F.col("inserted")))


def column_profile(records: DataFrame, typed: Mapping[str, str] = TYPED_COLUMNS) -> DataFrame:
    """One row per text column: nulls, blanks, unparsed values, distinct values, the most frequent one and lengths.

    Columns are `column_name`, `records`, `nulls`, `blanks` (empty once spaces are stripped), `unparsed` (values of
    `typed` columns that their type cannot take; null for other columns), `distinct_values`, `top_value`
    and `top_count` (ties: smallest value), `min_length` and `max_length`. Equal values combine per task
    first, so a value that a third of all records share is one row there.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in records.columns])
    values = records.select(F.explode(cells).alias("_c")).select("_c.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n, known = F.col("value"), F.col("n"), F.col("value").isNotNull()
    bad = F.lit(None).cast("boolean")
    for column, type_name in typed.items():
        bad = F.when(F.col("column_name") == column, F.coalesce(unparseable(value, type_name), F.lit(False))).otherwise(bad)

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")

    return values.groupBy("column_name").agg(
        F.sum(n).alias("records"),
        rows(~known).alias("nulls"),
        rows(F.trim(value) == "").alias("blanks"),
        F.sum(F.when(bad, n).when(bad.isNotNull(), 0)).cast("bigint").alias("unparsed"),
        F.count(value).alias("distinct_values"),
        # The smallest value among the most frequent ones.
        F.min_by(value, F.when(known, F.struct(-n, value))).alias("top_value"),
        F.coalesce(F.max(F.when(known, n)), F.lit(0)).alias("top_count"),
        F.min(F.char_length(value)).alias("min_length"),
        F.max(F.char_length(value)).alias("max_length"),
    )
