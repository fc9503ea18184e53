"""Landing-area records and their file manifest.

`film_rows` holds one all-text row per record read from a landing file (with
`src_file`), and `landing_files` one row per landed file (path, export and
arrival times, header line). Ingest takes only the files that lie directly in
the landing folder and end in `.csv` (case-sensitive); `landing_records` is the
record set of exactly those files, which is what the Bronze table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.layout import SOURCE_FILE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_direct_csv(path: Column | str, suffix: str = ".csv") -> Column:
    """True for a relative path with no folder part whose name ends in `suffix` (case-sensitive)."""
    p = F.col(path) if isinstance(path, str) else path
    return ~p.contains("/") & p.endswith(suffix)


def eligible_files(landing_files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Manifest rows of the files ingest takes."""
    return landing_files.filter(is_direct_csv("file_path", suffix))


def landing_records(film_rows: DataFrame, landing_files: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Records of eligible landing files, all columns as text.

    The path rule is applied to `src_file` first so that it reaches the scan;
    the manifest join then keeps only files it lists. With `with_arrival`, the
    file's `arrived_at` is attached (an inner join on the file path); otherwise
    the join is a semi-join. The manifest holds one row per file, so adaptive
    execution broadcasts it when its measured size is small and otherwise runs
    a shuffle join whose skewed file partitions it splits.
    """
    rows = film_rows.filter(is_direct_csv(SOURCE_FILE))
    files = eligible_files(landing_files)
    if with_arrival:
        manifest = files.select(F.col("file_path").alias(SOURCE_FILE), "arrived_at")
        return rows.join(manifest, SOURCE_FILE, "inner").select(*film_rows.columns, "arrived_at")
    manifest = files.select(F.col("file_path").alias(SOURCE_FILE))
    return rows.join(manifest, SOURCE_FILE, "left_semi").select(*film_rows.columns)


def load_landing(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    """`landing_records` over the `film_rows` and `landing_files` tables of `data_dir`."""
    return landing_records(
        read_table(spark, data_dir, "film_rows"),
        read_table(spark, data_dir, "landing_files"),
        with_arrival=with_arrival,
    )
