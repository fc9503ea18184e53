"""Bringing a clustered table back into order after a load, by rewriting only the files that overlap."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import functions as F

from reelhouse.operators.layout import overlapping_files, spread_key
from reelhouse.session import shared_dir
from reelhouse.sources.tables import Commit, TableStore, files_for


def recluster_overlaps(store: TableStore, table: str, column: str, rows_per_file: int, spread: Sequence[str] | None = None) -> Commit | None:
    """Sort the files of `table` whose ranges of `column` overlap into new ones, as a new version; none if none do.

    All other files stay in the table as they are. Every stretch of overlapping files is written to files of its
    own, so no new file reaches over one that stays. Older versions keep their files and stay readable.
    """
    shared_dir(store.spark)
    current, rows = store.current(table), store.read(table)
    files = overlapping_files(rows, column).checkpoint()
    stretches = files.groupBy("stretch").agg(F.count(F.lit(1)).alias("files")).filter("files > 1").select("stretch")
    moved = files.join(stretches, "stretch", "left_semi").select("file_path", "rows", "stretch").collect()
    if not moved:
        return None
    kept = [r.file_path for r in files.join(stretches, "stretch", "left_anti").select("file_path").orderBy("file_path").collect()]

    # Only the overlapping files are read. Their stretch is looked up by file, one row each.
    path = f"{store.location(table)}/data/recluster-{current.version + 1:06d}-{uuid.uuid4().hex[:10]}"
    old = store.spark.read.schema(rows.schema).parquet(*[r.file_path for r in moved])
    places = store.spark.createDataFrame([(r.file_path, r.stretch) for r in moved], "_file string, _stretch long")
    marked = old.withColumn("_file", F.col("_metadata.file_path")).join(places, "_file").drop("_file").withColumn("_spread", spread_key(old, spread))
    order = ["_stretch", F.col(column).asc_nulls_first(), "_spread"]
    count = sum(r.rows for r in moved)
    marked.repartitionByRange(files_for(count, rows_per_file), *order).sortWithinPartitions(*order).drop("_spread").write.partitionBy("_stretch").parquet(path)

    written = [f"{path}/_stretch={s}" for s in sorted({r.stretch for r in moved})]
    version = current.version + 1
    return store.commit(Commit(table, version, version, "recluster", count, current.row_count, kept + written, current.schema_json))[0]
