"""Only overlapping files are rewritten, and the table is in order afterwards."""

import datetime
import os
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.operators.layout import cluster_by_range, file_ranges
from reelhouse.plans.reclustering import recluster_overlaps
from reelhouse.sources.tables import TableStore


def test_files_outside_the_new_dates_stay(spark, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    films = spark.range(4000).select(F.col("id").cast("string"), F.when(F.col("id") % 50 > 0, F.date_add(F.lit("2000-01-01"), (F.col("id") % 2000).cast("int"))).alias("day"))
    first = cluster_by_range(films, ["day"], 16)
    store.save(first, "gold.films")
    before = {r.file_path for r in file_ranges(store.read("gold.films"), "day").collect()}
    # Two separate stretches, with files in between that must not be touched or reached over.
    new = films.filter("day BETWEEN '2001-01-01' AND '2001-02-01' OR day BETWEEN '2004-01-01' AND '2004-06-01'").withColumn("id", F.concat("id", F.lit("b")))
    store.save(new.filter("day < '2002-01-01'").coalesce(1), "gold.films", "append")
    store.save(new.filter("day > '2002-01-01'").repartition(3), "gold.films", "append")
    expected = Counter(map(tuple, store.read("gold.films").collect()))

    commit = recluster_overlaps(store, "gold.films", "day", rows_per_file=250)
    assert Counter(map(tuple, store.read("gold.films").collect())) == expected
    assert store.read("gold.films").columns == ["id", "day"] and commit.row_count == sum(expected.values())
    after = file_ranges(store.read("gold.films"), "day").collect()
    untouched = {r.file_path for r in after} & before
    assert 8 <= len(untouched) < 16
    ranges = sorted((r.lo, r.hi) for r in after if r.lo)
    assert all(low >= high for (_, high), (low, _) in zip(ranges, ranges[1:]))
    assert ranges[-1][1] == datetime.date(2005, 6, 22)
    assert store.read("gold.films", version=0).count() == 4000
    assert recluster_overlaps(store, "gold.films", "day", rows_per_file=250) is None
