"""Tables kept in buckets of their key, so that a merge reads them where they lie.

A merge usually shuffles the target by key, or at least its keys. Here the table is written with a fixed
number of buckets by key. Only the keys of the new rows are shuffled, into the same buckets, and each
task joins one bucket of both. A daily load then costs one scan of the table's key column, whatever
the table's size, and writes the new rows alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class BucketedTable(NamedTuple):
    """A catalogue table whose files lie under `path`; choose `buckets` so that the keys of one fit a task."""

    name: str
    path: str
    key: str = "id"
    buckets: int = 64

    def append(self, rows: DataFrame) -> None:
        """Add the rows, each to its bucket; creates the table if there is none."""
        # As many partitions as buckets: a load adds one file to a bucket, or more where one key is very common.
        placed = rows.hint("rebalance", self.buckets, self.key)
        placed.write.format("parquet").mode("append").option("path", self.path).bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self.name)

    def known_keys(self, rows: DataFrame) -> DataFrame:
        """The distinct keys of the rows that the table already holds."""
        keys = rows.select(self.key).dropna().distinct().repartition(self.buckets, self.key)
        return rows.sparkSession.table(self.name).select(self.key).join(keys.hint("merge"), self.key, "left_semi").distinct()

    def merge_insert_only(self, rows: DataFrame) -> None:
        """Add the rows whose key the table does not hold yet.

        Rows of one load that share a new key are all added, and so is every row without a key. Rows
        already in the table are neither moved nor written again.
        """
        if rows.sparkSession.catalog.tableExists(self.name):
            rows = rows.join(self.known_keys(rows), self.key, "left_anti")
        self.append(rows)

    def forget(self, spark: SparkSession) -> DataFrame:
        """Take the table out of the catalogue; its files stay, and the result reads them."""
        schema = spark.table(self.name).schema
        spark.sql(f"DROP TABLE {self.name}")
        return spark.read.schema(schema).parquet(self.path)
