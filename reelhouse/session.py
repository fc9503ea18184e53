"""Session construction and shared-folder helpers."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime join choice,
# partition coalescing and skew splitting; the UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "reelhouse", **conf: str) -> SparkSession:
    """Get or create a session with the package's defaults plus `conf`."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A local session that names none gets a fresh private folder, registered as
    its checkpoint folder. On a cluster the executors could not see such a
    folder, so there the setting is required.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="reelhouse-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_root(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder path under the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/reelhouse/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str = "rounds") -> DataFrame:
    """The rows written to a new table under the shared folder and read back.

    For iterative jobs: unlike a checkpoint, the table brings along no constraints of the plan that made it, which
    would double with every round.
    """
    path = scratch_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of `module_name` by value when Spark sends them to Python workers.

    Workers then need only pandas and pyarrow, not this package on their path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
