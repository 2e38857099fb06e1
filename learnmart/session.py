"""Spark session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for a large cluster reading the full history (tens of TB of logs): many initial
# shuffle partitions that AQE coalesces to ~256 MB each, skewed partitions split above 1 GB,
# larger scan splits, and the RocksDB state store so streaming state (one entry per student
# and course) is kept off-heap and spills to local disk instead of the executor heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "learnmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  profile: str = "local") -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    AQE stays on so shuffle partitions coalesce at runtime and skewed join partitions are split;
    the session time zone is pinned to UTC because all timestamps are zone-less. ``profile``
    "cluster" adds ``CLUSTER_CONF``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if profile == "cluster":
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and intermediate tables go here so that any executor can
    read them after another is lost. When the setting is missing and Spark runs in local mode, a
    fresh private folder is created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="learnmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), f"learnmart-{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used before a result is read several times (a histogram and then the rows, or iterative
    model training), so the expensive upstream plan runs once and a lost executor's share is
    re-read from shared storage rather than recomputed from the logs. Parquet keeps the
    intermediate columnar and compressed.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
