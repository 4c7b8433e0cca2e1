"""Spark session settings and the shared scratch location.

Adaptive query execution is on: it coalesces small shuffle partitions,
converts a sort-merge join to a broadcast join only when the runtime size of
one side is under the broadcast threshold, and splits skewed join partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming aggregation state lives in RocksDB, off the JVM heap, so a large
    # key space does not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A file stream lists its logs of files on every batch, so a log that keeps ten minutes of
    # short batches slows each one down.  Readers of the table retry when a log file is gone.
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1m",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "1m",
}


def build_session(app_name: str = "tarmac", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the engine's defaults; ``conf`` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when none is configured: intermediate tables must live on storage
    every executor can reach, never on one machine's local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return root.rstrip("/")


def has_checkpoint_root(spark: SparkSession) -> bool:
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return False
    return True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark is configured for."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
