"""Keeping any of the eight per-year summaries current while flights arrive as a stream.

The running aggregate lives in Spark's checkpointed state store, one entry
per group of the summary, so state grows with the key space and not with the
number of flights.  Each micro-batch emits only the groups it changed (update
mode); they are written to a change log under the batch id, overwriting that
batch's folder, so a batch replayed after a restart leaves the same files.
The current table is the latest change of each group; ``compact`` writes it
as a snapshot so later reads skip the older change folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schema
from tarmac.operators import summaries as S
from tarmac.session import path_exists
from tarmac.streaming.landing_stream import MAX_FILE_AGE


def flight_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact rows appended as Parquet files to ``source_dir``, read as a stream."""
    reader = spark.readStream.schema(schema.FACT_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def running_summary(flights: DataFrame, name: str) -> DataFrame:
    """The per-year summary ``name`` over a (streaming or static) flight frame."""
    return S.summarize(flights, name)


def _write_changes(changes_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .hint("rebalance").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(changes_dir))
    return write


def start_summary_stream(spark: SparkSession, name: str, source_dir: str, out_dir: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stateful aggregate of summary ``name``; changes go to ``{out_dir}/changes``."""
    stats = running_summary(flight_stream(spark, source_dir, max_files_per_trigger), name)
    w = (stats.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_write_changes(f"{out_dir.rstrip('/')}/changes")))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _changes(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    """The change log; empty before the first batch has been written."""
    schema_ = S.SUMMARIES[name].schema.add("batch_id", "long")
    path = f"{out_dir.rstrip('/')}/changes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema_)
    return spark.read.schema(schema_).parquet(path)


def _latest_snapshot(spark: SparkSession, name: str, out_dir: str) -> int | None:
    """Batch id up to which the newest snapshot is complete (None when there is none)."""
    path = f"{out_dir.rstrip('/')}/snapshots"
    if not path_exists(spark, path):
        return None
    schema_ = S.SUMMARIES[name].schema.add("upto", "long")
    row = spark.read.schema(schema_).parquet(path).select(F.max("upto")).first()
    return None if row is None else row[0]


def current_summary(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    """The summary as of the last committed batch: each group's latest change.

    Reads the newest snapshot and only the change folders after it (a
    partition filter on batch_id), then keeps each group's latest row with an
    aggregate (max_by on the batch id), not a sort.
    """
    s = S.SUMMARIES[name]
    changes = _changes(spark, name, out_dir)
    upto = _latest_snapshot(spark, name, out_dir)
    if upto is not None:
        snap = (spark.read.schema(s.schema.add("upto", "long"))
                .parquet(f"{out_dir.rstrip('/')}/snapshots")
                .where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id"))
        changes = snap.unionByName(changes.where(F.col("batch_id") > upto))
    latest = changes.groupBy(*s.keys).agg(
        F.max_by(F.struct(*s.measure_names), F.col("batch_id")).alias("m"))
    return latest.select(*s.keys, *[F.col(f"m.{m}").alias(m) for m in s.measure_names])


def compact(spark: SparkSession, name: str, out_dir: str) -> int | None:
    """Write the current summary as a snapshot up to the newest committed batch.

    Later reads start from the snapshot and skip older change folders, so the
    cost of a read follows the key space, not the age of the stream.  The
    snapshot folder is named by its batch id and overwritten on a rerun, so
    compacting twice is harmless.  Returns that batch id (None if no batch yet).
    """
    row = _changes(spark, name, out_dir).select(F.max("batch_id")).first()
    upto = None if row is None else row[0]
    if upto is None:
        return None
    state = current_summary(spark, name, out_dir)
    (state.hint("rebalance").write.mode("overwrite")
     .parquet(f"{out_dir.rstrip('/')}/snapshots/upto={int(upto)}"))
    return int(upto)
