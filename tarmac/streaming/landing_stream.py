"""The landing folder as a file stream feeding the fact table.

Spark's file source lists new files on each trigger, oldest modification time
first, and records every file it has taken in the checkpoint, so a restarted
stream neither skips nor repeats a file.  The Parquet file sink commits each
micro-batch atomically to its metadata log, and readers of the table see
only committed batches, so the appended rows are exactly-once end to end.
Only files named ``{yyyy}.csv`` are read; manifests and partial copies are
never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources import landing

YEAR_FILE_GLOB = "[0-9][0-9][0-9][0-9].csv"

# The file source skips files whose modification time lies more than this
# before the newest file it has seen.  A late re-delivery copied with its
# original timestamp must still be read, so the window is made very wide.
MAX_FILE_AGE = "36500d"


def landing_rows(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming fact rows parsed from every ``{yyyy}.csv`` file under ``landing_dir``."""
    reader = (spark.readStream
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", YEAR_FILE_GLOB)
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return landing.parse_lines(landing.drop_first_lines(reader.text(landing_dir)))


def start_landing_stream(spark: SparkSession, landing_dir: str, fact_root: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append parsed landing files to a year-partitioned Parquet table.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the stream keeps polling every ``processing_time``.
    """
    w = (landing_rows(spark, landing_dir, max_files_per_trigger)
         .writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).partitionBy("year"))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start(fact_root)
