"""Writes made-up landing files for the stream tests: each listed file's lines, dated."""

import os

from pyspark.sql import DataFrame, functions as F


def write_landing_files(raw_files: DataFrame, raw_lines: DataFrame, landing_dir: str) -> None:
    files = raw_files.select("path", F.unix_timestamp("modified_at").alias("mtime"))
    lines = (raw_lines.join(files, "path").repartition("path")
             .sortWithinPartitions("path", "line_no").select("path", "line", "mtime"))

    def write_partition(rows):
        out, current, target, mtime = None, None, None, None
        for r in rows:
            if r["path"] != current:
                if out is not None:
                    out.close()
                    os.utime(target, (mtime, mtime))
                current, mtime = r["path"], r["mtime"]
                target = os.path.normpath(os.path.join(landing_dir, current.lstrip("/")))
                if not target.startswith(os.path.normpath(landing_dir) + os.sep):
                    raise ValueError(f"landing path leaves the staging folder: {current}")
                os.makedirs(os.path.dirname(target), exist_ok=True)
                out = open(target, "w")
            out.write(r["line"] + "\n")
        if out is not None:
            out.close()
            os.utime(target, (mtime, mtime))

    lines.foreachPartition(write_partition)
