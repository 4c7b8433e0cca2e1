"""Command-line jobs for the load and summary pipeline, for ``spark-submit``.

    python -m tarmac.plans.jobs ingest-new    --landing L --warehouse W
    python -m tarmac.plans.jobs ingest-files  --warehouse W FILE.csv ...
    python -m tarmac.plans.jobs audit         --landing L [--out A]
    python -m tarmac.plans.jobs report        --warehouse W
    python -m tarmac.plans.jobs summaries     --warehouse W --store S [--with-state]
    python -m tarmac.plans.jobs refresh       --warehouse W --store S --year Y [--year Y2 ...]
    python -m tarmac.plans.jobs stream-landing --landing L --warehouse W --checkpoint C

Paths may be on any file system Spark can reach (HDFS, object stores, local).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from tarmac.plans import batch
from tarmac.session import build_session
from tarmac.sources import summary_store, warehouse
from tarmac.streaming import landing_stream


def show_all(report: DataFrame) -> None:
    """Print every row of a report; it has one for each file or year."""
    report.show(max(1, report.count()), truncate=False)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tarmac")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("ingest-new", help="load landing years not yet committed")
    a.add_argument("--landing", required=True)
    a.add_argument("--warehouse", required=True)
    a = sub.add_parser("run", help="load landing years not yet committed, then store the eight summaries")
    a.add_argument("--landing", required=True)
    a.add_argument("--warehouse", required=True)
    a.add_argument("--store", required=True)
    a = sub.add_parser("ingest-files", help="load these {year}.csv files, replacing their years")
    a.add_argument("--warehouse", required=True)
    a.add_argument("files", nargs="+")
    a = sub.add_parser("audit", help="per landing file: bad widths, bad fields, headers")
    a.add_argument("--landing", required=True)
    a.add_argument("--out", default=None, help="write the audit here as Parquet, not print it")
    a = sub.add_parser("report", help="rows, files and bytes per committed year")
    a.add_argument("--warehouse", required=True)
    a = sub.add_parser("summaries", help="compute and store the eight summaries")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--store", required=True)
    a.add_argument("--with-state", action="store_true",
                   help="also store each mean's sum and count, for exact year merges")
    a = sub.add_parser("refresh", help="recompute some years of every stored summary")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--store", required=True)
    a.add_argument("--year", type=int, action="append", required=True,
                   help="a year to recompute; repeat for several")
    a = sub.add_parser("stream-landing", help="append arriving landing files to a table")
    a.add_argument("--landing", required=True)
    a.add_argument("--warehouse", required=True)
    a.add_argument("--checkpoint", required=True)
    a.add_argument("--every", default=None, help="keep running, polling at this interval")
    a.add_argument("--max-files", type=int, default=None,
                   help="files per micro-batch, to bound a batch when a backlog arrives")
    args = p.parse_args(argv)

    spark = build_session(f"tarmac-{args.job}")
    if args.job == "ingest-new":
        print("loaded years:", warehouse.ingest_new_files(spark, args.landing, args.warehouse))
    elif args.job == "run":
        show_all(batch.run_on_files(spark, args.landing, args.warehouse, args.store).orderBy("summary", "year"))
    elif args.job == "ingest-files":
        print("loaded years:", warehouse.ingest_csv_files(spark, args.files, args.warehouse))
    elif args.job == "audit":
        audit = warehouse.parse_audit_files(spark, args.landing)
        if args.out:
            audit.write.mode("overwrite").parquet(args.out)
        else:
            show_all(audit.orderBy("path"))
    elif args.job == "report":
        show_all(warehouse.partition_report(spark, args.warehouse).orderBy("year"))
    elif args.job == "summaries":
        fact = warehouse.read_fact_table(spark, args.warehouse)
        summary_store.compute_all(spark, fact, args.store,
                                  with_state=args.with_state).show(truncate=False)
    elif args.job == "refresh":
        fact = warehouse.read_fact_table(spark, args.warehouse)
        summary_store.refresh_years(spark, fact, args.store, args.year).show(truncate=False)
    elif args.job == "stream-landing":
        q = landing_stream.start_landing_stream(
            spark, args.landing, args.warehouse, args.checkpoint,
            available_now=args.every is None, processing_time=args.every,
            max_files_per_trigger=args.max_files)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
