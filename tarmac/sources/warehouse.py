"""The flight fact table on storage: a Parquet dataset partitioned by ``year``.

Loading replaces whole years and leaves every other year's files alone, so a
rerun of the same load is idempotent.  A year counts as loaded only when its
folder holds a committed data file (``year=Y/part-*``); an interrupted write
leaves only a ``_temporary`` attempt, so that year is loaded again in full.
Input files are never removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tarmac import schema
from tarmac.session import path_exists
from tarmac.sources import landing

# A committed data file: directly inside a year=YYYY folder, named part-*, no checksum.
COMMITTED_FILE = r"(?:^|/)year=(\d+)/part-[^/]*(?<!\.crc)$"
# Folders that hold the attempts of writes that have not committed.
UNCOMMITTED_FOLDER = r"(?:^|/)(?:_temporary|\.spark-staging[^/]*)/"


def read_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """All loaded years; ``year`` comes from the folder names."""
    df = spark.read.schema(schema.FACT_SCHEMA).parquet(root)
    return df.select(*schema.FACT_COLUMNS)


def storage_listing(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(path, size_bytes, modified_at) of the files under a folder, at any depth.

    Only file metadata is read, never file contents.  Hidden and ``_``-prefixed
    entries (checksums, ``_temporary`` attempts) are skipped by Spark's listing,
    which is what the committed-year rule wants anyway.  ``glob`` keeps only
    file names matching it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select(F.col("path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def committed_files(listing: DataFrame) -> DataFrame:
    """Listing rows that are committed data files, with the ``year`` of their folder."""
    y = F.regexp_extract("path", COMMITTED_FILE, 1)
    committed = (y != "") & ~F.col("path").rlike(UNCOMMITTED_FOLDER)
    return (listing.withColumn("year", F.when(committed, y.cast("int")))
            .where(F.col("year").isNotNull()))


def committed_years(listing: DataFrame) -> DataFrame:
    """Distinct years that have at least one committed data file."""
    return committed_files(listing).select("year").distinct()


def deal_by_year(rows: DataFrame) -> DataFrame:
    """Fact rows dealt out to tasks by year, in shares of a bounded size.

    A writing task sorts its rows by year; else its memory would follow the size of the input's files.
    """
    return rows.select(*schema.FACT_COLUMNS).hint("rebalance", F.col("year"))


def _overwrite_years(dealt: DataFrame, root: str) -> None:
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(root))


def write_years(rows: DataFrame, root: str) -> None:
    """Replace the years present in ``rows`` and keep every other year as it is.

    Dynamic partition overwrite: only the partitions the job writes are
    replaced, and they are swapped in when the job commits.
    """
    _overwrite_years(deal_by_year(rows), root)


def write_one_year(rows: DataFrame, root: str, year: int) -> None:
    """Replace the ``year=Y`` partition with ``rows`` (all of that year), even when empty."""
    data = [c for c in schema.FACT_COLUMNS if c != "year"]
    (rows.where(F.col("year") == int(year)).select(*data)
     .write.mode("overwrite").parquet(f"{root.rstrip('/')}/year={int(year)}"))


def replace_years(rows: DataFrame, root: str, years: Iterable[int]) -> dict[int, int]:
    """Replace the given years with ``rows``; a year without rows is committed as an empty one.

    Returns the number of rows of each year, counted while writing.
    """
    years = sorted({int(y) for y in years})
    seen = Observation(f"load_{'_'.join(map(str, years))}")
    # Counted after the shuffle: adaptive execution drops what lies before an empty one.
    counts = (F.count_if(F.col("year") == y).alias(str(y)) for y in years)
    _overwrite_years(deal_by_year(rows).observe(seen, *counts), root)
    loaded = {y: int(seen.get[str(y)]) for y in years}
    for y in years:
        if not loaded[y]:
            write_one_year(rows, root, y)
    return loaded


def _landing_years(raw_files: DataFrame) -> DataFrame:
    return landing.year_files(raw_files).select("year").distinct()


def ingest_year(spark: SparkSession, raw_files: DataFrame, raw_lines: DataFrame, year: int,
                root: str) -> int:
    """Load all landing files of one year, replacing that year in the fact table.

    The new rows replace the old ones only when the job commits (dynamic
    partition overwrite), so a job that fails leaves the year as it was.  If
    the year's files hold no data lines, the year is emptied.  Raises before
    writing anything when no landing file ``{year}.csv`` exists.  Returns the
    number of rows loaded, counted while writing.
    """
    year = int(year)
    if landing.year_files(raw_files).where(F.col("year") == year).isEmpty():
        raise ValueError(f"no landing file named {year}.csv")
    return replace_years(landing.fact_rows(raw_lines, [year]), root, [year])[year]


def years_to_load(raw_files: DataFrame, listing: DataFrame) -> list[int]:
    """Years with a landing file and no committed data file, in ascending order.

    The result has at most one entry per calendar year, so it is safe to bring
    to the driver.
    """
    new = _landing_years(raw_files).join(committed_years(listing), "year", "left_anti")
    return sorted(r["year"] for r in new.collect())


def ingest_new_years(spark: SparkSession, raw_files: DataFrame, raw_lines: DataFrame,
                     listing: DataFrame, root: str) -> list[int]:
    """Load every landing year that is not committed yet; return the years loaded.

    All new years are parsed in one pass over the landing lines and written as
    their own partitions in one job.  If the job stops, nothing of it is
    committed and the next run loads the same years again in full; when
    nothing is new, nothing is written.
    """
    years = years_to_load(raw_files, listing)
    if years:
        replace_years(landing.fact_rows(raw_lines, years), root, years)
    return years


def ingest_csv_files(spark: SparkSession, paths: Iterable[str], root: str) -> list[int]:
    """Load landing CSV files from storage (each named ``{yyyy}.csv``), replacing their years.

    Every file name is checked before anything is read or written.
    """
    paths = list(paths)
    years = []
    for p in paths:
        m = re.search(schema.YEAR_FILE_PATTERN, p)
        if not m:
            raise ValueError(f"landing file name is not {{year}}.csv: {p}")
        years.append(int(m.group(1)))
    if paths:
        replace_years(landing.read_csv_files(spark, paths), root, years)
    return sorted(set(years))


def with_total(per_year: DataFrame) -> DataFrame:
    """The rows of each year and one with year NULL that sums them, also when there are none."""
    counts = ("n_rows", "n_files", "n_bytes")
    total = per_year.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    both = per_year.select("year", *counts).union(total.select(F.lit(None).cast("int"), *counts))
    return both.select("year", *(F.col(c).cast("long").alias(c) for c in counts))


def load_report(flights: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows, committed data files and bytes per committed year, plus a total row (year NULL).

    Years whose folder holds no committed data file are not reported, and
    neither are their fact rows.
    """
    files = (committed_files(listing).groupBy("year")
             .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("n_bytes")))
    rows = flights.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
    per_year = (files.join(rows, "year", "left")
                .select("year", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                        "n_files", "n_bytes"))
    return with_total(per_year)


LANDING_GLOB = "[0-9][0-9][0-9][0-9].csv"


def new_file_years(spark: SparkSession, landing_dir: str, root: str) -> list[int]:
    """Years of the ``{yyyy}.csv`` files under ``landing_dir`` that are not committed in ``root``.

    The listings read file metadata only, and at most one entry per calendar year comes back to
    the driver.
    """
    files = storage_listing(spark, landing_dir, LANDING_GLOB)
    committed = storage_listing(spark, root) if path_exists(spark, root) else files.limit(0)
    return years_to_load(files, committed)


def ingest_file_years(spark: SparkSession, landing_dir: str, years: Iterable[int], root: str) -> dict[int, int]:
    """Load the landing files of the given years, and open no others; returns each year's rows."""
    names = ",".join(f"{int(y):04d}" for y in years)
    rows = landing.read_csv_files(spark, landing_dir, recursiveFileLookup="true", pathGlobFilter=f"{{{names}}}.csv")
    return replace_years(rows, root, years)


def ingest_new_files(spark: SparkSession, landing_dir: str, root: str) -> list[int]:
    """Load every ``{yyyy}.csv`` under ``landing_dir`` whose year is not committed in ``root``.

    The new years are written as their own partitions in one job.  Rerunning after a stop loads the
    uncommitted years again in full; with nothing new, no file is read or written.
    """
    years = new_file_years(spark, landing_dir, root)
    if years:
        ingest_file_years(spark, landing_dir, years, root)
    return years


def parse_audit_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The pre-load parse audit of the ``{yyyy}.csv`` files under a landing folder."""
    listing = storage_listing(spark, landing_dir, LANDING_GLOB)
    return landing.parse_audit(listing, landing.read_lines(spark, landing_dir, LANDING_GLOB))


def read_files_report(fact: DataFrame) -> DataFrame:
    """Rows, data files and bytes per year of the files a read of the table actually uses.

    Built from each row's ``_metadata`` (file path and size), so for a table
    written by a streaming file sink only the files in its commit log count.
    Files without rows do not appear.  Adds a total row with year NULL.
    """
    per_file = (fact.select("year", F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.file_size").alias("size"))
                .groupBy("year", "file", "size").agg(F.count(F.lit(1)).alias("rows")))
    per_year = per_file.groupBy("year").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.sum("size").alias("n_bytes"))
    return with_total(per_year)


def partition_report(spark: SparkSession, root: str) -> DataFrame:
    """The load report of a fact table folder: its committed years, rows, files and bytes.

    A folder written by batch loads is judged by its listing (committed
    ``part-`` files per year folder); a folder written by a streaming file sink
    by the files its commit log names.
    """
    fact = read_fact_table(spark, root)
    if path_exists(spark, f"{root.rstrip('/')}/_spark_metadata"):
        return read_files_report(fact)
    return load_report(fact, storage_listing(spark, root))
