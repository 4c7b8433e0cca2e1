"""The whole batch run: load the years that are new, then bring the stored summaries up to date."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.sources import summary_store, warehouse


def load_and_summarise(spark: SparkSession, load: Callable[[int], int], years: Iterable[int], root: str,
                       store: str) -> DataFrame:
    """Load ``years`` one after another, then recompute and store the eight summaries.

    ``load`` loads one year into the fact table ``root`` and returns its number of rows.  Every year
    is read back and counted before the next one starts.  The first load that fails or falls short
    stops the run before any summary is touched; years loaded by then stay, so a rerun goes on with
    the others.  Returns rows and flights of every stored summary and year.
    """
    for year in years:
        rows = load(year)
        stored = warehouse.read_fact_table(spark, root).where(F.col("year") == year).count()
        if stored != rows:
            raise RuntimeError(f"year {year}: {rows} rows loaded, but {stored} stored")
    summary_store.compute_all(spark, warehouse.read_fact_table(spark, root), store)
    return summary_store.yearly_manifest(spark, store)


def run_on_lines(spark: SparkSession, raw_files: DataFrame, raw_lines: DataFrame, listing: DataFrame, root: str,
                 store: str) -> DataFrame:
    """The batch run on a table of landing lines; ``listing`` names the files of the fact table."""
    years = warehouse.years_to_load(raw_files, listing)
    return load_and_summarise(spark, lambda year: warehouse.ingest_year(spark, raw_files, raw_lines, year, root),
                              years, root, store)


def run_on_files(spark: SparkSession, landing_dir: str, root: str, store: str) -> DataFrame:
    """The batch run on a landing folder of ``{yyyy}.csv`` files, which stay in place."""
    years = warehouse.new_file_years(spark, landing_dir, root)
    return load_and_summarise(spark, lambda year: warehouse.ingest_file_years(spark, landing_dir, [year], root)[year],
                              years, root, store)
