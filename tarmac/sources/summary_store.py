"""A folder of named summary tables, each a Parquet dataset partitioned by ``year``.

Summaries are small (their size follows the key space, not the flights), so a
year is mostly one file; adaptive execution splits one that grows large.  Partitioning by year lets a reload of one
year rewrite only that year's folder in every summary and leave the others
untouched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tarmac.operators import summaries as S
from tarmac.session import path_exists


def summary_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save_summary(df: DataFrame, root: str, name: str) -> None:
    """Store a summary under its name, replacing any earlier copy (every year of it)."""
    (df.hint("rebalance", F.col("year")).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(summary_path(root, name)))


def load_summary(spark: SparkSession, root: str, name: str,
                 with_state: bool = False) -> DataFrame:
    """A stored summary by name, with its columns in declared order and types.

    ``with_state`` also returns the sums and counts behind the means, for
    exact year merges; raises if the store was computed without them (a read
    would otherwise fill them with NULL).
    """
    s = S.SUMMARIES[name]
    if with_state and s.state_columns and not _stored_with_state(spark, root, name):
        raise ValueError(f"summary {name} in {root} was stored without mean state; "
                         "compute it with with_state=True")
    schema = s.schema_with(with_state)
    df = spark.read.schema(schema).parquet(summary_path(root, name))
    return df.select(*schema.fieldNames())


def _stored_with_state(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the stored summary keeps the sums and counts behind its means.

    A summary stored without rows has no data file to read a schema from; it
    then counts as stored without state.
    """
    state = S.SUMMARIES[name].state_columns
    if not state or not path_exists(spark, summary_path(root, name)):
        return False
    try:
        stored = spark.read.parquet(summary_path(root, name)).columns
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return False
    return all(c in stored for c in state)


def manifest(spark: SparkSession, root: str, names=None) -> DataFrame:
    """One row per stored summary: its name, stored rows, and flights it covers.

    The flight count is the sum of ``n_flights`` (of ``n_cancelled`` for the
    cancellation causes, which only holds cancelled flights).
    """
    parts = []
    for name in names or S.SUMMARIES:
        measure = "n_cancelled" if name == "cancellation_causes" else "n_flights"
        parts.append(load_summary(spark, root, name).agg(
            F.lit(name).alias("summary"), F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias("n_flights")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yearly_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored summary and year: its stored rows, and the flights they cover."""
    parts = (load_summary(spark, root, name).groupBy("year").agg(
        F.lit(name).alias("summary"), F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("n_cancelled" if name == "cancellation_causes" else "n_flights"), F.lit(0)).cast("long")
        .alias("n_flights")) for name in S.SUMMARIES)
    return reduce(DataFrame.unionByName, parts).select("summary", "year", "n_rows", "n_flights")


def _persisted_bases(flights: DataFrame) -> dict[str, DataFrame]:
    return {b: S.base_table(flights, b).persist(StorageLevel.MEMORY_AND_DISK)
            for b in ("legs", "calendar")}


def _rollup(bases: dict[str, DataFrame], name: str, with_state: bool) -> DataFrame:
    base = bases["legs"] if name in S.LEG_SUMMARIES else bases["calendar"]
    return S.rollup_from_base(base, name, with_state)


def _write_each(bases: dict[str, DataFrame], write, with_state) -> None:
    """Run one small write job per summary, all submitted at once.

    The jobs are independent and each is small, so submitting them together
    keeps every executor busy instead of waiting on eight short jobs in turn.
    The bases are released when all writes are done, whether they succeeded
    or not; the first failure is raised.
    """
    try:
        with ThreadPoolExecutor(max_workers=len(S.SUMMARIES)) as pool:
            futures = [pool.submit(write, name, _rollup(bases, name, with_state(name)))
                       for name in S.SUMMARIES]
            for f in futures:
                f.result()
    finally:
        for b in bases.values():
            b.unpersist()


def compute_all(spark: SparkSession, flights: DataFrame, root: str,
                with_state: bool = False) -> DataFrame:
    """Compute the eight summaries from the fact table and store each by name.

    Two scans of the fact table build two shared fine-grained bases of
    additive state; all eight summaries roll up from them, so the fact table
    is never read eight times.  The bases are persisted while the summaries
    are written (recomputable from their short lineage if an executor is lost)
    and released afterwards.  ``with_state`` also stores the sums and counts
    behind each mean, for exact year merges.  Returns the manifest of the
    stored summaries.
    """
    _write_each(_persisted_bases(flights),
                lambda name, df: save_summary(df, root, name), lambda name: with_state)
    return manifest(spark, root)


def refresh_years(spark: SparkSession, flights: DataFrame, root: str, years) -> DataFrame:
    """Recompute some years of every stored summary, e.g. after those years were (re)loaded.

    One pass over the fact rows of those years builds the shared bases.  Only
    the ``year=Y`` folders of those years are rewritten in each summary, and
    their new files replace the old ones when the job commits; other years keep
    their files.  A year with no flights ends up with no rows.  With a
    year-partitioned fact table the scan reads only those years' folders.
    Summaries stored with their mean state get it for the new years too.
    Returns the manifest of the refreshed store.
    """
    years = sorted({int(y) for y in years})
    if not years:
        return manifest(spark, root)
    # compute_all stores every summary with or without mean state alike, so one
    # summary that has means tells for the whole store.
    with_state = _stored_with_state(spark, root, "carrier_delays")
    stateful = {name: with_state for name in S.SUMMARIES}

    def write(name: str, df: DataFrame) -> None:
        seen = Observation(f"refresh_{name}_{'_'.join(map(str, years))}")
        counts = [F.count_if(F.col("year") == y).alias(str(y)) for y in years]
        (df.observe(seen, *counts).hint("rebalance", F.col("year"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(summary_path(root, name)))
        for y in years:
            if seen.get[str(y)] == 0:
                (df.where(F.col("year") == y).drop("year").write.mode("overwrite")
                 .parquet(f"{summary_path(root, name)}/year={y}"))

    rows = flights.where(F.col("year").isin(years))
    _write_each(_persisted_bases(rows), write, stateful.get)
    return manifest(spark, root)


def refresh_year(spark: SparkSession, flights: DataFrame, root: str, year: int) -> DataFrame:
    """Recompute one year of every stored summary after that year was reloaded.

    Only the ``year=Y`` folder of each summary is rewritten, at job commit; a
    year with no flights ends up with no rows.  See ``refresh_years``.
    """
    return refresh_years(spark, flights, root, [year])
