"""A saved summary of delay distributions: typical and worst delays per carrier over any years.

Means of yearly means can be merged; yearly medians can't.  So each carrier and year keeps a KLL
sketch of its arrival delays.  Sketches merge without the flights behind them, and their size is
bounded however many flights they cover.  The summary is stored beside the others, one folder a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tarmac import schema
from tarmac.operators.connections import known
from tarmac.operators.rollup import in_years
from tarmac.sources.summary_store import save_summary, summary_path

NAME = "carrier_delay_quantiles"
SCHEMA = "op_carrier string, n_with_delay_data long, delays binary, year int"
#: Size of a sketch: ranks are off by about 0.2 % of the rows, and a sketch takes some tens of KB.
SKETCH_SIZE = 2000
SHARES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def delay_sketches(flights: DataFrame) -> DataFrame:
    """Per carrier and year: flights with a known arrival delay, and a sketch of these delays."""
    return (flights.where(known("arr_delay") & F.col("op_carrier").isNotNull() & F.col("year").isNotNull())
            .groupBy("op_carrier", "year")
            .agg(F.count("*").alias("n_with_delay_data"),
                 F.kll_sketch_agg_double("arr_delay", SKETCH_SIZE).alias("delays"))
            .select("op_carrier", "n_with_delay_data", "delays", "year"))


def save_sketches(flights: DataFrame, root: str) -> None:
    """Store the sketches of all years, replacing any earlier copy."""
    save_summary(delay_sketches(flights), root, NAME)


def refresh_sketches(flights: DataFrame, root: str, year: int) -> None:
    """Replace one year's sketches after that year was reloaded; other years keep their files."""
    rows = delay_sketches(flights.where(F.col("year") == int(year)))
    seen = Observation(f"refresh_{NAME}_{int(year)}")
    (rows.observe(seen, F.count("*").alias("n")).hint("rebalance").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(summary_path(root, NAME)))
    if seen.get["n"] == 0:  # a dynamic overwrite leaves the folder of a year without rows as it was
        rows.drop("year").write.mode("overwrite").parquet(f"{summary_path(root, NAME)}/year={int(year)}")


def carrier_delay_quantiles(spark: SparkSession, root: str, years=schema.DEFAULT_YEARS) -> DataFrame:
    """Arrival delays that 50, 90 and 95 % of each carrier's flights don't exceed, over a range of years.

    Reads the stored sketches only.  The number of flights is exact.
    """
    stored = spark.read.schema(SCHEMA).parquet(summary_path(root, NAME))
    merged = (in_years(stored, years).groupBy("op_carrier")
              .agg(F.sum("n_with_delay_data").alias("n_with_delay_data"),
                   F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays")))
    return merged.select("op_carrier", "n_with_delay_data",
                         *(F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(p) for p, q in SHARES.items()))
