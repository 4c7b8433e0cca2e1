"""Merging per-year summary rows over a range of years.

A stored summary keeps one row per key and year.  Questions are asked over a
range of years, so rows are filtered to the range and regrouped: counts and
sums add up (a NULL counting 0), and yearly means combine as a weighted mean
of means, weighted by the summary's declared weight column.  When the weight
is the row count, that is not the true mean if some rows had no value; the
``*_exact`` analyses compute true means from the fact rows instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tarmac import schema
from tarmac.operators.summaries import Summary


def check_years(years: Sequence[int]) -> tuple[int, int]:
    lo, hi = int(years[0]), int(years[1])
    if lo > hi:
        raise ValueError(f"empty year range {lo}-{hi}")
    return lo, hi


def in_years(df: DataFrame, years: Sequence[int] = schema.DEFAULT_YEARS) -> DataFrame:
    """Rows whose year column lies in [lo, hi]; prunes partitions of a year-partitioned scan."""
    lo, hi = check_years(years)
    return df.where(F.col("year").between(lo, hi))


def weighted_mean(avg_col: str, weight_col: str) -> Column:
    """sum(avg * w) / sum(w) with NULL avg and NULL w taken as 0; NULL when sum(w) is 0."""
    w = F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0))
    a = F.coalesce(F.col(avg_col), F.lit(0.0))
    return F.try_divide(F.sum(a * w), F.sum(w))


def merge_years(summary_rows: DataFrame, summary: Summary, keys: Sequence[str],
                years: Sequence[int] = schema.DEFAULT_YEARS,
                weighting: str = "weighted") -> DataFrame:
    """Regroup per-year summary rows of a year range by ``keys`` (NULL keys dropped).

    Counts (n_*) and totals (sum_*) are summed with NULL as 0.  Means (avg_*)
    are, with ``weighting="weighted"``, weighted means of the yearly means by
    the summary's weight column; with ``weighting="exact"``, true means from the
    sums and non-NULL counts kept by ``summarize(..., with_state=True)``.
    """
    if weighting not in ("weighted", "exact"):
        raise ValueError(f"unknown weighting {weighting!r}")
    keys = list(keys)
    rows = in_years(summary_rows, years)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    missing = [c for c in summary.state_columns if c not in rows.columns]
    if weighting == "exact" and missing:
        raise ValueError(f"exact merge needs state columns {missing}; "
                         "summarize with with_state=True")
    aggs = []
    for m in summary.measures:
        if m.kind == "mean" and weighting == "exact":
            aggs.append(F.try_divide(F.sum(f"st_sum_{m.column}"),
                                     F.sum(f"st_cnt_{m.column}").cast("double")).alias(m.name))
        elif m.kind == "mean":
            if summary.weight is None:
                raise ValueError(f"{summary.name} declares no merge weight")
            aggs.append(weighted_mean(m.name, summary.weight).alias(m.name))
        elif m.kind == "total":
            aggs.append(F.coalesce(F.sum(m.name), F.lit(0.0)).alias(m.name))
        else:
            aggs.append(F.coalesce(F.sum(m.name), F.lit(0)).cast("long").alias(m.name))
    return rows.groupBy(*keys).agg(*aggs)
