"""The analyses answered from a stored summary folder instead of the fact table.

A store written by ``summary_store.compute_all`` holds the eight per-year
summaries; each view here reads only the summary it needs, which is small
(its size follows the key space), so answering a question never scans the
flights.  Parameters are those of the analysis functions, with their defaults.
The true-mean views need a store computed with ``with_state=True``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import NumericType

from tarmac.functions.expressions import round_display
from tarmac.operators import analyses as A
from tarmac.plans.catalog import read_table
from tarmac.sources.summary_store import load_summary


def _load(spark: SparkSession, store: str, name: str, exact: bool = False) -> DataFrame:
    return load_summary(spark, store, name, with_state=exact)


def carrier_delay_ranking(spark: SparkSession, store: str, exact: bool = False,
                          **params) -> DataFrame:
    """Carriers by mean arrival delay; ``exact`` merges years into true means."""
    return A.carrier_ranking(_load(spark, store, "carrier_delays", exact),
                             weighting="exact" if exact else "weighted", **params)


def carrier_delayed_share_ranking(spark: SparkSession, store: str, **params) -> DataFrame:
    """Carriers by share of flights 15+ minutes late."""
    return A.carrier_ranking(_load(spark, store, "carrier_delays"), by="pct_delayed", **params)


def carrier_delay_trend(spark: SparkSession, store: str, **params) -> DataFrame:
    """Yearly mean arrival delay of chosen carriers."""
    return A.carrier_trend(_load(spark, store, "carrier_delays"), **params)


def cancellation_rate_by_month(spark: SparkSession, store: str, **params) -> DataFrame:
    """Cancellation rate per calendar month."""
    return A.cancellations_by_month(_load(spark, store, "cancellations_time"), **params)


def cancellation_rate_by_weekday(spark: SparkSession, store: str, **params) -> DataFrame:
    """Cancellation rate per weekday, Monday first."""
    return A.cancellations_by_weekday(_load(spark, store, "cancellations_time"), **params)


def cancellation_cause_mix(spark: SparkSession, store: str, **params) -> DataFrame:
    """Share of each cancellation cause among coded cancellations."""
    return A.cancellation_mix(_load(spark, store, "cancellation_causes"), **params)


def longest_taxi_out_airports(spark: SparkSession, store: str, exact: bool = False,
                              **params) -> DataFrame:
    """Top airports by mean taxi-out time; ``exact`` merges years into true means."""
    return A.worst_taxi_out(_load(spark, store, "airport_taxi_out", exact),
                            weighting="exact" if exact else "weighted", **params)


def airport_delay_cause_mix(spark: SparkSession, store: str, **params) -> DataFrame:
    """Delay minutes by cause and their shares at one airport (or all, ``all_airports``)."""
    return A.delay_cause_mix(_load(spark, store, "airport_delay_causes"), **params)


def airport_delay_cause_trend(spark: SparkSession, store: str, **params) -> DataFrame:
    """Yearly delay minutes by cause at one airport (or all, ``all_airports``)."""
    return A.delay_cause_trend(_load(spark, store, "airport_delay_causes"), **params)


def haul_mix_by_carrier(spark: SparkSession, store: str, exact: bool = False,
                        **params) -> DataFrame:
    """Per carrier and distance band; ``exact`` merges years into true means."""
    return A.haul_mix(_load(spark, store, "distance_carriers", exact),
                      weighting="exact" if exact else "weighted", **params)


def busiest_routes(spark: SparkSession, store: str, exact: bool = False,
                   **params) -> DataFrame:
    """Top routes by flights; ``exact`` merges years into true means."""
    return A.busiest_routes(_load(spark, store, "routes", exact),
                            weighting="exact" if exact else "weighted", **params)


def busiest_routes_per_origin(spark: SparkSession, store: str, **params) -> DataFrame:
    """Each origin's busiest routes."""
    return A.busiest_routes_per_origin(_load(spark, store, "routes"), **params)


def route_carrier_risk(spark: SparkSession, store: str, exact: bool = False,
                       **params) -> DataFrame:
    """Carriers on a route (or every route, ``all_routes``) ranked by risk score."""
    return A.route_risk(_load(spark, store, "route_carrier_stats", exact),
                        weighting="exact" if exact else "weighted", **params)


def route_carrier_recommendation(spark: SparkSession, store: str, **params) -> DataFrame:
    """The lowest-risk carrier on a route (or on every route) with its summary line."""
    return A.recommend(_load(spark, store, "route_carrier_stats"), **params)


def route_risk_display(spark: SparkSession, store: str, **params) -> DataFrame:
    """A route's risk table as displayed."""
    return A.route_risk_display(_load(spark, store, "route_carrier_stats"), **params)


def carrier_codes(spark: SparkSession, store: str) -> DataFrame:
    """Every carrier code in the store, with its label."""
    return A.carrier_codes(_load(spark, store, "carrier_delays"))


def origin_codes(spark: SparkSession, store: str) -> DataFrame:
    """Every origin airport code in the store."""
    return A.origin_codes(_load(spark, store, "airport_taxi_out"))


def destinations_from_origin(spark: SparkSession, store: str,
                             origin: str | None = None) -> DataFrame:
    """Destinations served from one origin, from the routes summary."""
    return A.destinations(_load(spark, store, "routes"), origin)


def all_views(spark: SparkSession, store: str) -> DataFrame:
    """Every view of the store in one long table, for all airports and routes at once.

    One row per view row and measure: ``view``, ``item`` (the row's keys joined by ``|``),
    ``measure`` and its unrounded ``value``.
    """
    views = {
        "carrier_delay_ranking": (carrier_delay_ranking(spark, store), ["op_carrier"]),
        "carrier_delayed_share_ranking": (carrier_delayed_share_ranking(spark, store), ["op_carrier"]),
        "carrier_delay_trend": (carrier_delay_trend(spark, store), ["op_carrier", "year"]),
        "cancellation_rate_by_month": (cancellation_rate_by_month(spark, store), ["month"]),
        "cancellation_rate_by_weekday": (cancellation_rate_by_weekday(spark, store), ["day_of_week"]),
        "cancellation_cause_mix": (cancellation_cause_mix(spark, store), ["cancellation_code"]),
        "longest_taxi_out_airports": (longest_taxi_out_airports(spark, store), ["origin"]),
        "delay_cause_mix_all_airports": (airport_delay_cause_mix(spark, store, all_airports=True),
                                         ["origin", "cause_col"]),
        "delay_cause_trend_all_airports": (airport_delay_cause_trend(spark, store, all_airports=True),
                                           ["origin", "year", "cause_col"]),
        "haul_mix_by_carrier": (haul_mix_by_carrier(spark, store), ["op_carrier", "distance_bucket"]),
        "busiest_routes": (busiest_routes(spark, store), ["origin", "dest"]),
        "route_carrier_risk_all_routes": (route_carrier_risk(spark, store, all_routes=True),
                                          ["origin", "dest", "op_carrier"]),
    }
    return reduce(DataFrame.union, (_long(name, rows, keys) for name, (rows, keys) in views.items()))


def _long(view: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    measures = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    item = F.concat_ws("|", *(F.col(k).cast("string") for k in keys)).alias("item")
    return (rows.select(item, *(F.col(m).cast("double").alias(m) for m in measures))
            .unpivot("item", measures, "measure", "value").select(F.lit(view).alias("view"), "item", "measure", "value"))


def _rounded(rows: DataFrame, columns: list[str], rounded: set[str]) -> DataFrame:
    return rows.select(*(round_display(c, 2).alias(c) if c in rounded else c for c in columns))


def carrier_delay_table(summary: DataFrame) -> DataFrame:
    """The carrier ranking as displayed, from the stored carrier summary."""
    return _rounded(A.carrier_ranking(summary),
                    ["carrier", "n_flights", "avg_dep_delay", "avg_arr_delay", "pct_delayed", "n_cancelled", "rank"],
                    {"avg_dep_delay", "avg_arr_delay", "pct_delayed"})


def taxi_out_table(summary: DataFrame) -> DataFrame:
    """The airports with the longest taxi-out as displayed, from the stored taxi summary."""
    return _rounded(A.worst_taxi_out(summary), ["origin", "n_flights", "avg_taxi_out", "avg_taxi_in", "rank"],
                    {"avg_taxi_out", "avg_taxi_in"})


def busiest_routes_table(summary: DataFrame) -> DataFrame:
    """The busiest routes as displayed, from the stored route summary."""
    return _rounded(A.busiest_routes(summary),
                    ["route", "n_flights", "avg_arr_delay", "pct_delayed", "n_cancelled", "avg_distance", "rank"],
                    {"avg_arr_delay", "pct_delayed", "avg_distance"})


def saved_carrier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed carrier table of the saved carrier summary."""
    return carrier_delay_table(read_table(spark, data_dir, "stored_carrier_delays"))


def saved_taxi_out_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed taxi-out table of the saved taxi summary."""
    return taxi_out_table(read_table(spark, data_dir, "stored_airport_taxi_out"))


def saved_busiest_routes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed table of busiest routes of the saved route summary."""
    return busiest_routes_table(read_table(spark, data_dir, "stored_routes"))
