"""Analyses over the per-year summaries: rankings, rates, mixes and the route recommender.

Each analysis takes a summary DataFrame (stored, or computed from the fact
table in the same lazy plan) and returns a DataFrame.  Year ranges are merged
with ``merge_years``; the ``*_exact`` variants take fact rows instead and give
true means.  Rankings run over merged rows, whose number is bounded by the key
space (carriers, airports, routes), never by the number of flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tarmac import schema
from tarmac.functions import expressions as X
from tarmac.operators import summaries as S
from tarmac.operators.rollup import check_years, in_years, merge_years

DEFAULT_AIRPORT = "JFK"
DEFAULT_DEST = "LAX"
DEFAULT_CARRIERS = ("AA", "DL", "UA", "WN")


def _check_non_negative(**values) -> None:
    for k, v in values.items():
        if v is not None and v < 0:
            raise ValueError(f"{k} must not be negative, got {v}")


def _check_n(n: int) -> int:
    if int(n) < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    return int(n)


def ranked(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (),
           name: str = "rank") -> DataFrame:
    """Add 1, 2, ... in ``order`` within each partition (the whole frame if none)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows in ``order``, ranked 1..n (a bounded TakeOrdered, then a tiny window)."""
    return ranked(df.orderBy(*order).limit(_check_n(n)), order)


def default_origin(rows: DataFrame, preferred: str = DEFAULT_AIRPORT) -> str | None:
    """``preferred`` if it is a non-NULL origin of rows, else the smallest origin (None if none).

    One small aggregate over the origin column; the answer is a single value.
    """
    o = F.col("origin")
    row = (rows.where(o.isNotNull())
           .agg(F.coalesce(F.max(F.when(o == preferred, o)), F.min(o)).alias("origin"))
           .first())
    return None if row is None else row["origin"]


def default_route(rows: DataFrame, origin: str | None = None, dest: str | None = None,
                  preferred_origin: str = DEFAULT_AIRPORT,
                  preferred_dest: str = DEFAULT_DEST) -> tuple[str, str] | None:
    """The (origin, dest) a route view shows when some of it is not given.

    A missing origin defaults to ``preferred_origin`` if it is an origin, else
    the smallest origin; a missing dest to ``preferred_dest`` if it is a
    destination of that origin, else its smallest destination.  One aggregate
    per origin (at most one row per airport) answers both questions.
    """
    if origin is not None and dest is not None:
        return origin, dest
    o, d = F.col("origin"), F.col("dest")
    per_origin = (rows.where(o.isNotNull()).groupBy("origin")
                  .agg(F.max(F.when(d == preferred_dest, d)).alias("preferred"),
                       F.min(d).alias("smallest")))
    if origin is None:
        pick = per_origin.agg(
            F.coalesce(F.max(F.when(o == preferred_origin, o)), F.min(o)).alias("origin"))
        per_origin = per_origin.join(F.broadcast(pick), "origin")
    else:
        per_origin = per_origin.where(o == F.lit(origin))
    row = per_origin.select("origin", F.coalesce("preferred", "smallest").alias("dest")).first()
    if row is None:
        return None
    chosen_dest = dest if dest is not None else row["dest"]
    return None if chosen_dest is None else (row["origin"], chosen_dest)


def _nothing(rows: DataFrame) -> DataFrame:
    return rows.where(F.lit(False))


def _select_origin(rows: DataFrame, airport: str | None,
                   choices: DataFrame | None = None) -> DataFrame:
    """Rows of one origin; ``None`` picks the default among the origins of ``choices``."""
    if airport is None:
        airport = default_origin(rows if choices is None else choices)
        if airport is None:
            return _nothing(rows)
    return rows.where(F.col("origin") == F.lit(airport))


def _select_route(rows: DataFrame, origin: str | None, dest: str | None) -> DataFrame:
    route = default_route(rows, origin, dest)
    if route is None:
        return _nothing(rows)
    return rows.where((F.col("origin") == F.lit(route[0])) & (F.col("dest") == F.lit(route[1])))


# Carriers -------------------------------------------------------------------

CARRIER_RANKING_COLUMNS = ["op_carrier", "carrier", "n_flights", "avg_dep_delay",
                           "avg_arr_delay", "pct_delayed", "n_cancelled", "rank"]


def _carrier_ranking_from_merged(merged: DataFrame, min_flights: int, by: str) -> DataFrame:
    if by not in ("avg_arr_delay", "pct_delayed"):
        raise ValueError(f"cannot rank carriers by {by!r}")
    out = (merged.where(F.col("n_flights") >= F.lit(min_flights))
           .withColumn("pct_delayed", X.ratio("n_delayed", "n_with_delay_data", 100.0))
           .withColumn("carrier", X.carrier_label("op_carrier")))
    out = ranked(out, [F.col(by).desc_nulls_last(), F.col("op_carrier").asc()])
    return out.select(*CARRIER_RANKING_COLUMNS)


def carrier_ranking(carrier_delays: DataFrame, years=schema.DEFAULT_YEARS,
                    min_flights: int = 50_000, by: str = "avg_arr_delay",
                    weighting: str = "weighted") -> DataFrame:
    """Carriers merged over the years, worst first by mean delay (or by delayed share)."""
    _check_non_negative(min_flights=min_flights)
    merged = merge_years(carrier_delays, S.CARRIER_DELAYS, ["op_carrier"], years, weighting)
    return _carrier_ranking_from_merged(merged, min_flights, by)


def _exact(flights: DataFrame, summary: S.Summary, keys: Sequence[str], years) -> DataFrame:
    """True means per key over fact rows in the year range; counts never NULL."""
    rows = in_years(flights, years)
    for k in keys:
        if k not in S.DERIVED_KEYS:
            rows = rows.where(F.col(k).isNotNull())
    out = S.aggregate(rows, summary, keys=keys)
    counts = {m.name: F.coalesce(F.col(m.name), F.lit(0)).cast("long")
              for m in summary.measures if m.kind in ("delayed", "cancelled")}
    return out.withColumns(counts) if counts else out


def carrier_ranking_exact(flights: DataFrame, years=schema.DEFAULT_YEARS,
                          min_flights: int = 50_000, by: str = "avg_arr_delay") -> DataFrame:
    """As carrier_ranking, with true means over the carrier's flights in range."""
    _check_non_negative(min_flights=min_flights)
    merged = _exact(flights, S.CARRIER_DELAYS, ["op_carrier"], years)
    return _carrier_ranking_from_merged(merged, min_flights, by)


def carrier_trend(carrier_delays: DataFrame, years=schema.DEFAULT_YEARS,
                  carriers: Sequence[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Unmerged yearly mean arrival delay of the chosen carriers."""
    rows = in_years(carrier_delays, years).where(F.col("op_carrier").isin(list(carriers)))
    return rows.select("op_carrier", "year", "avg_arr_delay")


def carrier_codes(flights: DataFrame) -> DataFrame:
    """Every carrier code in the data, all years, in code order, with its label."""
    codes = flights.where(F.col("op_carrier").isNotNull()).select("op_carrier").distinct()
    out = ranked(codes.withColumn("carrier", X.carrier_label()), [F.col("op_carrier").asc()])
    return out.select("op_carrier", "carrier", "rank")


def carrier_labels(flights: DataFrame) -> DataFrame:
    """Each carrier code in the data with its display label and whether it is a known carrier."""
    codes = flights.where(F.col("op_carrier").isNotNull()).select("op_carrier").distinct()
    return codes.select("op_carrier", X.carrier_label().alias("carrier"),
                        X.is_known_carrier().alias("known"))


# Cancellations --------------------------------------------------------------

def cancellations_by_month(cancellations_time: DataFrame,
                           years=schema.DEFAULT_YEARS) -> DataFrame:
    """Cancellation rate per calendar month, merged over the years."""
    m = merge_years(cancellations_time, S.CANCELLATIONS_TIME, ["month"], years)
    return m.select("month", X.month_name().alias("month_name"), "n_flights", "n_cancelled",
                    X.ratio("n_cancelled", "n_flights", 100.0).alias("pct"))


def cancellations_by_weekday(cancellations_time: DataFrame,
                             years=schema.DEFAULT_YEARS) -> DataFrame:
    """Cancellation rate per weekday, ranked Monday (1) to Sunday (7)."""
    m = merge_years(cancellations_time, S.CANCELLATIONS_TIME, ["day_of_week"], years)
    return m.select("day_of_week", X.weekday_name().alias("day"), "n_flights", "n_cancelled",
                    X.ratio("n_cancelled", "n_flights", 100.0).alias("pct"),
                    X.weekday_rank().alias("rank"))


def cancellation_mix(cancellation_causes: DataFrame,
                     years=schema.DEFAULT_YEARS) -> DataFrame:
    """Share of each cancellation code among coded cancellations in range."""
    m = merge_years(cancellation_causes, S.CANCELLATION_CAUSES, ["cancellation_code"], years)
    total = F.sum("n_cancelled").over(Window.partitionBy())
    return m.select("cancellation_code", X.cancellation_cause().alias("cause"), "n_cancelled",
                    X.ratio(F.col("n_cancelled"), total, 100.0).alias("share_pct"))


# Airports -------------------------------------------------------------------

TAXI_COLUMNS = ["origin", "n_flights", "avg_taxi_out", "avg_taxi_in", "rank"]


def _taxi_order() -> list[Column]:
    return [F.col("avg_taxi_out").desc_nulls_last(), F.col("origin").asc()]


def worst_taxi_out(airport_taxi_out: DataFrame, years=schema.DEFAULT_YEARS,
                   min_flights: int = 20_000, n: int = 15,
                   weighting: str = "weighted") -> DataFrame:
    """Top n airports by taxi-out time, merged (flight-weighted) over the years."""
    _check_non_negative(min_flights=min_flights)
    m = merge_years(airport_taxi_out, S.AIRPORT_TAXI_OUT, ["origin"], years, weighting)
    m = m.where(F.col("n_flights") >= F.lit(min_flights))
    return top_n(m, _taxi_order(), n).select(*TAXI_COLUMNS)


def worst_taxi_out_exact(flights: DataFrame, years=schema.DEFAULT_YEARS,
                         min_flights: int = 20_000, n: int = 15) -> DataFrame:
    """As worst_taxi_out, with true means over the airport's departures in range."""
    _check_non_negative(min_flights=min_flights)
    m = _exact(flights, S.AIRPORT_TAXI_OUT, ["origin"], years)
    m = m.where(F.col("n_flights") >= F.lit(min_flights))
    return top_n(m, _taxi_order(), n).select(*TAXI_COLUMNS)


def _cause_rows(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Five rows per input row: (cause_col, minutes), NULL minutes kept, plus the label."""
    long = df.unpivot(list(ids), [s for _, s, _ in schema.DELAY_CAUSES], "cause_col", "minutes")
    labels = {s: label for _, s, label in schema.DELAY_CAUSES}
    return long.withColumn("cause", X.lookup("cause_col", labels))


def delay_cause_mix(airport_delay_causes: DataFrame, years=schema.DEFAULT_YEARS,
                    airport: str | None = None, all_airports: bool = False) -> DataFrame:
    """Delay minutes by cause and their share, at one origin (or every origin at once).

    ``airport=None`` picks JFK when it is an origin in any year, else the
    smallest origin; an airport without rows in the range gives no rows.
    """
    rows = in_years(airport_delay_causes, years)
    if not all_airports:
        rows = _select_origin(rows, airport, choices=airport_delay_causes)
    m = merge_years(rows, S.AIRPORT_DELAY_CAUSES, ["origin"], years)
    long = _cause_rows(m, ["origin"])
    total = F.sum("minutes").over(Window.partitionBy("origin"))
    return long.select("origin", "cause_col", "cause", "minutes",
                       X.ratio(F.col("minutes"), total, 100.0).alias("share_pct"))


def delay_cause_trend(airport_delay_causes: DataFrame, years=schema.DEFAULT_YEARS,
                      airport: str | None = None, all_airports: bool = False) -> DataFrame:
    """Stored yearly delay minutes by cause at one origin (or every origin), NULL kept."""
    rows = in_years(airport_delay_causes, years).where(F.col("origin").isNotNull())
    if not all_airports:
        rows = _select_origin(rows, airport, choices=airport_delay_causes)
    long = _cause_rows(rows, ["origin", "year"])
    return long.select("origin", "year", "cause_col", "cause", "minutes")


# Distance bands --------------------------------------------------------------

HAUL_COLUMNS = ["op_carrier", "carrier", "distance_bucket", "n_flights", "avg_arr_delay",
                "avg_distance"]


def _haul_from_merged(m: DataFrame, min_flights: int) -> DataFrame:
    total = F.sum("n_flights").over(Window.partitionBy("op_carrier"))
    out = m.withColumn("carrier_flights", total).where(F.col("carrier_flights") >= min_flights)
    return out.withColumn("carrier", X.carrier_label()).select(*HAUL_COLUMNS)


def haul_mix(distance_carriers: DataFrame, years=schema.DEFAULT_YEARS,
             min_flights: int = 50_000, weighting: str = "weighted") -> DataFrame:
    """Per carrier and distance band, for carriers with enough flights over all bands."""
    _check_non_negative(min_flights=min_flights)
    m = merge_years(distance_carriers, S.DISTANCE_CARRIERS, ["op_carrier", "distance_bucket"],
                    years, weighting)
    return _haul_from_merged(m, min_flights)


def haul_mix_exact(flights: DataFrame, years=schema.DEFAULT_YEARS,
                   min_flights: int = 50_000) -> DataFrame:
    """As haul_mix, with true means over the flights of each carrier and band."""
    _check_non_negative(min_flights=min_flights)
    m = _exact(flights, S.DISTANCE_CARRIERS, ["op_carrier", "distance_bucket"], years)
    return _haul_from_merged(m, min_flights)


# Routes ---------------------------------------------------------------------

ROUTE_COLUMNS = ["origin", "dest", "route", "n_flights", "avg_arr_delay", "pct_delayed",
                 "n_cancelled", "avg_distance", "rank"]


def normalize_origin(text: str | None) -> str:
    """Strip and upper-case an origin typed by a user; empty means every origin."""
    return (text or "").strip().upper()


def _route_measures(m: DataFrame) -> DataFrame:
    return (m.withColumn("route", X.route_label())
            .withColumn("pct_delayed", X.ratio("n_delayed", "n_flights", 100.0)))


def _busiest(m: DataFrame, n: int) -> DataFrame:
    order = [F.col("n_flights").desc(), F.col("origin").asc(), F.col("dest").asc()]
    return top_n(_route_measures(m), order, n).select(*ROUTE_COLUMNS)


def _filter_origin_text(df: DataFrame, origin: str | None) -> DataFrame:
    o = normalize_origin(origin)
    return df.where(F.col("origin") == F.lit(o)) if o else df


def busiest_routes(routes: DataFrame, years=schema.DEFAULT_YEARS, origin: str | None = "",
                   n: int = 20, weighting: str = "weighted") -> DataFrame:
    """Top n directed routes by flights, optionally from one origin, merged over the years."""
    rows = _filter_origin_text(routes, origin)
    m = merge_years(rows, S.ROUTES, ["origin", "dest"], years, weighting)
    return _busiest(m, n)


def busiest_routes_exact(flights: DataFrame, years=schema.DEFAULT_YEARS,
                         origin: str | None = "", n: int = 20) -> DataFrame:
    """As busiest_routes, with true mean arrival delay and distance."""
    rows = _filter_origin_text(flights, origin)
    m = _exact(rows, S.ROUTES, ["origin", "dest"], years)
    return _busiest(m, n)


def busiest_routes_per_origin(routes: DataFrame, years=schema.DEFAULT_YEARS,
                              n: int = 20, weighting: str = "weighted") -> DataFrame:
    """For every origin, its n busiest routes (ties by dest), ranked within the origin."""
    n = _check_n(n)
    m = _route_measures(merge_years(routes, S.ROUTES, ["origin", "dest"], years, weighting))
    out = ranked(m, [F.col("n_flights").desc(), F.col("dest").asc()], partition=["origin"])
    return out.where(F.col("rank") <= n).select(*ROUTE_COLUMNS)


def origin_codes(flights: DataFrame) -> DataFrame:
    """Every origin airport code, all years, in code order."""
    codes = flights.where(F.col("origin").isNotNull()).select("origin").distinct()
    return ranked(codes, [F.col("origin").asc()]).select("origin", "rank")


def destinations(flights: DataFrame, origin: str | None = None) -> DataFrame:
    """Destinations served from one origin (JFK by default, else the smallest origin)."""
    rows = flights.select("origin", "dest")
    rows = _select_origin(rows, origin)
    d = rows.where(F.col("dest").isNotNull()).select("dest").distinct()
    return ranked(d, [F.col("dest").asc()]).select("dest", "rank")


# Carrier risk on a route --------------------------------------------------------

RISK_COLUMNS = ["op_carrier", "carrier", "n_flights", "p_delayed", "p_cancelled",
                "avg_arr_delay", "risk_score"]


def _score_and_rank(m: DataFrame, min_flights, w_delay, w_cancel, w_avg) -> DataFrame:
    m = m.where(F.col("n_flights") >= F.lit(min_flights))
    m = (m.withColumn("p_delayed", X.ratio("n_delayed", "n_with_delay_data"))
         .withColumn("p_cancelled", X.ratio("n_cancelled", "n_flights"))
         .withColumn("risk_score", X.risk_score("p_delayed", "p_cancelled", "avg_arr_delay",
                                                w_delay, w_cancel, w_avg))
         .withColumn("carrier", X.carrier_label()))
    order = [F.col("risk_score").asc_nulls_last(), F.col("op_carrier").asc()]
    return ranked(m, order, partition=["origin", "dest"])


def _risk_ranked(route_carrier_stats: DataFrame, years, origin, dest, min_flights,
                 w_delay, w_cancel, w_avg, all_routes, weighting="weighted") -> DataFrame:
    _check_non_negative(min_flights=min_flights, w_delay=w_delay, w_cancel=w_cancel,
                        w_avg=w_avg)
    check_years(years)
    rows = route_carrier_stats
    if not all_routes:
        rows = _select_route(rows, origin, dest)
    m = merge_years(rows, S.ROUTE_CARRIER_STATS, ["origin", "dest", "op_carrier"], years,
                    weighting)
    return _score_and_rank(m, min_flights, w_delay, w_cancel, w_avg)


def route_risk_exact(flights: DataFrame, years=schema.DEFAULT_YEARS, min_flights: int = 50,
                     w_delay: float = 1.0, w_cancel: float = 2.0,
                     w_avg: float = 0.5) -> DataFrame:
    """Carrier risk ranking of every route, with the true mean arrival delay of its flights.

    Counts and rates are those of route_risk; only the mean delay differs, being
    the mean over all the carrier's flights on the route with an arrival delay
    rather than a weighted mean of yearly means.
    """
    _check_non_negative(min_flights=min_flights, w_delay=w_delay, w_cancel=w_cancel,
                        w_avg=w_avg)
    m = _exact(flights, S.ROUTE_CARRIER_STATS, ["origin", "dest", "op_carrier"], years)
    out = _score_and_rank(m, min_flights, w_delay, w_cancel, w_avg)
    return out.select("origin", "dest", *RISK_COLUMNS, "rank")


def route_risk(route_carrier_stats: DataFrame, years=schema.DEFAULT_YEARS,
               origin: str | None = None, dest: str | None = None, min_flights: int = 50,
               w_delay: float = 1.0, w_cancel: float = 2.0, w_avg: float = 0.5,
               all_routes: bool = False, weighting: str = "weighted") -> DataFrame:
    """Carriers on a directed route ranked by risk score, lowest first.

    ``all_routes=True`` ranks every route at once (rank restarts per route);
    otherwise one route is chosen, with JFK -> LAX style defaults.
    """
    out = _risk_ranked(route_carrier_stats, years, origin, dest, min_flights, w_delay,
                       w_cancel, w_avg, all_routes, weighting)
    cols = (["origin", "dest"] if all_routes else []) + RISK_COLUMNS + ["rank"]
    return out.select(*cols)


def recommendation_text(years, origin="origin", dest="dest") -> Column:
    """The one-line summary of a recommended carrier, numbers written like Python's format."""
    lo, hi = check_years(years)
    return F.concat(
        F.lit("Recommendation for "), F.col(origin), F.lit(" -> "), F.col(dest),
        F.lit(f" ({lo}-{hi}): "), F.col("carrier"), F.lit(" - "),
        X.fixed_text(F.lit(100.0) * F.col("p_delayed"), 1), F.lit("% of flights delayed, "),
        X.fixed_text(F.lit(100.0) * F.col("p_cancelled"), 2), F.lit("% cancelled, avg delay "),
        X.fixed_text(F.col("avg_arr_delay"), 1), F.lit(" min ("),
        F.col("n_flights").cast("string"), F.lit(" flights in sample)"))


def recommend(route_carrier_stats: DataFrame, years=schema.DEFAULT_YEARS,
              origin: str | None = None, dest: str | None = None, min_flights: int = 50,
              w_delay: float = 1.0, w_cancel: float = 2.0, w_avg: float = 0.5,
              all_routes: bool = False, weighting: str = "weighted") -> DataFrame:
    """The rank-1 carrier of route_risk with its summary line; no row when none qualifies.

    A carrier whose score is NULL is still returned when it is the only one.
    """
    ranked_rows = _risk_ranked(route_carrier_stats, years, origin, dest, min_flights,
                               w_delay, w_cancel, w_avg, all_routes, weighting)
    best = ranked_rows.where(F.col("rank") == 1).withColumn("text", recommendation_text(years))
    cols = (["origin", "dest"] if all_routes else []) + RISK_COLUMNS + ["text"]
    return best.select(*cols)


def route_risk_display(route_carrier_stats: DataFrame, years=schema.DEFAULT_YEARS,
                       origin: str | None = None, dest: str | None = None,
                       min_flights: int = 50, w_delay: float = 1.0, w_cancel: float = 2.0,
                       w_avg: float = 0.5, weighting: str = "weighted") -> DataFrame:
    """The route's risk table as shown: percentages and rounded values, ranked unrounded."""
    r = route_risk(route_carrier_stats, years, origin, dest, min_flights, w_delay, w_cancel,
                   w_avg, weighting=weighting)
    return r.select(
        "carrier", "n_flights",
        X.round_display(F.lit(100.0) * F.col("p_delayed"), 1).alias("pct_delayed"),
        X.round_display(F.lit(100.0) * F.col("p_cancelled"), 2).alias("pct_cancelled"),
        X.round_display("avg_arr_delay", 3).alias("avg_delay"),
        X.round_display("risk_score", 3).alias("risk_score"),
        "rank")


# Fact-table profiles ------------------------------------------------------------

def delay_threshold_counts(flights: DataFrame,
                           threshold: float = schema.DELAY_THRESHOLD_MIN) -> DataFrame:
    """Per year: flights delayed, not delayed, and without arrival data, at a threshold."""
    a = F.col("arr_delay")
    t = F.lit(float(threshold))
    return flights.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(a >= t).alias("n_delayed"),
        F.count_if(a < t).alias("n_not_delayed"),
        F.count_if(a.isNull()).alias("n_no_delay_data"))


def distance_band_values(flights: DataFrame) -> DataFrame:
    """Every distinct distance (NULL included) with its band and flight count."""
    return (flights.groupBy("distance").agg(F.count(F.lit(1)).alias("n_flights"))
            .select("distance", X.distance_band().alias("distance_bucket"), "n_flights"))


def flight_calendar(flights: DataFrame) -> DataFrame:
    """Per flight date: month and weekday numbers and names, and the number of flights."""
    days = (flights.where(F.col("fl_date").isNotNull())
            .groupBy("fl_date").agg(F.count(F.lit(1)).alias("n_flights")))
    return days.select(
        "fl_date", F.month("fl_date").alias("month"), X.month_name(F.month("fl_date")).alias(
            "month_name"),
        F.dayofweek("fl_date").alias("day_of_week"),
        X.weekday_name(F.dayofweek("fl_date")).alias("day"), "n_flights")
