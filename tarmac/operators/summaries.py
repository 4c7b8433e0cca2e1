"""The eight per-year summary tables of the flight fact table.

Each summary is declared as grouping keys plus measures, and is computed as a
single hash aggregate (partial aggregation on the map side, then a shuffle on
the keys).  Because every key is a low-cardinality dimension (carrier,
airport, route, calendar, band, year), the output size depends on the key
space and not on the number of flights, and partial aggregation absorbs hot
keys such as a hub airport before anything is shuffled.

Measures are also expressible as additive state (sums and non-NULL counts), so
several summaries can be rolled up from one shared fine-grained base, and year
ranges can be merged exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tarmac import schema
from tarmac.functions import expressions as X


@dataclass(frozen=True)
class Measure:
    """One output column of a summary.

    kind is one of: rows (all rows), nonnull (non-NULL values of column),
    mean (mean of non-NULL values), total (sum of non-NULL values, NULL when
    none), delayed (rows at or above the delay threshold, NULL when no row has
    an arrival delay), cancelled (sum of the 0/1 cancelled flag; a flag that is
    NaN or infinite does not count as a cancellation).
    """

    name: str
    kind: str
    column: str | None = None

    def direct(self, threshold: float) -> Column:
        """Aggregate expression over fact rows."""
        c = self.column
        if self.kind == "rows":
            return F.count(F.lit(1)).alias(self.name)
        if self.kind == "nonnull":
            return F.count(F.col(c)).alias(self.name)
        if self.kind == "mean":
            return F.avg(F.col(c)).alias(self.name)
        if self.kind == "total":
            return F.sum(F.col(c)).alias(self.name)
        if self.kind == "delayed":
            return F.sum(X.is_delayed(c, threshold)).alias(self.name)
        if self.kind == "cancelled":
            return F.sum(X.finite_or_zero(c)).cast("long").alias(self.name)
        raise ValueError(f"unknown measure kind {self.kind!r}")

    def states(self, threshold: float) -> dict[str, Column]:
        """Additive partial state of this measure, as aggregates over fact rows."""
        c = self.column
        if self.kind == "rows":
            return {"st_rows": F.count(F.lit(1))}
        if self.kind == "nonnull":
            return {f"st_cnt_{c}": F.count(F.col(c))}
        if self.kind == "mean":
            return {f"st_cnt_{c}": F.count(F.col(c)), f"st_sum_{c}": F.sum(F.col(c))}
        if self.kind == "total":
            return {f"st_sum_{c}": F.sum(F.col(c))}
        if self.kind == "delayed":
            return {f"st_delayed_{c}": F.sum(X.is_delayed(c, threshold))}
        if self.kind == "cancelled":
            return {f"st_sum_{c}": F.sum(X.finite_or_zero(c))}
        raise ValueError(f"unknown measure kind {self.kind!r}")

    def merge_states(self) -> dict[str, Column]:
        """Aggregates that combine state columns of finer groups."""
        return {k: F.sum(F.col(k)) for k in self.states(schema.DELAY_THRESHOLD_MIN)}

    def finish(self) -> Column:
        """Final measure value from (combined) state columns."""
        c = self.column
        if self.kind == "rows":
            return F.col("st_rows").alias(self.name)
        if self.kind == "nonnull":
            return F.col(f"st_cnt_{c}").alias(self.name)
        if self.kind == "mean":
            return F.try_divide(F.col(f"st_sum_{c}"), F.col(f"st_cnt_{c}")).alias(self.name)
        if self.kind == "total":
            return F.col(f"st_sum_{c}").alias(self.name)
        if self.kind == "delayed":
            return F.col(f"st_delayed_{c}").alias(self.name)
        if self.kind == "cancelled":
            return F.col(f"st_sum_{c}").cast("long").alias(self.name)
        raise ValueError(f"unknown measure kind {self.kind!r}")


ROWS = Measure("n_flights", "rows")
WITH_DELAY_DATA = Measure("n_with_delay_data", "nonnull", "arr_delay")
AVG_DEP_DELAY = Measure("avg_dep_delay", "mean", "dep_delay")
AVG_ARR_DELAY = Measure("avg_arr_delay", "mean", "arr_delay")
DELAYED = Measure("n_delayed", "delayed", "arr_delay")
CANCELLED = Measure("n_cancelled", "cancelled", "cancelled")
AVG_TAXI_OUT = Measure("avg_taxi_out", "mean", "taxi_out")
AVG_TAXI_IN = Measure("avg_taxi_in", "mean", "taxi_in")
AVG_DISTANCE = Measure("avg_distance", "mean", "distance")
CAUSE_TOTALS = tuple(Measure(s, "total", c) for c, s, _ in schema.DELAY_CAUSES)


@dataclass(frozen=True)
class Summary:
    """A per-year summary: grouping keys (always including year) and measures.

    weight names the count that weighs this summary's yearly means when years
    are merged; it is declared, never guessed from column names.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    weight: str | None = None
    cancelled_only: bool = False

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    @property
    def columns(self) -> list[str]:
        return list(self.keys) + self.measure_names

    @property
    def state_columns(self) -> list[str]:
        """Sum and non-NULL count behind each mean, kept on request for exact merges."""
        cols: list[str] = []
        for m in self.measures:
            if m.kind == "mean":
                cols += [f"st_sum_{m.column}", f"st_cnt_{m.column}"]
        return list(dict.fromkeys(cols))

    def schema_with(self, with_state: bool = False) -> T.StructType:
        """Column types of the stored summary, in column order (state columns last)."""
        fields = [T.StructField(k, KEY_TYPES[k], True) for k in self.keys]
        for m in self.measures:
            t = T.DoubleType() if m.kind in ("mean", "total") else T.LongType()
            fields.append(T.StructField(m.name, t, True))
        if with_state:
            for c in self.state_columns:
                t = T.DoubleType() if c.startswith("st_sum_") else T.LongType()
                fields.append(T.StructField(c, t, True))
        return T.StructType(fields)

    @property
    def schema(self) -> T.StructType:
        return self.schema_with(False)


KEY_TYPES = {
    "year": T.IntegerType(), "month": T.IntegerType(), "day_of_week": T.IntegerType(),
    "op_carrier": T.StringType(), "origin": T.StringType(), "dest": T.StringType(),
    "cancellation_code": T.StringType(), "distance_bucket": T.StringType(),
}


# Keys computed from fact columns rather than read directly.
DERIVED_KEYS = ("month", "day_of_week", "distance_bucket")


def derived_key(name: str) -> Column:
    if name == "month":
        return F.month("fl_date")
    if name == "day_of_week":
        return F.dayofweek("fl_date")
    if name == "distance_bucket":
        return X.distance_band("distance")
    raise KeyError(name)


CARRIER_DELAYS = Summary(
    "carrier_delays", ("op_carrier", "year"),
    (ROWS, WITH_DELAY_DATA, AVG_DEP_DELAY, AVG_ARR_DELAY, DELAYED, CANCELLED),
    weight="n_with_delay_data")
CANCELLATIONS_TIME = Summary(
    "cancellations_time", ("year", "month", "day_of_week"), (ROWS, CANCELLED))
CANCELLATION_CAUSES = Summary(
    "cancellation_causes", ("year", "cancellation_code"),
    (Measure("n_cancelled", "rows"),), cancelled_only=True)
AIRPORT_TAXI_OUT = Summary(
    "airport_taxi_out", ("origin", "year"), (ROWS, AVG_TAXI_OUT, AVG_TAXI_IN),
    weight="n_flights")
AIRPORT_DELAY_CAUSES = Summary(
    "airport_delay_causes", ("origin", "year"), (ROWS,) + CAUSE_TOTALS)
DISTANCE_CARRIERS = Summary(
    "distance_carriers", ("op_carrier", "distance_bucket", "year"),
    (ROWS, AVG_ARR_DELAY, AVG_DISTANCE), weight="n_flights")
ROUTES = Summary(
    "routes", ("origin", "dest", "year"),
    (ROWS, AVG_ARR_DELAY, DELAYED, CANCELLED, AVG_DISTANCE), weight="n_flights")
ROUTE_CARRIER_STATS = Summary(
    "route_carrier_stats", ("origin", "dest", "op_carrier", "year"),
    (ROWS, WITH_DELAY_DATA, AVG_ARR_DELAY, DELAYED, CANCELLED),
    weight="n_with_delay_data")

SUMMARIES: dict[str, Summary] = {s.name: s for s in (
    CARRIER_DELAYS, CANCELLATIONS_TIME, CANCELLATION_CAUSES, AIRPORT_TAXI_OUT,
    AIRPORT_DELAY_CAUSES, DISTANCE_CARRIERS, ROUTES, ROUTE_CARRIER_STATS)}


def _with_keys(flights: DataFrame, keys) -> DataFrame:
    derived = {k: derived_key(k) for k in keys if k in DERIVED_KEYS}
    return flights.withColumns(derived) if derived else flights


def _rows_of(flights: DataFrame, summary: Summary) -> DataFrame:
    if summary.cancelled_only:
        return flights.where(F.col("cancelled") == 1)
    return flights


def aggregate(flights: DataFrame, summary: Summary, keys=None,
              threshold: float = schema.DELAY_THRESHOLD_MIN,
              with_state: bool = False) -> DataFrame:
    """The summary's measures over fact rows, grouped by ``keys``.

    With the default keys this is the stored per-year summary; with keys that
    leave out ``year`` it gives true means over all rows of each group.
    ``with_state`` also keeps the sum and non-NULL count behind each mean.
    """
    keys = list(summary.keys if keys is None else keys)
    rows = _with_keys(_rows_of(flights, summary), keys)
    aggs = [m.direct(threshold) for m in summary.measures]
    state = summary.state_columns if with_state else []
    for c in state:
        col = c.split("_", 2)[2]
        aggs.append((F.sum(col) if c.startswith("st_sum_") else F.count(col)).alias(c))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *summary.measure_names, *state)


def summarize(flights: DataFrame, name: str,
              threshold: float = schema.DELAY_THRESHOLD_MIN,
              with_state: bool = False) -> DataFrame:
    """The stored per-year summary ``name`` computed from the fact table.

    ``with_state`` keeps, next to each mean, its sum and non-NULL count, so
    that years can later be merged into true means (``weighting="exact"``).
    """
    return aggregate(flights, SUMMARIES[name], threshold=threshold, with_state=with_state)


# Shared bases: a fine-grained additive state from which several summaries roll
# up.  Base "legs" feeds every summary keyed by carrier, airport, route or band;
# base "calendar" feeds the two calendar/cancellation summaries.
LEG_KEYS = ("year", "origin", "dest", "op_carrier", "distance_bucket")
CALENDAR_KEYS = ("year", "month", "day_of_week", "cancelled", "cancellation_code")
LEG_SUMMARIES = ("carrier_delays", "airport_taxi_out", "airport_delay_causes",
                 "distance_carriers", "routes", "route_carrier_stats")
CALENDAR_SUMMARIES = ("cancellations_time", "cancellation_causes")


def _state_aggs(names, threshold) -> dict[str, Column]:
    aggs: dict[str, Column] = {}
    for n in names:
        s = SUMMARIES[n]
        for m in s.measures:
            if s.cancelled_only:
                continue
            aggs.update(m.states(threshold))
    aggs.setdefault("st_rows", F.count(F.lit(1)))
    return aggs


def base_table(flights: DataFrame, base: str,
               threshold: float = schema.DELAY_THRESHOLD_MIN) -> DataFrame:
    """Additive state grouped by the keys of a shared base ("legs" or "calendar")."""
    keys, names = ((LEG_KEYS, LEG_SUMMARIES) if base == "legs"
                   else (CALENDAR_KEYS, CALENDAR_SUMMARIES))
    aggs = _state_aggs(names, threshold)
    rows = _with_keys(flights, keys)
    return rows.groupBy(*keys).agg(*[c.alias(k) for k, c in aggs.items()])


def rollup_from_base(base: DataFrame, name: str, with_state: bool = False) -> DataFrame:
    """One summary computed from a shared base table instead of the fact rows."""
    s = SUMMARIES[name]
    if s.cancelled_only:
        out = (base.where(F.col("cancelled") == 1)
               .groupBy(*s.keys).agg(F.sum("st_rows").alias("n_cancelled")))
        return out.select(*s.columns)
    merges: dict[str, Column] = {}
    for m in s.measures:
        merges.update(m.merge_states())
    out = base.groupBy(*s.keys).agg(*[c.alias(k) for k, c in merges.items()])
    state = s.state_columns if with_state else []
    return out.select(*s.keys, *[m.finish() for m in s.measures], *state)
