"""Fair comparisons of delays: a carrier against its peers, and a route against its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tarmac.operators.analyses import ranked
from tarmac.operators.connections import known

MIN_SIDE_FLIGHTS, MIN_SIDE_MONTHS = 50, 6
#: Relative difference below which two gains count as equal.
GAIN_TOLERANCE = 1e-9


def _monthly(flights: DataFrame, *keys: str) -> DataFrame:
    """Known arrival delays counted, summed and spread per key and calendar month."""
    rows = flights.where(known("arr_delay") & F.col("fl_date").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return (rows.groupBy(*keys, F.trunc("fl_date", "month").alias("month"))
            .agg(F.count("*").alias("n"), F.sum("arr_delay").alias("total"),
                 F.var_pop("arr_delay").alias("spread"),
                 F.min("arr_delay").alias("least"), F.max("arr_delay").alias("most")))


def carrier_delay_vs_peers(flights: DataFrame) -> DataFrame:
    """Carriers by how much later they arrive than others on the same routes in the same months.

    The peers of a flight are all other carriers' flights on its directed route in its month.  Flights
    without peers count in ``n_flights`` only, so a carrier isn't judged by routes it has to itself.
    """
    ours = _monthly(flights, "op_carrier", "origin", "dest")
    everyone = Window.partitionBy("origin", "dest", "month")
    n_peers = F.sum("n").over(everyone) - F.col("n")
    peers = (ours.withColumn("peer_delay", F.try_divide(F.sum("total").over(everyone) - F.col("total"), n_peers))
             .withColumn("n_compared", F.when(F.col("peer_delay").isNotNull(), F.col("n"))))
    merged = (peers.groupBy("op_carrier")
              .agg(F.sum("n").alias("n_flights"), F.sum("n_compared").alias("n_compared"),
                   (F.sum(F.when(F.col("n_compared").isNotNull(), F.col("total"))) / F.sum("n_compared"))
                   .alias("avg_arr_delay"),
                   (F.sum(F.col("peer_delay") * F.col("n_compared")) / F.sum("n_compared")).alias("avg_peer_delay"))
              .where("n_compared > 0")
              .withColumn("extra_delay", F.col("avg_arr_delay") - F.col("avg_peer_delay")))
    return ranked(merged, [F.col("extra_delay").desc(), F.col("op_carrier").asc()])


def route_delay_shifts(flights: DataFrame, min_flights: int = MIN_SIDE_FLIGHTS,
                       min_months: int = MIN_SIDE_MONTHS) -> DataFrame:
    """Per directed route, the month from which its arrival delays differ most from those before.

    Each month with flights is a possible split if both sides have ``min_flights`` flights and
    ``min_months`` months with flights.  The split that explains most of the delays' variance wins;
    of equal ones the earliest.  Routes without a possible split, or whose delays are all equal, have
    no row.

    The flights are read once into a row per route and month; running sums over these rows give both
    sides of every split.
    """
    months = _monthly(flights, "origin", "dest")
    route = Window.partitionBy("origin", "dest")
    before = route.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n_all, total_all = F.sum("n").over(route), F.sum("total").over(route)
    off_mean = F.col("total") / F.col("n") - F.col("avg_all")
    splits = (months.select("*", F.sum("n").over(before).alias("n_before"),
                            F.sum("total").over(before).alias("total_before"),
                            F.count("*").over(before).alias("months_before"),
                            F.count("*").over(route).alias("months_all"), n_all.alias("n_all"),
                            total_all.alias("total_all"), (total_all / n_all).alias("avg_all"),
                            (F.min("least").over(route) < F.max("most").over(route)).alias("differ"))
              .withColumn("squares", F.sum(F.col("n") * (F.col("spread") + off_mean * off_mean)).over(route))
              .where(F.col("differ") & (F.col("n_before") >= min_flights) & (F.col("months_before") >= min_months)
                     & (F.col("n_all") - F.col("n_before") >= min_flights)
                     & (F.col("months_all") - F.col("months_before") >= min_months))
              .withColumn("n_after", F.col("n_all") - F.col("n_before"))
              .withColumn("avg_before", F.col("total_before") / F.col("n_before"))
              .withColumn("avg_after", (F.col("total_all") - F.col("total_before")) / F.col("n_after")))
    step = F.col("avg_after") - F.col("avg_before")
    gains = (splits.withColumn("gain", F.col("n_before") * F.col("n_after") / F.col("n_all") * step * step)
             .withColumn("best", F.max("gain").over(route))
             .where(F.col("gain") >= F.col("best") * (1 - GAIN_TOLERANCE)))
    first = F.min(F.struct("month", "n_before", "n_after", "avg_before", "avg_after",
                           (F.col("gain") / F.col("squares")).alias("share_explained")))
    return (gains.groupBy("origin", "dest").agg(first.alias("s"))
            .select("origin", "dest", F.col("s.month").alias("shift_month"), "s.n_before", "s.n_after",
                    "s.avg_before", "s.avg_after", "s.share_explained"))
