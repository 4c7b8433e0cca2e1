"""Journeys with a change of plane: connections that break, and the best airport to change at."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.operators import analyses
from tarmac.session import scratch_path

SHORTEST_LAYOVER, LONGEST_LAYOVER = 45, 180
#: Parts that the legs through one airport are split into, so that a hub's legs spread over tasks.
HUB_PARTS = 16


def clock_minutes(time: Column | str) -> Column:
    """Minutes after midnight of a clock time written hhmm."""
    t = F.col(time) if isinstance(time, str) else time
    hours = F.floor(t / 100)
    return 60 * hours + (t - 100 * hours)


def known(column: str) -> Column:
    """Whether a number is neither NULL nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def missed_connections(flights: DataFrame, shortest: int = SHORTEST_LAYOVER,
                       longest: int = LONGEST_LAYOVER) -> DataFrame:
    """Per airport and carrier: scheduled same-day connections, and how many broke.

    A connection is an arriving and a departing flight of one carrier and date whose schedule
    leaves ``shortest`` to ``longest`` minutes between them, and that don't lead straight back.  It
    is missed when the first flight arrives after the second has left.  Cancelled flights, those
    that land the next day and those without the times or delays needed take no part; repeated
    rows count each time.

    Departures are dealt into spans of ``longest`` minutes, and an arrival meets only the one or
    two spans in which its connections leave, not the whole day of a hub.
    """
    if not 0 <= shortest <= longest or longest == 0:
        raise ValueError(f"layover limits out of order: {shortest}, {longest}")
    flown = (flights.where(F.coalesce(F.col("cancelled") != 1, F.lit(True)) & known("crs_dep_time"))
             .withColumn("leaves", clock_minutes("crs_dep_time")))
    span = F.lit(float(longest))
    lands = clock_minutes("crs_arr_time")
    arriving = (flown.where(known("crs_arr_time") & known("arr_delay") & F.col("origin").isNotNull()
                            & (F.col("crs_arr_time") >= F.col("crs_dep_time")))
                .select("fl_date", "op_carrier", F.col("dest").alias("airport"), F.col("origin").alias("from"),
                        lands.alias("lands"), "arr_delay",
                        F.explode(F.sequence(F.floor((lands + shortest) / span),
                                             F.floor((lands + longest) / span))).alias("span")))
    leaving = (flown.where(known("dep_delay") & F.col("dest").isNotNull())
               .select("fl_date", "op_carrier", F.col("origin").alias("airport"), F.col("dest").alias("to"),
                       "leaves", "dep_delay", F.floor(F.col("leaves") / span).alias("span")))
    layover = F.col("leaves") - F.col("lands")
    pairs = (arriving.join(leaving, ["fl_date", "op_carrier", "airport", "span"])
             .where(layover.between(shortest, longest) & (F.col("to") != F.col("from"))))
    return (pairs.groupBy("airport", "op_carrier")
            .agg(F.count("*").alias("n_connections"),
                 F.count_if(layover + F.col("dep_delay") - F.col("arr_delay") < 0).alias("n_missed"))
            .withColumn("pct_missed", 100.0 * F.col("n_missed") / F.col("n_connections")))


def one_stop_recommendations(route_carrier_stats: DataFrame) -> DataFrame:
    """The best change airport and carriers for every two airports without a recommended direct carrier.

    Every leg is flown by the carrier recommended for its route; legs without a risk score are left
    out.  The change with the lowest summed risk wins, ties by airport code.

    Legs into an airport are split by where they come from, and each part meets all legs out of it,
    of which there is at most one for each airport.  So the many pairs through a hub are made in
    many tasks, and combined there before they are shuffled.
    """
    best = analyses.route_risk(route_carrier_stats, all_routes=True)
    legs = (best.where((F.col("rank") == 1) & F.col("risk_score").isNotNull() & (F.col("origin") != F.col("dest")))
            .select("origin", "dest", "op_carrier", "risk_score"))
    first = legs.select("origin", F.col("dest").alias("via"), F.col("op_carrier").alias("first_carrier"),
                        F.col("risk_score").alias("first_risk"),
                        F.pmod(F.xxhash64("origin"), F.lit(HUB_PARTS)).cast("int").alias("part"))
    second = legs.select(F.col("origin").alias("via"), "dest", F.col("op_carrier").alias("second_carrier"),
                         F.col("risk_score").alias("second_risk"),
                         F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1))).alias("part"))
    change = F.struct((F.col("first_risk") + F.col("second_risk")).alias("risk_score"), "via",
                      "first_carrier", "second_carrier")
    trips = (first.join(second, ["via", "part"]).where("origin != dest").groupBy("origin", "dest")
             .agg(F.min(change).alias("best"), F.count("*").alias("n_vias")))
    return (trips.join(legs, ["origin", "dest"], "left_anti")
            .select("origin", "dest", "best.via", "best.first_carrier", "best.second_carrier",
                    "best.risk_score", "n_vias"))


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin with most rows, ties by code (None if there is none)."""
    row = (flights.where(F.col("origin").isNotNull()).groupBy("origin").count()
           .orderBy(F.desc("count"), "origin").first())
    return None if row is None else row["origin"]


def earliest_arrivals(flights: DataFrame, start: str | None = None, shortest: int = SHORTEST_LAYOVER) -> DataFrame:
    """Per day and airport: the earliest arrival from ``start`` by any chain of flights as flown.

    A trip changes planes in no less than ``shortest`` minutes and stays within one flight date.
    ``arrival_min`` counts minutes from that date's midnight, and ``n_flights`` is the fewest flights
    of a trip that lands then.  ``start`` defaults to the busiest origin.  Cancelled flights and those
    without the times or delays needed take no part.

    Each round adds one flight to the trips: only airports reached earlier in the last round are
    joined with the flights that leave them.  The rounds end when no arrival gets earlier.  Every
    round is written to the shared checkpoint folder, so a lost executor repeats one round at most.
    """
    spark = flights.sparkSession
    start = busiest_origin(flights) if start is None else start
    lands = (clock_minutes("crs_arr_time") + F.col("arr_delay")
             + F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0))
    usable = F.coalesce(F.col("cancelled") != 1, F.lit(True)) & F.col("fl_date").isNotNull()
    for c in ("crs_dep_time", "crs_arr_time", "dep_delay", "arr_delay"):
        usable &= known(c)
    folder = scratch_path(spark, "earliest-arrivals")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    legs = save(flights.where(usable & F.col("origin").isNotNull() & (F.col("dest") != F.lit(start)))
                .groupBy("fl_date", "origin", "dest",
                         (clock_minutes("crs_dep_time") + F.col("dep_delay")).alias("leaves"))
                .agg(F.min(lands).alias("lands")), "legs")
    landed = F.min("lands").alias("arrival_min")
    best = save(legs.where(F.col("origin") == F.lit(start)).groupBy("fl_date", F.col("dest").alias("airport"))
                .agg(landed).withColumn("n_flights", F.lit(1)), "round-1")
    n = 1
    while not (latest := best.where(F.col("n_flights") == n)).isEmpty():
        n += 1
        onward = (latest.select("fl_date", F.col("airport").alias("origin"), "arrival_min")
                  .join(legs, ["fl_date", "origin"]).where(F.col("leaves") >= F.col("arrival_min") + shortest)
                  .groupBy("fl_date", F.col("dest").alias("airport")).agg(landed)
                  .withColumn("n_flights", F.lit(n)))
        trip = F.min(F.struct("arrival_min", "n_flights")).alias("trip")
        best = save(best.unionByName(onward).groupBy("fl_date", "airport").agg(trip)
                    .select("fl_date", "airport", "trip.*"), f"round-{n}")
    return best
