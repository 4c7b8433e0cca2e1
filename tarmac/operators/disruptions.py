"""What cancellations cost travellers: how long they waited, and the days an airport was disrupted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tarmac.operators.connections import clock_minutes, known

MIN_CANCELLED, MIN_SHARE = 2, 0.1


def waits_after_cancellation(flights: DataFrame) -> DataFrame:
    """Per directed route: how long after a cancelled flight the next one left.

    A cancelled flight counts from its scheduled departure.  The next flight is the first on the same
    route that really left later, on whatever date: once with any carrier, once with the same.
    Flights that lack a value needed for their moment are left out; repeated rows count each time.

    Flights are first counted by route, carrier and minute, so the rows sorted for one route are
    bounded by the calendar and not by the number of flights.
    """
    lost = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    midnight = F.unix_date("fl_date") * 1440.0
    moments = (flights
               .where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("fl_date").isNotNull()
                      & known("crs_dep_time") & (lost | known("dep_delay")))
               .select("origin", "dest", "op_carrier", lost.alias("lost"),
                       (midnight + clock_minutes("crs_dep_time")
                        + F.when(lost, 0.0).otherwise(F.col("dep_delay"))).alias("moment"))
               .groupBy("origin", "dest", "op_carrier", "lost", "moment").count())

    def wait(*keys: str) -> Column:
        # From the latest moment back, cancelled flights before those that left at the same moment.
        seen = (Window.partitionBy(*keys).orderBy(F.col("moment").desc(), F.col("lost").desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return F.min(F.when(~F.col("lost"), F.col("moment"))).over(seen) - F.col("moment")

    waits = (moments.withColumn("wait", wait("origin", "dest"))
             .withColumn("wait_own", F.when(F.col("op_carrier").isNotNull(), wait("origin", "dest", "op_carrier")))
             .where("lost"))

    def followed(column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col("count"))), F.lit(0))

    def mean(column: str) -> Column:
        return F.try_divide(F.sum(F.col(column) * F.col("count")), followed(column))
    return (waits.groupBy("origin", "dest")
            .agg(F.sum("count").alias("n_cancelled"),
                 followed("wait").alias("n_next"), mean("wait").alias("avg_wait"),
                 followed("wait_own").alias("n_next_own"), mean("wait_own").alias("avg_wait_own")))


def airport_disruptions(flights: DataFrame, min_cancelled: int = MIN_CANCELLED,
                        min_share: float = MIN_SHARE) -> DataFrame:
    """Runs of consecutive days on which an airport lost many of its departures.

    A day is bad when at least ``min_cancelled`` departures, and at least ``min_share`` of them, were
    cancelled.  ``main_cause`` is the most frequent cancellation code of the run, ties by code.

    Everything after the first count works on one row per airport, day and code.
    """
    if min_cancelled < 1 or not 0 <= min_share <= 1:
        raise ValueError(f"limits of a bad day out of range: {min_cancelled}, {min_share}")
    lost = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    days = (flights.where(F.col("origin").isNotNull() & F.col("fl_date").isNotNull())
            .groupBy("origin", "fl_date", F.when(lost, F.col("cancellation_code")).alias("cause"))
            .agg(F.count("*").alias("n_flights"), F.count_if(lost).alias("n_cancelled")))
    day = Window.partitionBy("origin", "fl_date")
    total, total_lost = F.sum("n_flights").over(day), F.sum("n_cancelled").over(day)
    bad = (days.withColumn("bad", (total_lost >= min_cancelled) & (total_lost / total >= min_share))
           .where("bad"))
    # Consecutive dates less their place in the order of bad days give the same number.
    run = F.unix_date("fl_date") - F.dense_rank().over(Window.partitionBy("origin").orderBy("fl_date"))
    by_cause = (bad.withColumn("run", run).groupBy("origin", "run", "cause")
                .agg(F.min("fl_date").alias("first_date"), F.max("fl_date").alias("last_date"),
                     F.sum("n_flights").alias("n_flights"), F.sum("n_cancelled").alias("n_cancelled")))
    most_frequent = F.min(F.when(F.col("cause").isNotNull(), F.struct(-F.col("n_cancelled"), "cause")))
    return (by_cause.groupBy("origin", "run")
            .agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.sum("n_flights").alias("n_flights"), F.sum("n_cancelled").alias("n_cancelled"),
                 most_frequent.alias("top"))
            .select("origin", "first_date", "last_date",
                    (F.datediff("last_date", "first_date") + 1).cast("long").alias("n_days"),
                    "n_flights", "n_cancelled", F.col("top.cause").alias("main_cause")))
