"""Named jobs over a folder of tables, each a function of (spark, data_dir).

``data_dir`` holds one Parquet dataset per table (``flights.parquet``,
``raw_files.parquet``, ...).  Every job reads what it needs and returns a lazy
DataFrame with its documented columns, using the default parameters of the
analysis it runs; call the operator functions directly for other parameters.
The summaries are computed from the fact table inside the same plan, so each
job scans only the columns it uses, with the year filter pushed to the scan.

Defaults: years 2009-2018; the default airport is JFK when it is an origin,
else the smallest origin code; the default route runs from that airport to LAX
when LAX is served from it, else to its smallest destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import analyses as A, audits, comparisons, connections, disruptions
from tarmac.operators import summaries as S
from tarmac.sources import landing, warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return S.summarize(flights(spark, data_dir), name)


# The eight per-year summaries ------------------------------------------------------

def carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year: flights, arrival data rows, mean delays, delayed and cancelled."""
    return _summary(spark, data_dir, "carrier_delays")


def cancellations_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, month and weekday of the flight date: flights and cancellations."""
    return _summary(spark, data_dir, "cancellations_time")


def cancellation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and cancellation code: cancelled flights."""
    return _summary(spark, data_dir, "cancellation_causes")


def airport_taxi_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and year: flights and mean taxi-out and taxi-in minutes."""
    return _summary(spark, data_dir, "airport_taxi_out")


def airport_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and year: flights and delay minutes by cause."""
    return _summary(spark, data_dir, "airport_delay_causes")


def distance_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, distance band and year: flights, mean arrival delay and distance."""
    return _summary(spark, data_dir, "distance_carriers")


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route and year: flights, delay, delayed, cancelled, distance."""
    return _summary(spark, data_dir, "routes")


def route_carrier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route, carrier and year: flights and punctuality counts."""
    return _summary(spark, data_dir, "route_carrier_stats")


# Analyses ---------------------------------------------------------------------

def carrier_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers with 50,000+ flights in 2009-2018, worst mean arrival delay first."""
    return A.carrier_ranking(carrier_delays(spark, data_dir))


def carrier_delayed_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same carriers, highest share of flights 15+ minutes late first."""
    return A.carrier_ranking(carrier_delays(spark, data_dir), by="pct_delayed")


def carrier_delay_ranking_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier ranking by mean arrival delay with true means over the flights."""
    return A.carrier_ranking_exact(flights(spark, data_dir))


def carrier_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean arrival delay of AA, DL, UA and WN, one row per carrier and year."""
    return A.carrier_trend(carrier_delays(spark, data_dir))


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flights cancelled per calendar month over 2009-2018."""
    return A.cancellations_by_month(cancellations_time(spark, data_dir))


def cancellation_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flights cancelled per weekday, ranked Monday to Sunday."""
    return A.cancellations_by_weekday(cancellations_time(spark, data_dir))


def cancellation_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cancellation cause among coded cancellations."""
    return A.cancellation_mix(cancellation_causes(spark, data_dir))


def longest_taxi_out_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 origins with 20,000+ departures by mean taxi-out time."""
    return A.worst_taxi_out(airport_taxi_out(spark, data_dir))


def longest_taxi_out_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 origins by true mean taxi-out time."""
    return A.worst_taxi_out_exact(flights(spark, data_dir))


def airport_delay_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes by cause at the default airport, with each cause's share."""
    return A.delay_cause_mix(airport_delay_causes(spark, data_dir))


def airport_delay_cause_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly delay minutes by cause at the default airport."""
    return A.delay_cause_trend(airport_delay_causes(spark, data_dir))


def delay_cause_mix_all_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes by cause and their shares for every origin at once."""
    return A.delay_cause_mix(airport_delay_causes(spark, data_dir), all_airports=True)


def delay_cause_trend_all_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly delay minutes by cause for every origin at once."""
    return A.delay_cause_trend(airport_delay_causes(spark, data_dir), all_airports=True)


def haul_mix_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean delay per carrier and distance band, for big carriers."""
    return A.haul_mix(distance_carriers(spark, data_dir))


def haul_mix_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and distance band with true means, for big carriers."""
    return A.haul_mix_exact(flights(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 directed routes with most flights, with punctuality and distance."""
    return A.busiest_routes(routes(spark, data_dir))


def busiest_routes_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest directed routes with true means."""
    return A.busiest_routes_exact(flights(spark, data_dir))


def busiest_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's 20 busiest routes, ranked within the origin."""
    return A.busiest_routes_per_origin(routes(spark, data_dir))


def route_carrier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers on the default route ranked by risk score, lowest first."""
    return A.route_risk(route_carrier_stats(spark, data_dir))


def route_carrier_risk_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier risk ranking for every directed route at once."""
    return A.route_risk(route_carrier_stats(spark, data_dir), all_routes=True)


def route_carrier_risk_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier risk ranking for every route, scored with the true mean arrival delay."""
    return A.route_risk_exact(flights(spark, data_dir))


def route_carrier_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-risk carrier on the default route with its summary line."""
    return A.recommend(route_carrier_stats(spark, data_dir))


def recommendations_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommended carrier and summary line for every qualifying route."""
    return A.recommend(route_carrier_stats(spark, data_dir), all_routes=True)


def route_risk_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default route's risk table as displayed: percentages, rounded."""
    return A.route_risk_display(route_carrier_stats(spark, data_dir))


def carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every carrier code in code order with its label."""
    return A.carrier_codes(flights(spark, data_dir))


def carrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every carrier code with its label and whether it is a known carrier."""
    return A.carrier_labels(flights(spark, data_dir))


def origin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin airport code in code order."""
    return A.origin_codes(flights(spark, data_dir))


def destinations_from_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations served from the default origin, in code order."""
    return A.destinations(flights(spark, data_dir))


def delay_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: flights delayed, not delayed, and without arrival data."""
    return A.delay_threshold_counts(flights(spark, data_dir))


def distance_band_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distance value with its band and flight count."""
    return A.distance_band_values(flights(spark, data_dir))


def flight_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight date: month and weekday numbers and names, and flights."""
    return A.flight_calendar(flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and carrier: same-day connections of 45 to 180 minutes, and how many broke."""
    return connections.missed_connections(flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: how early each airport could be reached from the busiest one, by any chain of flights."""
    return connections.earliest_arrivals(flights(spark, data_dir))


def waits_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: how long travellers of cancelled flights waited for the next one that left."""
    return disruptions.waits_after_cancellation(flights(spark, data_dir))


def airport_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which an airport lost two or more, and a tenth, of its departures."""
    return disruptions.airport_disruptions(flights(spark, data_dir))


def carrier_delay_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by how much later they arrive than others on the same routes and months."""
    return comparisons.carrier_delay_vs_peers(flights(spark, data_dir))


def route_delay_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: the month from which its arrival delays shifted most, and by how much."""
    return comparisons.route_delay_shifts(flights(spark, data_dir))


# The saved summaries --------------------------------------------------------------

def one_stop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to change, and with which carriers, between airports without a recommended direct carrier."""
    return connections.one_stop_recommendations(read_table(spark, data_dir, "stored_route_carrier_stats"))


def summary_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and saved summary: rows and flights, and whether the summaries agree on them."""
    return audits.summary_store_check({name: read_table(spark, data_dir, f"stored_{name}") for name in S.SUMMARIES})


# Landing files -------------------------------------------------------------------

def raw_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing year file: lines, lines of the wrong width, unparsable fields, headers."""
    return landing.parse_audit(read_table(spark, data_dir, "raw_files"),
                               read_table(spark, data_dir, "raw_lines"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, committed data files and bytes per loaded year of the fact table, and in total."""
    return warehouse.load_report(flights(spark, data_dir), read_table(spark, data_dir,
                                                                      "fact_files"))


def loaded_flights_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of the fact table: repeated rows, and rows that contradict themselves."""
    return audits.loaded_flights_audit(flights(spark, data_dir))
