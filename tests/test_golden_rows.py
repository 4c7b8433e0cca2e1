"""Nine hand-made flights pin the merge, NULL and scoring rules of the analyses."""

import datetime as dt

import pytest

from tarmac import schema
from tarmac.operators import analyses as A
from tarmac.operators import summaries as S

CAUSES = [c for c, _, _ in schema.DELAY_CAUSES]

# Made-up flights for the test: (year, fl_date, carrier, origin, dest, dep_delay, arr_delay,
# taxi_out, taxi_in, cancelled, cancellation_code, distance, five cause minutes).
GOLDEN = [
    (2009, "2009-01-04", "AA", "JFK", "LAX", 10, 15, 20, 5, 0, None, 1500, (10, 0, 5, 0, 0)),
    (2009, "2009-01-05", "AA", "JFK", "LAX", None, None, None, None, 1, "B", 1500, None),
    (2010, "2010-02-02", "AA", "JFK", "LAX", 40, 45, 30, 7, 0, None, 1500, (0, 15, 0, 0, 30)),
    (2009, "2009-01-07", "DL", "JFK", "LAX", 0, 14, 10, 6, 0, None, 1500, None),
    (2009, "2009-01-08", "DL", "JFK", "LAX", -5, -20, 12, 4, 0, None, 1500, None),
    (2010, "2010-02-05", "DL", "JFK", "LAX", 30, None, 14, None, 0, None, 1500, None),
    (2009, "2009-01-10", "ZZ", "LAX", "SFO", None, None, None, None, 1, None, 499, None),
    (2010, "2010-03-01", "UA", "LAX", "SFO", 0, 0, 8, 3, 0, None, 500, None),
    (2010, "2009-12-31", "UA", "LAX", "JFK", 5, -10, 16, 9, 0, None, None, None),
]


def _f(x):
    return None if x is None else float(x)


@pytest.fixture(scope="module")
def flights(spark):
    rows = []
    for (year, date, carrier, origin, dest, dep, arr, t_out, t_in, cx, code, dist,
         causes) in GOLDEN:
        rec = {n: None for n in schema.FACT_COLUMNS}
        rec.update(year=year, fl_date=dt.date.fromisoformat(date), op_carrier=carrier,
                   origin=origin, dest=dest, dep_delay=_f(dep), arr_delay=_f(arr),
                   taxi_out=_f(t_out), taxi_in=_f(t_in), cancelled=_f(cx),
                   cancellation_code=code, distance=_f(dist),
                   diverted=1.0 if (arr is None and not cx) else 0.0)
        for c, v in zip(CAUSES, causes or [None] * 5):
            rec[c] = _f(v)
        rows.append(tuple(rec[n] for n in schema.FACT_COLUMNS))
    return spark.createDataFrame(rows, schema.FACT_SCHEMA).cache()


def by(rows, key):
    return {r[key]: r for r in rows}


def test_flight_weighted_route_mean(flights):
    routes = by(A.busiest_routes(S.summarize(flights, "routes")).collect(), "route")
    assert routes["JFK -> LAX"]["avg_arr_delay"] == pytest.approx(17.0)
    assert routes["JFK -> LAX"]["pct_delayed"] == pytest.approx(100 * 2 / 6)
    exact = by(A.busiest_routes_exact(flights).collect(), "route")
    assert exact["JFK -> LAX"]["avg_arr_delay"] == pytest.approx(13.5)


def test_null_yearly_mean_counts_zero(flights):
    taxi = by(A.worst_taxi_out(S.summarize(flights, "airport_taxi_out"), min_flights=0)
              .collect(), "origin")
    assert taxi["LAX"]["avg_taxi_out"] == pytest.approx(8.0)
    exact = by(A.worst_taxi_out_exact(flights, min_flights=0).collect(), "origin")
    assert exact["LAX"]["avg_taxi_out"] == pytest.approx(12.0)


def test_departure_mean_weighted_by_arrival_rows(flights):
    carriers = by(A.carrier_ranking(S.summarize(flights, "carrier_delays"), min_flights=0)
                  .collect(), "op_carrier")
    assert carriers["DL"]["avg_dep_delay"] == pytest.approx(-2.5)
    assert carriers["AA"]["pct_delayed"] == pytest.approx(100.0)
    assert carriers["ZZ"]["carrier"] == "ZZ - other carrier"
    assert carriers["ZZ"]["pct_delayed"] is None
    exact = by(A.carrier_ranking_exact(flights, min_flights=0).collect(), "op_carrier")
    assert exact["DL"]["avg_dep_delay"] == pytest.approx(25 / 3)


def test_distance_bands(flights):
    bands = {r["distance"]: r["distance_bucket"]
             for r in A.distance_band_values(flights).collect()}
    assert bands[499.0] == schema.SHORT_BAND
    assert bands[500.0] == schema.MEDIUM_BAND
    assert bands[1500.0] == schema.LONG_BAND
    assert bands[None] == schema.LONG_BAND


def test_uncoded_cancellations(flights):
    stored = {r["cancellation_code"] for r in S.summarize(flights, "cancellation_causes")
              .collect()}
    assert stored == {"B", None}
    mix = A.cancellation_mix(S.summarize(flights, "cancellation_causes")).collect()
    assert [(r["cause"], r["n_cancelled"], r["share_pct"]) for r in mix] == [
        ("Weather", 1, 100.0)]


def test_null_sums_stored_zero_merged(flights):
    stored = by(S.summarize(flights, "carrier_delays").collect(), "op_carrier")
    assert stored["ZZ"]["n_delayed"] is None
    merged = by(A.carrier_ranking(S.summarize(flights, "carrier_delays"), min_flights=0)
                .collect(), "op_carrier")
    assert merged["ZZ"]["n_cancelled"] == 1
    causes = S.summarize(flights, "airport_delay_causes")
    jfk = [r["minutes"] for r in A.delay_cause_mix(causes, airport="JFK").collect()]
    assert sorted(jfk) == sorted([10.0, 15.0, 5.0, 0.0, 30.0])
    lax = A.delay_cause_mix(causes, airport="LAX").collect()
    assert [r["minutes"] for r in lax] == [0.0] * 5
    assert all(r["share_pct"] is None for r in lax)
    trend = A.delay_cause_trend(causes, airport="LAX").collect()
    assert len(trend) == 10 and all(r["minutes"] is None for r in trend)


def test_risk_floors_mean_delay(flights):
    stats = S.summarize(flights, "route_carrier_stats")
    risk = A.route_risk(stats, origin="JFK", dest="LAX", min_flights=0).collect()
    assert [r["op_carrier"] for r in risk] == ["DL", "AA"]
    assert risk[0]["risk_score"] == pytest.approx(0.0)
    assert risk[0]["avg_arr_delay"] == pytest.approx(-3.0)
    assert risk[1]["risk_score"] == pytest.approx(1 + 2 / 3 + 0.5)
    best = A.recommend(stats, origin="JFK", dest="LAX", min_flights=0).collect()
    assert best[0]["text"] == ("Recommendation for JFK -> LAX (2009-2018): DL - Delta Air Lines"
                               " - 0.0% of flights delayed, 0.00% cancelled, avg delay -3.0 min"
                               " (3 flights in sample)")


def test_null_score_sorts_last_but_is_recommended_alone(flights):
    stats = S.summarize(flights, "route_carrier_stats")
    risk = A.route_risk(stats, origin="LAX", dest="SFO", min_flights=0).collect()
    assert [(r["op_carrier"], r["risk_score"]) for r in risk] == [("UA", 0.0), ("ZZ", None)]
    only = A.recommend(stats, origin="LAX", dest="SFO", min_flights=0,
                       years=(2009, 2009)).collect()
    assert [r["op_carrier"] for r in only] == ["ZZ"]
    assert "nan% of flights delayed" in only[0]["text"]


def test_calendar_keys_come_from_the_date(flights):
    cal = S.summarize(flights, "cancellations_time").where("year = 2010 and month = 12")
    assert [(r["day_of_week"], r["n_flights"]) for r in cal.collect()] == [(5, 1)]


def test_default_route_and_destinations(flights):
    stats = S.summarize(flights, "route_carrier_stats")
    assert [r["op_carrier"] for r in A.route_risk(stats, min_flights=0).collect()] == [
        "DL", "AA"]
    assert [r["dest"] for r in A.destinations(flights).collect()] == ["LAX"]
    assert [r["dest"] for r in A.destinations(flights, origin="LAX").collect()] == [
        "JFK", "SFO"]


def test_weekday_order_and_missing_weekdays(flights):
    rows = A.cancellations_by_weekday(S.summarize(flights, "cancellations_time")).collect()
    ranks = {r["day"]: r["rank"] for r in rows}
    assert ranks == {"Mon": 1, "Tue": 2, "Wed": 3, "Thu": 4, "Fri": 5, "Sat": 6, "Sun": 7}
    no_weekend = flights.where("dayofweek(fl_date) not in (1, 7)")
    rows = A.cancellations_by_weekday(S.summarize(no_weekend, "cancellations_time")).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
