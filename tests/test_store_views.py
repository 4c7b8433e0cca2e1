"""Views over a stored summary folder give what the same analyses give over the flights."""

import tempfile

import pytest

from tarmac.operators import analyses as A
from tarmac.operators import summaries as S
from tarmac.plans import catalog, store_views as V
from tarmac.sources import summary_store

from support import assert_same_rows

YEARS = (2010, 2014)


@pytest.fixture(scope="module")
def store(spark, sf001):
    root = tempfile.mkdtemp(prefix="tarmac-views-")
    summary_store.compute_all(spark, catalog.flights(spark, sf001), root, with_state=True)
    return root


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return catalog.flights(spark, sf001)


def same(a, b):
    assert_same_rows(a.toPandas(), b.toPandas())


def test_views_match_analyses_over_flights(spark, store, flights, sf001):
    f = flights
    same(V.carrier_delay_ranking(spark, store, years=YEARS, min_flights=500),
         A.carrier_ranking(S.summarize(f, "carrier_delays"), YEARS, 500))
    same(V.carrier_delay_ranking(spark, store, exact=True, years=YEARS, min_flights=500),
         A.carrier_ranking_exact(f, YEARS, 500))
    same(V.carrier_delayed_share_ranking(spark, store, min_flights=500),
         A.carrier_ranking(S.summarize(f, "carrier_delays"), min_flights=500, by="pct_delayed"))
    same(V.carrier_delay_trend(spark, store), catalog.carrier_delay_trend(spark, sf001))
    same(V.cancellation_rate_by_month(spark, store, years=YEARS),
         A.cancellations_by_month(S.summarize(f, "cancellations_time"), YEARS))
    same(V.cancellation_rate_by_weekday(spark, store),
         A.cancellations_by_weekday(S.summarize(f, "cancellations_time")))
    same(V.cancellation_cause_mix(spark, store),
         A.cancellation_mix(S.summarize(f, "cancellation_causes")))
    same(V.longest_taxi_out_airports(spark, store, exact=True, min_flights=100, n=8),
         A.worst_taxi_out_exact(f, min_flights=100, n=8))
    same(V.airport_delay_cause_mix(spark, store, all_airports=True),
         A.delay_cause_mix(S.summarize(f, "airport_delay_causes"), all_airports=True))
    same(V.airport_delay_cause_trend(spark, store, airport="BJS"),
         A.delay_cause_trend(S.summarize(f, "airport_delay_causes"), airport="BJS"))
    same(V.haul_mix_by_carrier(spark, store, exact=True, min_flights=300),
         A.haul_mix_exact(f, min_flights=300))
    same(V.busiest_routes(spark, store, origin="bjs", n=7),
         A.busiest_routes(S.summarize(f, "routes"), origin="bjs", n=7))
    same(V.busiest_routes_per_origin(spark, store, n=2),
         A.busiest_routes_per_origin(S.summarize(f, "routes"), n=2))
    same(V.route_carrier_risk(spark, store, min_flights=3, all_routes=True),
         A.route_risk(S.summarize(f, "route_carrier_stats"), min_flights=3, all_routes=True))
    same(V.route_carrier_risk(spark, store, exact=True, min_flights=3, all_routes=True),
         A.route_risk_exact(f, min_flights=3))
    same(V.route_carrier_recommendation(spark, store, min_flights=3, all_routes=True),
         A.recommend(S.summarize(f, "route_carrier_stats"), min_flights=3, all_routes=True))
    same(V.route_risk_display(spark, store, min_flights=1),
         A.route_risk_display(S.summarize(f, "route_carrier_stats"), min_flights=1))
    same(V.carrier_codes(spark, store), A.carrier_codes(f))
    same(V.origin_codes(spark, store), A.origin_codes(f))
    same(V.destinations_from_origin(spark, store), A.destinations(f))


def test_exact_view_needs_a_store_with_state(spark, flights):
    root = tempfile.mkdtemp(prefix="tarmac-views-")
    summary_store.compute_all(spark, flights, root)
    with pytest.raises(ValueError, match="without mean state"):
        V.busiest_routes(spark, root, exact=True)
    assert V.busiest_routes(spark, root).count() == 20
