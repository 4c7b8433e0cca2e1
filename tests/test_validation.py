"""Analyses reject parameters outside their meaning before any job runs."""

import pytest

from tarmac.operators import analyses as A
from tarmac.operators import rollup
from tarmac.operators import summaries as S
from tarmac.plans import catalog


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return catalog.flights(spark, sf001)


def test_year_range_must_not_be_empty(flights):
    with pytest.raises(ValueError, match="year range"):
        A.carrier_ranking(S.summarize(flights, "carrier_delays"), years=(2015, 2010))
    with pytest.raises(ValueError, match="year range"):
        rollup.in_years(flights, (2012, 2011))


def test_counts_and_weights_must_not_be_negative(flights):
    stats = S.summarize(flights, "route_carrier_stats")
    with pytest.raises(ValueError, match="min_flights"):
        A.worst_taxi_out(S.summarize(flights, "airport_taxi_out"), min_flights=-1)
    with pytest.raises(ValueError, match="w_cancel"):
        A.route_risk(stats, all_routes=True, w_cancel=-0.1)
    with pytest.raises(ValueError, match="n must be"):
        A.busiest_routes(S.summarize(flights, "routes"), n=0)
    with pytest.raises(ValueError, match="n must be"):
        A.busiest_routes_per_origin(S.summarize(flights, "routes"), n=0)


def test_unknown_ranking_or_weighting(flights):
    delays = S.summarize(flights, "carrier_delays")
    with pytest.raises(ValueError, match="rank carriers"):
        A.carrier_ranking(delays, by="n_flights")
    with pytest.raises(ValueError, match="weighting"):
        A.carrier_ranking(delays, weighting="approximate")


def test_zero_thresholds_keep_every_group(flights):
    ranking = A.carrier_ranking(S.summarize(flights, "carrier_delays"), min_flights=0)
    codes = flights.where("op_carrier is not null").select("op_carrier").distinct().count()
    assert ranking.count() == codes
    assert sorted(r["rank"] for r in ranking.collect()) == list(range(1, codes + 1))
