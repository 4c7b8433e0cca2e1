"""Changes of plane against comparisons of all pairs in plain Python, with a busy hub."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import audits, connections

DAY = datetime.date(2015, 3, 1)
NAN = float("nan")


def flights(spark, rows):
    """Made-up flights: origin, dest, carrier, dep, arr, dep_delay, arr_delay, cancelled."""
    names = "origin string, dest string, op_carrier string, crs_dep_time double, crs_arr_time double, " \
            "dep_delay double, arr_delay double, cancelled double, fl_date date"
    return spark.createDataFrame([(*r, DAY) for r in rows], names).repartition(4)


def minutes(t):
    return 60 * math.floor(t / 100) + t - 100 * math.floor(t / 100)


def brute_missed(rows, lo, hi):
    found = {}
    for o, d, c, dep, arr, _, late, x in rows:
        for o2, d2, c2, dep2, _, late2, _, x2 in rows:
            values = (dep, arr, late, dep2, late2)
            if 1.0 in (x, x2) or None in (o, d, c, d2, *values) or any(map(math.isnan, values)):
                continue
            layover = minutes(dep2) - minutes(arr)
            if (d, c) == (o2, c2) and d2 != o and arr >= dep and lo <= layover <= hi:
                n, missed = found.get((d, c), (0, 0))
                found[d, c] = n + 1, missed + (layover + late2 - late < 0)
    return {(*k, n, m, 100.0 * m / n) for k, (n, m) in found.items()}


@pytest.mark.parametrize("lo, hi", [(45, 180), (0, 7), (30, 30)])
def test_missed_connections_at_a_hub(spark, lo, hi):
    rng = random.Random(lo)
    clock = [None, NAN, 0.0, 5.0, 2359.0, 2400.0] + [100.0 * h + m for h in range(5, 23) for m in (0, 15, 40, 59)]
    late = [None, NAN, -5.0, 0.0, 12.0, 90.0, 200.0]
    rows = [(*rng.choice([("HUB", "A"), ("B", "HUB"), ("HUB", "B"), ("A", "HUB"), ("A", "B"), (None, "HUB"), ("HUB", None)]),
             rng.choice(["X", "X", "Y", None]), rng.choice(clock), rng.choice(clock), rng.choice(late), rng.choice(late),
             rng.choice([None, 0.0, 0.0, 1.0])) for _ in range(500)]
    rows += rows[:40]
    assert set(map(tuple, connections.missed_connections(flights(spark, rows), lo, hi).collect())) == brute_missed(rows, lo, hi)


def test_layover_limits_are_checked(spark):
    with pytest.raises(ValueError):
        connections.missed_connections(flights(spark, []), 60, 45)


def test_one_stop_through_a_hub(spark):
    rng = random.Random(2)
    ports = [f"P{i}" for i in range(12)]
    routes = {(a, "HUB") for a in ports[:9]} | {("HUB", b) for b in ports[2:]}
    routes |= {tuple(rng.sample(ports, 2)) for _ in range(25)} | {("HUB", "HUB")}
    # Equal shares delayed give equal scores, so the airport code decides; "P0" -> "HUB" has no arrival data.
    stats = [(a, b, c, 2012, 100, 0 if (a, b) == ("P0", "HUB") else 100, 0.0, rng.choice([10, 20]), 0)
             for a, b in sorted(routes) for c in ("X", "Y")]
    shape = "origin string, dest string, op_carrier string, year int, n_flights long, n_with_delay_data long, " \
            "avg_arr_delay double, n_delayed long, n_cancelled long"
    legs = {}
    for a, b, c, _, _, known, _, delayed, _ in stats:
        if known and a != b:
            legs[a, b] = min(legs.get((a, b), (9, "")), (delayed / 100, c))
    want = set()
    for a in [*ports, "HUB"]:
        for b in [*ports, "HUB"]:
            vias = [(legs[a, v][0] + legs[v, b][0], v) for v in [*ports, "HUB"] if (a, v) in legs and (v, b) in legs]
            if a != b and vias and (a, b) not in legs:
                risk, v = min(vias)
                want.add((a, b, v, legs[a, v][1], legs[v, b][1], risk, len(vias)))
    assert set(map(tuple, connections.one_stop_recommendations(spark.createDataFrame(stats, shape)).collect())) == want


def test_repeats_are_told_by_all_columns(spark):
    """Made-up rows: equal ones with NULL, NaN and negative zero, and one that differs in a single column."""
    row = dict.fromkeys(schema.FACT_COLUMNS) | {"year": 2015, "arr_delay": NAN, "dep_delay": 0.0}
    rows = [row, row, row | {"dep_delay": -0.0}, row | {"dest": "A"}, row | {"dest": "a"}, row | {"year": 2016}]
    table = spark.createDataFrame([tuple(r[c] for c in schema.FACT_COLUMNS) for r in rows], schema.FACT_SCHEMA)
    assert {r["year"]: r["n_repeats"] for r in audits.loaded_flights_audit(table).collect()} == {2015: 2, 2016: 0}
    assert audits.loaded_flights_audit(table.where(F.lit(False))).count() == 0


def test_only_candidates_for_repeats_are_shuffled_as_whole_rows(spark):
    """Made-up rows, some of them up to three times, counted where no table is small enough to be sent around by itself."""
    rng = random.Random(4)
    rows = [(rng.randrange(400), rng.choice([0.0, -0.0, NAN, None]), rng.choice([2015, 2016])) for _ in range(900)]
    table = spark.createDataFrame(rows, "n int, x double, year int")
    seen = {(n, str(x).lstrip("-"), year) for n, x, year in rows}
    want = {y: sum(r[2] == y for r in rows) - sum(s[2] == y for s in seen) for y in (2015, 2016)}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeats = audits.repeated_rows(table)
        assert dict(map(tuple, repeats.collect())) == want
        plan = repeats._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
