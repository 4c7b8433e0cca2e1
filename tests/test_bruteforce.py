"""Year merges and route risk against a plain-Python computation on random small tables."""

import datetime as dt
import math

from hypothesis import given, settings, strategies as st

from tarmac import schema
from tarmac.operators import analyses as A
from tarmac.operators import summaries as S

# Made-up flights: few carriers, airports and years so that groups repeat.
CARRIERS = ["AA", "DL", "Q1", None]
PORTS = ["AAA", "BBB", "CCC", None]
def maybe(s):
    return st.one_of(st.none(), s)


flight = st.fixed_dictionaries({
    "year": st.sampled_from([2009, 2010, 2011]),
    "op_carrier": st.sampled_from(CARRIERS),
    "origin": st.sampled_from(PORTS),
    "dest": st.sampled_from(PORTS),
    "arr_delay": maybe(st.integers(-30, 60).map(float)),
    "dep_delay": maybe(st.integers(-30, 60).map(float)),
    "cancelled": maybe(st.sampled_from([0.0, 1.0])),
    "distance": maybe(st.sampled_from([300.0, 500.0, 1499.0, 1500.0, 2600.0])),
})


def frame(spark, rows):
    full = []
    for r in rows:
        rec = dict.fromkeys(schema.FACT_COLUMNS)
        rec.update(r, fl_date=dt.date(r["year"], 6, 1))
        full.append(tuple(rec[c] for c in schema.FACT_COLUMNS))
    return spark.createDataFrame(full, schema.FACT_SCHEMA)


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def yearly(rows, keys):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in keys) + (r["year"],), []).append(r)
    out = {}
    for k, g in groups.items():
        arr = [r["arr_delay"] for r in g]
        cx = [r["cancelled"] for r in g if r["cancelled"] is not None]
        out[k] = dict(
            n_flights=len(g), n_wdd=sum(a is not None for a in arr),
            avg_arr=mean(arr), avg_dep=mean([r["dep_delay"] for r in g]),
            avg_dist=mean([r["distance"] for r in g]),
            n_delayed=(sum(a >= 15 for a in arr if a is not None)
                       if any(a is not None for a in arr) else None),
            n_cancelled=int(sum(cx)) if cx else None)
    return out


def merged(rows, keys, weight):
    out = {}
    for k, v in yearly(rows, keys).items():
        if any(x is None for x in k[:-1]):
            continue
        out.setdefault(k[:-1], []).append(v)
    res = {}
    for k, ys in out.items():
        def wmean(field):
            w = sum(y[weight] for y in ys)
            return None if w == 0 else sum((y[field] or 0.0) * y[weight] for y in ys) / w
        res[k] = dict(
            n_flights=sum(y["n_flights"] for y in ys), n_wdd=sum(y["n_wdd"] for y in ys),
            n_delayed=sum(y["n_delayed"] or 0 for y in ys),
            n_cancelled=sum(y["n_cancelled"] or 0 for y in ys),
            avg_arr=wmean("avg_arr"), avg_dep=wmean("avg_dep"), avg_dist=wmean("avg_dist"))
    return res


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None)
@given(st.lists(flight, min_size=1, max_size=40))
def test_carrier_ranking_matches_bruteforce(spark, rows):
    got = A.carrier_ranking(S.summarize(frame(spark, rows), "carrier_delays"),
                            min_flights=0).collect()
    want = merged(rows, ["op_carrier"], "n_wdd")
    assert len(got) == len(want)
    for r in got:
        w = want[(r["op_carrier"],)]
        assert r["n_flights"] == w["n_flights"] and r["n_cancelled"] == w["n_cancelled"]
        assert close(r["avg_arr_delay"], w["avg_arr"]) and close(r["avg_dep_delay"], w["avg_dep"])
        assert close(r["pct_delayed"],
                     None if w["n_wdd"] == 0 else 100.0 * w["n_delayed"] / w["n_wdd"])
    order = sorted(want, key=lambda k: (want[k]["avg_arr"] is None,
                                        -(want[k]["avg_arr"] or 0), k[0]))
    assert [r["op_carrier"] for r in sorted(got, key=lambda r: r["rank"])] == [
        k[0] for k in order]


@settings(max_examples=12, deadline=None)
@given(st.lists(flight, min_size=1, max_size=40))
def test_route_risk_matches_bruteforce(spark, rows):
    got = A.route_risk(S.summarize(frame(spark, rows), "route_carrier_stats"),
                       min_flights=2, all_routes=True).collect()
    want = {}
    for (o, d, c), m in merged(rows, ["origin", "dest", "op_carrier"], "n_wdd").items():
        if m["n_flights"] < 2:
            continue
        p_del = None if m["n_wdd"] == 0 else m["n_delayed"] / m["n_wdd"]
        p_cx = m["n_cancelled"] / m["n_flights"]
        avg = m["avg_arr"]
        risk = (None if p_del is None or avg is None
                else p_del + 2 * p_cx + 0.5 * max(avg, 0.0) / 30)
        want[(o, d, c)] = (risk, p_del, p_cx)
    assert len(got) == len(want)
    for r in got:
        risk, p_del, p_cx = want[(r["origin"], r["dest"], r["op_carrier"])]
        assert close(r["risk_score"], risk) and close(r["p_delayed"], p_del)
        assert close(r["p_cancelled"], p_cx)
    for route in {(o, d) for o, d, _ in want}:
        mine = sorted((r for r in got if (r["origin"], r["dest"]) == route),
                      key=lambda r: r["rank"])
        expect = sorted((k for k in want if k[:2] == route),
                        key=lambda k: (want[k][0] is None, want[k][0] or 0, k[2]))
        assert [r["op_carrier"] for r in mine] == [k[2] for k in expect]


@settings(max_examples=10, deadline=None)
@given(st.lists(flight, min_size=1, max_size=40))
def test_busiest_routes_flight_weighted_means(spark, rows):
    got = A.busiest_routes(S.summarize(frame(spark, rows), "routes"), n=50).collect()
    want = merged(rows, ["origin", "dest"], "n_flights")
    assert len(got) == len(want)
    for r in got:
        w = want[(r["origin"], r["dest"])]
        assert r["n_flights"] == w["n_flights"]
        assert close(r["avg_arr_delay"], w["avg_arr"])
        assert close(r["avg_distance"], w["avg_dist"])
        assert close(r["pct_delayed"], 100.0 * w["n_delayed"] / w["n_flights"])
