"""Waits, disruptions, comparisons and trips against plain Python over random rows with gaps and ties."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from tarmac import schema
from tarmac.operators import comparisons, connections, disruptions
from tarmac.session import scratch_path
from tarmac.sources import delay_quantiles

NAN = float("nan")


def frame(spark, rows):
    full = [tuple((dict.fromkeys(schema.FACT_COLUMNS) | r)[c] for c in schema.FACT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema.FACT_SCHEMA).repartition(4)


def made_up(seed, n, days, ports="ABC", repeats=30):
    """Made-up flights on few routes and dates, so that moments tie and values are missing."""
    rng = random.Random(seed)
    clock = [None, NAN] + [100.0 * h + m for h in range(24) for m in (0, 30)]
    late = [None, NAN, -30.0, 0.0, 0.0, 30.0, 60.0, 700.0]
    first = dt.date(2012, 12, 20)
    rows = [{"fl_date": rng.choice([None] + [first + dt.timedelta(i) for i in range(days)] * 5), "year": 2012,
             "op_carrier": rng.choice(["X", "X", "x", "Y", None]), "origin": rng.choice([*ports * 3, None]),
             "dest": rng.choice([*ports * 3, None]), "crs_dep_time": rng.choice(clock),
             "crs_arr_time": rng.choice(clock), "dep_delay": rng.choice(late), "arr_delay": rng.choice(late),
             "cancelled": rng.choice([None, NAN, 0.0, 0.0, 0.0, 1.0]),
             "cancellation_code": rng.choice([None, "A", "B"])} for _ in range(n)]
    return rows + rows[:repeats]


def present(*values):
    return all(v is not None and v == v for v in values)


def clock(t):
    return 60 * math.floor(t / 100) + t % 100


def close(found, wanted):
    found, wanted = ({r[:key]: r[key:] for r in map(tuple, rows)} for rows, key in (found, wanted))
    assert found.keys() == wanted.keys()
    for k, row in wanted.items():
        for a, b in zip(found[k], row, strict=True):
            assert a == b or (isinstance(b, float) and a == pytest.approx(b, rel=1e-9, abs=1e-9)), (k, found[k], row)


@pytest.mark.parametrize("seed", [1, 2])
def test_waits_after_cancellation(spark, seed):
    rows = made_up(seed, 600, 8)
    lost, flown = defaultdict(list), defaultdict(list)
    for r in rows:
        gone = r["cancelled"] == 1
        if present(r["origin"], r["dest"], r["fl_date"], r["crs_dep_time"]) and (gone or present(r["dep_delay"])):
            moment = r["fl_date"].toordinal() * 1440 + clock(r["crs_dep_time"]) + (0 if gone else r["dep_delay"])
            (lost if gone else flown)[r["origin"], r["dest"]].append((moment, r["op_carrier"]))
    want = []
    for route, gone in lost.items():
        out = [*route, len(gone)]
        for own in (False, True):
            waits = [min(later) - m for m, c in gone if (later := [
                f for f, c2 in flown[route] if f > m and (not own or (c is not None and c == c2))])]
            out += [len(waits), sum(waits) / len(waits) if waits else None]
        want.append(out)
    close((disruptions.waits_after_cancellation(frame(spark, rows)).collect(), 2), (want, 2))


def test_airport_disruptions(spark):
    rows = made_up(3, 900, 40)
    days = defaultdict(list)
    for r in rows:
        if present(r["origin"], r["fl_date"]):
            days[r["origin"], r["fl_date"]].append(r)

    def bad(port, day):
        rs = days.get((port, day), [])
        n = sum(r["cancelled"] == 1 for r in rs)
        return n >= 2 and n / len(rs) >= 0.2
    want, one = [], dt.timedelta(1)
    for port, day in days:
        if bad(port, day) and not bad(port, day - one):
            last, rs = day, list(days[port, day])
            while bad(port, last + one):
                last += one
                rs += days[port, last]
            gone = [r["cancellation_code"] for r in rs if r["cancelled"] == 1]
            codes = Counter(c for c in gone if c)
            want.append((port, day, last, (last - day).days + 1, len(rs), len(gone),
                         min(codes, key=lambda c: (-codes[c], c)) if codes else None))
    assert any(w[3] > 2 for w in want)
    assert sorted(map(tuple, disruptions.airport_disruptions(frame(spark, rows), 2, 0.2).collect())) == sorted(want)
    with pytest.raises(ValueError):
        disruptions.airport_disruptions(frame(spark, []), 0)


def test_carrier_delay_vs_peers(spark):
    rows = [r for r in made_up(4, 400, 50) if r["fl_date"]]
    used = [r for r in rows if present(r["op_carrier"], r["origin"], r["dest"], r["arr_delay"])]
    used += [r | {"op_carrier": "LONE", "dest": "Z"} for r in used[:9]]
    seen = defaultdict(list)
    for r in used:
        peers = [p["arr_delay"] for p in used if p["op_carrier"] != r["op_carrier"] and all(
            p[c] == r[c] for c in ("origin", "dest")) and p["fl_date"].timetuple()[:2] == r["fl_date"].timetuple()[:2]]
        seen[r["op_carrier"]].append((r["arr_delay"], sum(peers) / len(peers) if peers else None))
    want = []
    for carrier, pairs in seen.items():
        if both := [(a, b) for a, b in pairs if b is not None]:
            ours, theirs = (sum(v) / len(both) for v in zip(*both))
            want.append((carrier, len(pairs), len(both), ours, theirs, ours - theirs))
    want = [(*w, i + 1) for i, w in enumerate(sorted(want, key=lambda w: (-w[5], w[0])))]
    close((comparisons.carrier_delay_vs_peers(frame(spark, used)).collect(), 1), (want, 1))


def test_route_delay_shifts(spark):
    """Made-up monthly delays: a jump, none at all, two equal jumps, too short a past, and a large constant."""
    def route(dest, delays):
        return [{"origin": "A", "dest": dest, "arr_delay": d, "fl_date": dt.date(2012 + m // 12, m % 12 + 1, 1 + i)}
                for m, ds in enumerate(delays) for i, d in enumerate(ds)]
    jump = [[0.0, 4.0, NAN]] * 7 + [[20.0, 24.0]] * 9
    rows = (route("JUMP", jump) + route("FLAT", [[5.0, 5.0]] * 16)
            + route("TWICE", [[0.0, 0.0]] * 4 + [[9.0, 9.0]] * 4 + [[0.0, 0.0]] * 4)
            + route("SHORT", [[0.0]] * 2 + [[20.0]] * 3) + route("FAR", [[d + 1e6 for d in m] for m in jump]))
    got = {r["dest"]: r for r in comparisons.route_delay_shifts(frame(spark, rows), 6, 3).collect()}
    assert set(got) == {"JUMP", "TWICE", "FAR"}
    assert tuple(got["JUMP"])[2:7] == (dt.date(2012, 8, 1), 14, 18, 2.0, 22.0)
    assert got["TWICE"]["shift_month"] == dt.date(2012, 5, 1)
    between = 14 * 18 / 32 * 400
    for dest in ("JUMP", "FAR"):
        assert got[dest]["share_explained"] == pytest.approx(between / (between + 32 * 4), rel=1e-9)


@pytest.mark.parametrize("seed", [5, 6])
def test_earliest_arrivals(spark, seed):
    rows = made_up(seed, 500, 4, ports="ABCDEFGHIJ")
    hops = random.Random(seed)
    for r in rows[::2]:  # half the flights are short, so that others can follow them, and lead to a neighbour
        i = hops.randrange(9)
        r |= {"origin": "ABCDEFGHIJ"[i], "dest": "BCDEFGHIJA"[i], "crs_dep_time": 200.0 * i + 100 * hops.randrange(3)}
        r |= {"crs_arr_time": r["crs_dep_time"] + 100, "dep_delay": 0.0, "arr_delay": 0.0, "cancelled": 0.0}
    legs = defaultdict(list)
    for r in rows:
        if r["cancelled"] != 1 and present(*(r[c] for c in ("fl_date", "origin", "dest", "crs_dep_time", "crs_arr_time",
                                                            "dep_delay", "arr_delay"))):
            overnight = 1440 if r["crs_arr_time"] < r["crs_dep_time"] else 0
            legs[r["fl_date"]].append((r["origin"], r["dest"], clock(r["crs_dep_time"]) + r["dep_delay"],
                                       clock(r["crs_arr_time"]) + r["arr_delay"] + overnight))
    want = []
    for day, flown in legs.items():
        best, ends = {}, {("A", -math.inf)}  # all (airport, landing) states that trips of n flights end in
        for n in range(1, 40):
            ends = {(d, t) for o, d, leaves, t in flown if any(
                a == o and (a == "A" or leaves >= s + 45) for a, s in ends)}
            for a, t in ends:
                best[a] = min(best.get(a, (math.inf, 0)), (t, n))
        want += [(day, a, *b) for a, b in best.items() if a != "A"]
    assert max(w[3] for w in want) > 2
    assert sorted(map(tuple, connections.earliest_arrivals(frame(spark, rows), "A").collect())) == sorted(want)


def test_delay_quantiles_from_the_stored_summary(spark):
    rng = random.Random(7)
    rows = [{"op_carrier": c, "year": y, "arr_delay": rng.choice([None, NAN, *(rng.gauss(y - 2010, 40) for _ in range(20))])}
            for c in ("X", "Y", None) for y in (2010, 2011, 2012) for _ in range(4000)]
    root = scratch_path(spark, "quantiles")

    def check(rows, years):
        for r in (got := delay_quantiles.carrier_delay_quantiles(spark, root, years).collect()):
            delays = [x["arr_delay"] for x in rows if x["op_carrier"] == r["op_carrier"]
                      and years[0] <= x["year"] <= years[1] and present(x["arr_delay"])]
            assert r["n_with_delay_data"] == len(delays) and r["p50"] <= r["p90"] <= r["p95"]
            for p, q in delay_quantiles.SHARES.items():
                assert sum(d < r[p] for d in delays) <= (q + 0.01) * len(delays)
                assert sum(d <= r[p] for d in delays) >= (q - 0.01) * len(delays)
        return {r["op_carrier"] for r in got}
    delay_quantiles.save_sketches(frame(spark, rows), root)
    assert check(rows, (2010, 2012)) == check(rows, (2011, 2011)) == {"X", "Y"}
    files = {f for f in spark.read.parquet(f"{root}/{delay_quantiles.NAME}").inputFiles() if "year=2011" not in f}
    rows = [r | {"arr_delay": 500.0} if r["year"] == 2011 else r for r in rows]
    delay_quantiles.refresh_sketches(frame(spark, rows), root, 2011)
    assert check(rows, (2010, 2012)) == {"X", "Y"}
    assert files < set(spark.read.parquet(f"{root}/{delay_quantiles.NAME}").inputFiles())
    delay_quantiles.refresh_sketches(frame(spark, [r for r in rows if r["year"] != 2011]), root, 2011)
    assert check(rows, (2011, 2011)) == set()


def test_no_flights_give_no_rows(spark):
    none = frame(spark, [])
    for job in (disruptions.waits_after_cancellation, disruptions.airport_disruptions,
                comparisons.carrier_delay_vs_peers, comparisons.route_delay_shifts, connections.earliest_arrivals):
        assert job(none).count() == 0
    root = scratch_path(spark, "quantiles")
    delay_quantiles.save_sketches(none, root)
    assert delay_quantiles.carrier_delay_quantiles(spark, root).count() == 0
