"""Fact rows written as landing CSV lines parse back to the same rows."""

import datetime as dt
import math

from hypothesis import given, settings, strategies as st

from tarmac import schema
from tarmac.sources import landing


def _text(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    return str(v)


def _value(dtype):
    name = dtype.simpleString()
    if name == "date":
        return st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31))
    if name == "int":
        return st.integers(-(2 ** 31), 2 ** 31 - 1)
    if name == "double":
        return st.one_of(st.floats(allow_nan=False, allow_infinity=False, width=64),
                         st.just(float("nan")))
    return st.text(st.characters(blacklist_characters=",\n\r\x00", codec="utf-8"),
                   min_size=1, max_size=6)


# Made-up fact rows for the test; any field may be missing.
ROW = st.tuples(*[st.one_of(st.none(), _value(t)) for _, t in schema.DATA_FIELDS])


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=30), st.integers(1990, 2030))
def test_lines_round_trip(spark, rows, year):
    lines = ["header"] + [",".join(_text(v) for v in r) + "," for r in rows]
    path = f"landing/b/{year}.csv"
    table = spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)],
                                  "path string, line_no long, line string")
    got = landing.fact_rows(table).collect()
    assert len(got) == len(rows)
    parsed = sorted((tuple(r) for r in got), key=repr)
    expected = sorted((tuple(r) + (year,) for r in rows), key=repr)
    for g, e in zip(parsed, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
