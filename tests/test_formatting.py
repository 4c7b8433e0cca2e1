"""Number formatting and display rounding agree with Python's own rules."""

import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tarmac.functions.expressions import fixed_text, round_display

TRICKY = [0.25, 0.35, 0.05, 0.15, 2.5, -0.25, -0.01, -0.0, 0.0, 1.005, 2.675, 100.0, 99.95,
          12.345, 1e-9, -1e-9, 0.125, 0.375, 33.33333333333333, 66.66666666666667, None,
          float("nan")]


def _python_text(x, d):
    if x is None or math.isnan(x):
        return "nan"
    return f"{x:.{d}f}"


def _check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", *[fixed_text("x", d).alias(f"t{d}") for d in (0, 1, 2, 3)]).collect()
    for r in got:
        for d in (0, 1, 2, 3):
            assert r[f"t{d}"] == _python_text(r["x"], d), (r["x"], d, r[f"t{d}"])


def test_fixed_text_tricky_values(spark):
    _check(spark, TRICKY)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50,
                max_size=200))
def test_fixed_text_matches_python(spark, values):
    _check(spark, values)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=20000), min_size=20, max_size=100),
       st.integers(min_value=1, max_value=20000))
def test_fixed_text_of_percentages(spark, counts, total):
    _check(spark, [100.0 * (c / total) for c in counts])


def test_round_display_is_half_even_in_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.0001,), (None,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_display("x", 2)).collect()]
    assert got[0] == 0.12 and got[1] == round(0.135 * 100) / 100
    assert got[2] == 0.0 and math.copysign(1.0, got[2]) == 1.0
    assert got[3] is None
    assert df.select(round_display(F.col("x"), 0)).collect()[4][0] == 2.0


def test_fixed_text_huge_values_do_not_overflow(spark):
    df = spark.createDataFrame([(1e20,), (-3e300,), (123456789012.25,)], "x double")
    got = [r[0] for r in df.select(fixed_text("x", 1)).collect()]
    assert got[0].startswith("100000000000000000000") and got[1].startswith("-3")
    assert got[2] == f"{123456789012.25:.1f}"
