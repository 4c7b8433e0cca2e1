"""Physical plans: filters and columns reach the scan, and no Python runs per row."""

import contextlib
import inspect
import io
import os
import tempfile

import pytest

from tarmac.operators import analyses as A
from tarmac.operators import summaries as S
from tarmac.plans import catalog
from tarmac.sources import warehouse

JOBS = [n for n, f in inspect.getmembers(catalog, inspect.isfunction)
        if f.__module__ == catalog.__name__ and not n.startswith("_") and n not in ("read_table", "flights")]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def partitioned(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="tarmac-plan-"), "fact")
    warehouse.write_years(catalog.flights(spark, sf001), root)
    return warehouse.read_fact_table(spark, root)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_pairwise_joins_in_plans(spark, sf001, name):
    text = plan(getattr(catalog, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert marker not in text


def test_year_range_is_pushed_to_the_scan(spark, sf001):
    text = plan(A.carrier_ranking(catalog.carrier_delays(spark, sf001), years=(2010, 2013)))
    assert "GreaterThanOrEqual(year,2010)" in text and "LessThanOrEqual(year,2013)" in text


def test_year_range_prunes_partitions(spark, partitioned):
    text = plan(A.carrier_ranking(S.summarize(partitioned, "carrier_delays"), (2010, 2013)))
    assert "PartitionFilters: [isnotnull(year" in text
    assert "(year#" in text and ">= 2010" in text and "<= 2013" in text


def test_scan_reads_only_used_columns(spark, sf001):
    text = plan(catalog.route_carrier_stats(spark, sf001))
    schema_line = [l for l in text.splitlines() if l.startswith("ReadSchema")][0]
    for used in ("origin", "dest", "op_carrier", "arr_delay", "cancelled", "year"):
        assert used in schema_line
    for unused in ("taxi_out", "distance", "dep_delay", "fl_date", "wheels_on"):
        assert unused not in schema_line


def test_chosen_route_is_a_pushed_literal(spark, sf001):
    text = plan(catalog.route_carrier_risk(spark, sf001))
    assert "EqualTo(origin," in text and "EqualTo(dest," in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_summaries_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(catalog.routes(spark, sf001))
    assert "partial_count" in text and text.index("partial_count") < text.rindex("Exchange")
