"""The whole pipeline: landing files, incremental load, report, store, refresh, views."""

import tempfile

from tarmac.operators import analyses as A
from tarmac.plans import store_views
from tarmac.plans.catalog import read_table
from tarmac.sources import landing, summary_store, warehouse

from _staging import write_landing_files
from support import assert_same_rows


def test_landing_to_views(spark, data_root):
    sf = f"{data_root}/sf0.001"
    base = tempfile.mkdtemp(prefix="tarmac-pipeline-")
    landing_dir, root, store = f"{base}/landing", f"{base}/flights", f"{base}/summaries"
    raw_files, raw_lines = read_table(spark, sf, "raw_files"), read_table(spark, sf, "raw_lines")
    write_landing_files(raw_files, raw_lines, landing_dir)

    loaded = warehouse.ingest_new_files(spark, landing_dir, root)
    assert loaded == sorted({r["year"] for r in landing.year_files(raw_files)
                             .select("year").collect()})
    report = {r["year"]: r for r in warehouse.partition_report(spark, root).collect()}
    fact = warehouse.read_fact_table(spark, root)
    assert report[None]["n_rows"] == fact.count() == landing.fact_rows(raw_lines).count()

    summary_store.compute_all(spark, fact, store, with_state=True)
    summary_store.refresh_years(spark, fact, store, loaded[-2:])
    assert_same_rows(
        store_views.busiest_routes(spark, store, years=(2015, 2018), exact=True).toPandas(),
        A.busiest_routes_exact(fact, years=(2015, 2018)).toPandas())
    assert_same_rows(
        store_views.route_carrier_risk(spark, store, min_flights=1, all_routes=True).toPandas(),
        A.route_risk(summary_store.load_summary(spark, store, "route_carrier_stats"),
                     min_flights=1, all_routes=True).toPandas())
