"""Stored summaries, the one-year refresh, and the two streaming jobs."""

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.operators import summaries as S
from tarmac.plans.catalog import flights as read_flights, read_table
from tarmac.sources import summary_store, warehouse
from tarmac.streaming import landing_stream, summary_stream

from support import assert_same_rows


def folder_digest(root, skip=()):
    skip = (skip,) if isinstance(skip, str) else tuple(skip)
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            p = os.path.join(d, f)
            rel = os.path.relpath(p, root)
            if f.startswith("part-") and not any(k in rel for k in skip):
                out[rel] = hashlib.md5(open(p, "rb").read()).hexdigest()
    return out


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return read_flights(spark, sf001)


@pytest.mark.parametrize("name", sorted(S.SUMMARIES))
def test_shared_base_rollup_equals_direct_summary(spark, flights, name):
    base = "legs" if name in S.LEG_SUMMARIES else "calendar"
    rolled = S.rollup_from_base(S.base_table(flights, base), name)
    assert_same_rows(rolled.toPandas(), S.summarize(flights, name).toPandas())


def test_results_do_not_depend_on_partitioning(spark, flights):
    one = S.summarize(flights.repartition(1), "route_carrier_stats").toPandas()
    many = S.summarize(flights.repartition(13, "dest"), "route_carrier_stats").toPandas()
    assert_same_rows(one, many)


def test_flight_totals_agree_across_summaries(spark, flights):
    total = flights.count()
    for name, s in S.SUMMARIES.items():
        if not s.cancelled_only:
            assert S.summarize(flights, name).agg(F.sum("n_flights")).first()[0] == total


def test_store_reload_and_year_refresh(spark, flights):
    root = tempfile.mkdtemp(prefix="tarmac-store-")
    stale = flights.where(F.col("year") != 2015)
    summary_store.compute_all(spark, stale, root)
    before = folder_digest(root, skip="year=2015")
    manifest = {r["summary"]: r for r in
                summary_store.refresh_year(spark, flights, root, 2015).collect()}
    assert folder_digest(root, skip="year=2015") == before
    for name in S.SUMMARIES:
        stored = summary_store.load_summary(spark, root, name).toPandas()
        assert_same_rows(stored, S.summarize(flights, name).toPandas())
        assert manifest[name]["n_rows"] == len(stored)
    assert manifest["carrier_delays"]["n_flights"] == flights.count()
    after_first = folder_digest(root)
    summary_store.refresh_year(spark, flights, root, 2015)
    for name in S.SUMMARIES:
        stored = summary_store.load_summary(spark, root, name).toPandas()
        assert_same_rows(stored, S.summarize(flights, name).toPandas())
    assert set(folder_digest(root)) >= {k for k in after_first if "year=2015" not in k}


def test_compute_all_replaces_every_year_of_an_earlier_store(spark, flights):
    root = tempfile.mkdtemp(prefix="tarmac-store-")
    summary_store.compute_all(spark, flights, root)
    summary_store.compute_all(spark, flights.where(F.col("year") >= 2012), root)
    for name in S.SUMMARIES:
        years = {r[0] for r in summary_store.load_summary(spark, root, name)
                 .select("year").distinct().collect()}
        assert years and min(years) >= 2012


def test_refresh_of_a_year_without_flights_empties_it(spark, flights):
    root = tempfile.mkdtemp(prefix="tarmac-store-")
    summary_store.compute_all(spark, flights, root)
    summary_store.refresh_year(spark, flights.where(F.col("year") != 2014), root, 2014)
    for name in S.SUMMARIES:
        stored = summary_store.load_summary(spark, root, name)
        assert stored.where("year = 2014").count() == 0
        assert stored.where("year = 2013").count() > 0


def test_route_carrier_stream_survives_restarts(spark, flights):
    base = tempfile.mkdtemp(prefix="tarmac-stream-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    assert summary_stream.current_summary(spark, "route_carrier_stats", out).count() == 0
    assert summary_stream.compact(spark, "route_carrier_stats", out) is None
    waves = flights.randomSplit([0.3, 0.3, 0.4], seed=11)
    for i, wave in enumerate(waves):
        wave.repartition(3).write.mode("append").parquet(src)
        q = summary_stream.start_summary_stream(spark, "route_carrier_stats", src, out, ckpt,
                                                max_files_per_trigger=2)
        q.awaitTermination()
        if i == 1:
            assert summary_stream.compact(spark, "route_carrier_stats", out) is not None
    # A run with nothing new changes nothing.
    summary_stream.start_summary_stream(spark, "route_carrier_stats", src, out, ckpt).awaitTermination()
    got = summary_stream.current_summary(spark, "route_carrier_stats", out).toPandas()
    assert_same_rows(got, S.summarize(flights, "route_carrier_stats").toPandas())
    summary_stream.compact(spark, "route_carrier_stats", out)
    again = summary_stream.current_summary(spark, "route_carrier_stats", out).toPandas()
    assert_same_rows(again, S.summarize(flights, "route_carrier_stats").toPandas())


def test_landing_stream_reads_each_year_file_once(spark, sf001):
    from _staging import write_landing_files
    base = tempfile.mkdtemp(prefix="tarmac-landing-")
    landing_dir, fact, ckpt = f"{base}/in", f"{base}/fact", f"{base}/ckpt"
    raw_files = read_table(spark, sf001, "raw_files")
    raw_lines = read_table(spark, sf001, "raw_lines")
    order = raw_files.orderBy("modified_at").select("path").collect()
    for i in range(0, len(order), 2):
        wave = raw_files.where(F.col("path").isin([r["path"] for r in order[i:i + 2]]))
        write_landing_files(wave, raw_lines, landing_dir)
        landing_stream.start_landing_stream(spark, landing_dir, fact, ckpt).awaitTermination()
    got = warehouse.read_fact_table(spark, fact)
    year_lines = raw_lines.where(F.col("path").rlike(r"(^|/)\d{4}\.csv$") & (F.col("line_no") > 1))
    assert got.count() == year_lines.count()
    assert got.select("year").distinct().count() == 4


def test_exact_weighting_from_state_equals_direct_true_means(spark, flights):
    from tarmac.operators import analyses as A
    years = (2010, 2013)
    with_state = S.summarize(flights, "carrier_delays", with_state=True)
    exact = A.carrier_ranking(with_state, years, min_flights=0, weighting="exact")
    direct = A.carrier_ranking_exact(flights, years, min_flights=0)
    assert_same_rows(exact.toPandas(), direct.toPandas())
    routes = S.summarize(flights, "routes", with_state=True)
    assert_same_rows(A.busiest_routes(routes, years, n=25, weighting="exact").toPandas(),
                     A.busiest_routes_exact(flights, years, n=25).toPandas())
    taxi = S.summarize(flights, "airport_taxi_out", with_state=True)
    assert_same_rows(A.worst_taxi_out(taxi, years, 0, 9, weighting="exact").toPandas(),
                     A.worst_taxi_out_exact(flights, years, 0, 9).toPandas())
    bands = S.summarize(flights, "distance_carriers", with_state=True)
    assert_same_rows(A.haul_mix(bands, years, 0, weighting="exact").toPandas(),
                     A.haul_mix_exact(flights, years, 0).toPandas())
    stats = S.summarize(flights, "route_carrier_stats", with_state=True)
    assert_same_rows(A.route_risk(stats, years, min_flights=3, all_routes=True,
                                  weighting="exact").toPandas(),
                     A.route_risk_exact(flights, years, min_flights=3).toPandas())
    with pytest.raises(ValueError):
        A.carrier_ranking(S.summarize(flights, "carrier_delays"), weighting="exact")


def test_state_from_shared_base_equals_direct(spark, flights):
    base = S.base_table(flights, "legs")
    for name in ("carrier_delays", "routes", "route_carrier_stats"):
        assert_same_rows(S.rollup_from_base(base, name, with_state=True).toPandas(),
                         S.summarize(flights, name, with_state=True).toPandas())


def test_store_with_state_refreshes_with_state(spark, flights):
    from tarmac.operators import analyses as A
    root = tempfile.mkdtemp(prefix="tarmac-store-")
    summary_store.compute_all(spark, flights.where(F.col("year") != 2013), root, with_state=True)
    summary_store.refresh_year(spark, flights, root, 2013)
    stored = summary_store.load_summary(spark, root, "carrier_delays", with_state=True)
    assert_same_rows(stored.toPandas(),
                     S.summarize(flights, "carrier_delays", with_state=True).toPandas())
    assert_same_rows(A.carrier_ranking(stored, min_flights=0, weighting="exact").toPandas(),
                     A.carrier_ranking_exact(flights, min_flights=0).toPandas())


def test_refresh_works_when_stored_summaries_are_empty(spark, flights):
    root = tempfile.mkdtemp(prefix="tarmac-store-")
    summary_store.compute_all(spark, flights.where(F.lit(False)), root, with_state=True)
    assert summary_store.load_summary(spark, root, "carrier_delays").count() == 0
    summary_store.refresh_year(spark, flights, root, 2012)
    for name in S.SUMMARIES:
        stored = summary_store.load_summary(spark, root, name)
        assert {r[0] for r in stored.select("year").distinct().collect()} == {2012}


def test_refresh_of_several_years_in_one_pass(spark, flights):
    root = tempfile.mkdtemp(prefix="tarmac-store-")
    summary_store.compute_all(spark, flights.where(F.col("year") < 2013), root)
    refreshed = [f"year={y}" for y in (2011, 2013, 2014, 2015)]
    before = folder_digest(root, skip=refreshed)
    assert any("year=2012" in k for k in before)
    current = flights.where(F.col("year") != 2011)
    summary_store.refresh_years(spark, current, root, [2011, 2013, 2014, 2015])
    assert folder_digest(root, skip=refreshed) == before
    for name in S.SUMMARIES:
        stored = summary_store.load_summary(spark, root, name).toPandas()
        assert_same_rows(stored, S.summarize(current, name).toPandas())


@pytest.mark.parametrize("name", ["cancellations_time", "distance_carriers",
                                  "cancellation_causes"])
def test_any_summary_can_be_kept_by_a_stream(spark, flights, name):
    from tarmac.streaming import summary_stream
    base = tempfile.mkdtemp(prefix="tarmac-stream-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    for wave in flights.randomSplit([0.5, 0.5], seed=3):
        wave.repartition(2).write.mode("append").parquet(src)
        summary_stream.start_summary_stream(spark, name, src, out, ckpt).awaitTermination()
    summary_stream.compact(spark, name, out)
    got = summary_stream.current_summary(spark, name, out).toPandas()
    assert_same_rows(got, S.summarize(flights, name).toPandas())


def test_landing_stream_reads_a_late_file_with_an_old_timestamp(spark, tmp_path):
    land, fact, ckpt = (str(tmp_path / d) for d in ("in", "fact", "ckpt"))
    header = ",".join(n.upper() for n, _ in schema.CSV_FIELDS)
    # Made-up landing files for the test: one new, then one delivered late with an old date.
    line = "2017-02-03,AA,1,JFK,LAX" + "," * 23
    os.makedirs(f"{land}/b1")
    with open(f"{land}/b1/2017.csv", "w") as fh:
        fh.write(f"{header}\n{line}\n")
    landing_stream.start_landing_stream(spark, land, fact, ckpt).awaitTermination()
    os.makedirs(f"{land}/b0")
    with open(f"{land}/b0/2016.csv", "w") as fh:
        fh.write(f"{header}\n{line}\n{line}\n")
    old = os.path.getmtime(f"{land}/b1/2017.csv") - 400 * 86400
    os.utime(f"{land}/b0/2016.csv", (old, old))
    landing_stream.start_landing_stream(spark, land, fact, ckpt).awaitTermination()
    counts = dict(warehouse.read_fact_table(spark, fact).groupBy("year").count().collect())
    assert counts == {2016: 2, 2017: 1}


def test_landing_stream_drops_log_files_after_a_minute(spark, tmp_path):
    land, fact, ckpt = (str(tmp_path / d) for d in ("in", "fact", "ckpt"))
    logs = [f"{ckpt}/sources/0", f"{fact}/_spark_metadata"]
    # Made-up landing files for the test, one flight each.
    header = ",".join(n.upper() for n, _ in schema.CSV_FIELDS)

    def arrive(names):
        for name in names:
            os.makedirs(f"{land}/{name}")
            with open(f"{land}/{name}/2017.csv", "w") as fh:
                fh.write(f"{header}\n2017-02-03,AA,1,JFK,LAX{',' * 23}\n")
        landing_stream.start_landing_stream(spark, land, fact, ckpt, max_files_per_trigger=1).awaitTermination()

    short = {"spark.sql.streaming.minBatchesToRetain": "2",
             "spark.sql.streaming.fileSource.log.compactInterval": "2",
             "spark.sql.streaming.fileSink.log.compactInterval": "2"}
    old = {k: spark.conf.get(k) for k in short}
    for k, v in short.items():
        spark.conf.set(k, v)
    try:
        arrive(f"b{i}" for i in range(8))
        for log in logs:
            for name in os.listdir(log):
                written = os.path.getmtime(f"{log}/{name}") - 120
                os.utime(f"{log}/{name}", (written, written))
        arrive(["late"])
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for log in logs:
        assert len([f for f in os.listdir(log) if not f.startswith(".")]) < 8
    assert warehouse.read_fact_table(spark, fact).count() == 9


def test_report_of_a_stream_written_table_counts_committed_files(spark, sf001):
    from _staging import write_landing_files
    base = tempfile.mkdtemp(prefix="tarmac-landing-")
    landing_dir, fact, ckpt = f"{base}/in", f"{base}/fact", f"{base}/ckpt"
    write_landing_files(read_table(spark, sf001, "raw_files"),
                        read_table(spark, sf001, "raw_lines"), landing_dir)
    landing_stream.start_landing_stream(spark, landing_dir, fact, ckpt).awaitTermination()
    # A data file left by a failed batch, made up for the test: not in the commit log.
    os.makedirs(f"{fact}/year=2017", exist_ok=True)
    spark.range(3).write.parquet(f"{base}/stray")
    stray = [f for f in os.listdir(f"{base}/stray") if f.startswith("part-")][0]
    with open(f"{base}/stray/{stray}", "rb") as src, \
            open(f"{fact}/year=2017/part-99999-stray.parquet", "wb") as dst:
        dst.write(src.read())
    report = {r["year"]: r for r in warehouse.partition_report(spark, fact).collect()}
    rows = warehouse.read_fact_table(spark, fact)
    assert report[None]["n_rows"] == rows.count()
    committed = {f for f in rows.inputFiles()}
    assert report[None]["n_files"] == len(committed)
    assert not any("stray" in f for f in committed)
