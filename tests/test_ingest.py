"""Loading landing files into the year-partitioned fact table."""

import hashlib
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import schema
from tarmac.sources import landing, warehouse

# A header and a well-formed landing line, made up for the tests.
HEADER = ",".join(n.upper() for n, _ in schema.CSV_FIELDS)
GOOD = ("2017-02-03,AA,1234,JFK,LAX,1305.0,1310.0,5.0,12.0,1322.0,1610.0,6.0,1600.0,1616.0,"
        "16.0,0.0,,0.0,355.0,366.0,348.0,2475.0,10.0,0.0,6.0,0.0,0.0,")


def _fields(line):
    return line.split(",")


def _with(line, **changes):
    f = _fields(line)
    names = [n for n, _ in schema.CSV_FIELDS]
    for k, v in changes.items():
        f[names.index(k)] = v
    return ",".join(f)


def write_csv(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def tree_digest(root):
    """Path and content hash of every data file under root."""
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            if f.startswith("part-"):
                p = os.path.join(d, f)
                out[os.path.relpath(p, root)] = hashlib.md5(open(p, "rb").read()).hexdigest()
    return out


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="tarmac-ingest-")


def test_fields_bind_by_position_and_bad_values_become_null(spark, tmp):
    lines = [
        "A,B,C,D,E,F,G,H,I,J,K,L,M,N,O,P,Q,R,S,T,U,V,W,X,Y,Z,AA,AB",
        GOOD,
        _with(GOOD, op_carrier_fl_num="1234.0", dep_delay="n/a", fl_date="2017-02-30",
              arr_delay="NaN", taxi_out="#VALUE!", wheels_off="12:05", taxi_in="-"),
        "2017-02-04,DL,77,JFK",
        GOOD + "extra,fields",
        "x" * 6000,
    ]
    path = write_csv(tmp, "land/2017.csv", lines)
    rows = landing.read_csv_files(spark, [path]).collect()
    assert len(rows) == 5
    good, bad, short, extra, junk = rows
    assert good["op_carrier_fl_num"] == 1234 and good["year"] == 2017
    assert good["cancellation_code"] is None and good["distance"] == 2475.0
    assert bad["op_carrier_fl_num"] is None and bad["fl_date"] is None
    assert bad["dep_delay"] is None and bad["taxi_out"] is None and bad["wheels_off"] is None
    assert bad["taxi_in"] is None and math.isnan(bad["arr_delay"])
    assert bad["op_carrier"] == "AA" and bad["distance"] == 2475.0
    assert short["dest"] is None and short["op_carrier_fl_num"] == 77
    assert extra["late_aircraft_delay"] == 0.0
    assert all(junk[c] is None for c in schema.FACT_COLUMNS if c != "year")


def test_lines_table_parses_like_files(spark, tmp):
    # Made-up landing lines for the test, including a repeated header and a short line.
    lines = [HEADER, GOOD, HEADER, "2017-02-04,DL,77,JFK", _with(GOOD, arr_delay="NaN")]
    path = write_csv(tmp, "land/2017.csv", lines)
    from_files = landing.read_csv_files(spark, [path])
    table = spark.createDataFrame([("land/2017.csv", i + 1, line) for i, line in enumerate(lines)],
                                  "path string, line_no long, line string")
    from_lines = landing.fact_rows(table)
    assert from_lines.count() == 4
    assert from_lines.exceptAll(from_files).count() == 0
    assert from_files.exceptAll(from_lines).count() == 0


def test_reload_of_a_year_replaces_only_that_year(spark, tmp):
    root = os.path.join(tmp, "fact")
    land = os.path.join(tmp, "land")
    p16 = write_csv(land, "a/2016.csv", [HEADER, _with(GOOD, fl_date="2016-05-05")])
    p17 = write_csv(land, "a/2017.csv", [HEADER, GOOD, GOOD])
    warehouse.ingest_csv_files(spark, [p16, p17], root)
    before = tree_digest(root)
    warehouse.ingest_csv_files(spark, [p17], root)
    after = tree_digest(root)
    assert {k: v for k, v in after.items() if k.startswith("year=2016")} == {
        k: v for k, v in before.items() if k.startswith("year=2016")}
    fact = warehouse.read_fact_table(spark, root)
    assert sorted((r["year"], r["count"]) for r in fact.groupBy("year").count().collect()) == [
        (2016, 1), (2017, 2)]
    assert os.path.exists(p16) and os.path.exists(p17)


def test_bad_file_name_fails_before_writing(spark, tmp):
    root = os.path.join(tmp, "fact")
    ok = write_csv(tmp, "land/2017.csv", [HEADER, GOOD])
    bad = write_csv(tmp, "land/flights_2017.csv", [HEADER, GOOD])
    with pytest.raises(ValueError, match="year"):
        warehouse.ingest_csv_files(spark, [ok, bad], root)
    assert not os.path.exists(root)


def _listing(spark, paths):
    return spark.createDataFrame([(p, 1, None) for p in paths],
                                 "path string, size_bytes long, modified_at timestamp")


def test_committed_years_need_a_part_file(spark):
    listing = _listing(spark, [
        "wh/year=2012/part-00000-a.snappy.parquet",
        "wh/year=2012/.part-00000-a.snappy.parquet.crc",
        "wh/year=2013/.part-00000-b.snappy.parquet.crc",
        "wh/year=2014/_temporary/0/_temporary/attempt_1/part-00000-c.snappy.parquet",
        "wh/year=2015/sub/part-00000-d.snappy.parquet",
    ])
    assert [r["year"] for r in warehouse.committed_years(listing).collect()] == [2012]


def _raw(spark, files):
    """Made-up landing listing and lines: {path: [lines]}."""
    raw_files = spark.createDataFrame(
        [(p, 10, None) for p in files], "path string, size_bytes long, modified_at timestamp")
    raw_lines = spark.createDataFrame(
        [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)],
        "path string, line_no long, line string")
    return raw_files, raw_lines


def test_ingest_new_years_is_resumable_and_idempotent(spark, tmp):
    root = os.path.join(tmp, "fact")
    files = {"in/b0/2016.csv": [HEADER, _with(GOOD, fl_date="2016-01-01")],
             "in/b0/2017.csv": [HEADER, GOOD, GOOD],
             "in/b1/2017.csv": [HEADER, GOOD],
             "in/b0/manifest.txt": ["not data"],
             "in/b0/_partial/2018.csv.tmp": [HEADER, GOOD]}
    raw_files, raw_lines = _raw(spark, files)
    # 2016 left only an uncommitted attempt: its folder exists but holds no data file.
    os.makedirs(os.path.join(root, "year=2016", "_temporary"))
    first = warehouse.ingest_new_years(spark, raw_files, raw_lines,
                                       warehouse.storage_listing(spark, root), root)
    assert first == [2016, 2017]
    digest = tree_digest(root)
    again = warehouse.ingest_new_years(spark, raw_files, raw_lines,
                                       warehouse.storage_listing(spark, root), root)
    assert again == [] and tree_digest(root) == digest
    counts = dict(warehouse.read_fact_table(spark, root).groupBy("year").count().collect())
    assert counts == {2016: 1, 2017: 3}


def test_ingest_year_replaces_year_from_lines(spark, tmp):
    root = os.path.join(tmp, "fact")
    files = {"in/2017.csv": [HEADER, GOOD, GOOD], "in/2016.csv": [HEADER, GOOD]}
    raw_files, raw_lines = _raw(spark, files)
    warehouse.ingest_year(spark, raw_files, raw_lines, 2016, root)
    warehouse.ingest_year(spark, raw_files, raw_lines, 2017, root)
    warehouse.ingest_year(spark, raw_files, raw_lines, 2017, root)
    fact = warehouse.read_fact_table(spark, root)
    assert dict(fact.groupBy("year").count().collect()) == {2016: 1, 2017: 2}
    # The 2016 row keeps year 2016 although its date says 2017.
    assert fact.where("year = 2016").select(F.year("fl_date")).first()[0] == 2017
    with pytest.raises(ValueError):
        warehouse.ingest_year(spark, raw_files, raw_lines, 2019, root)


def test_parse_audit_counts(spark):
    files = {"in/2017.csv": [HEADER, GOOD, HEADER, _with(GOOD, dep_delay="n/a", arr_delay="NaN"),
                             "2017-02-04,DL,77.0,JFK", "x" * 6000],
             "in/2018.csv": [HEADER],
             "in/notes.txt": ["hello"]}
    raw_files, raw_lines = _raw(spark, files)
    got = {r["path"]: r.asDict() for r in landing.parse_audit(raw_files, raw_lines).collect()}
    assert set(got) == {"in/2017.csv", "in/2018.csv"}
    a = got["in/2017.csv"]
    assert (a["n_lines"], a["n_bad_width"], a["n_header_lines"]) == (5, 2, 1)
    # header line: the date, the flight number and 21 doubles; n/a; 77.0; the junk line.
    assert a["n_bad_fields"] == 23 + 1 + 1 + 1
    assert got["in/2018.csv"] == {"path": "in/2018.csv", "year": 2018, "n_lines": 0,
                                  "n_bad_width": 0, "n_bad_fields": 0, "n_header_lines": 0}


def test_ingest_new_files_from_a_landing_folder(spark, tmp):
    land, root = os.path.join(tmp, "land"), os.path.join(tmp, "fact")
    write_csv(land, "b0/2016.csv", [HEADER, _with(GOOD, fl_date="2016-01-01")])
    write_csv(land, "b0/manifest.txt", ["not data"])
    write_csv(land, "b0/_partial/2017.csv.tmp", [HEADER, GOOD])
    assert warehouse.ingest_new_files(spark, land, root) == [2016]
    write_csv(land, "b1/2017.csv", [HEADER, GOOD, GOOD])
    digest = tree_digest(root)
    assert warehouse.ingest_new_files(spark, land, root) == [2017]
    assert {k: v for k, v in tree_digest(root).items() if "2016" in k} == digest
    assert warehouse.ingest_new_files(spark, land, root) == []
    counts = dict(warehouse.read_fact_table(spark, root).groupBy("year").count().collect())
    assert counts == {2016: 1, 2017: 2}
    report = {r["year"]: r for r in warehouse.partition_report(spark, root).collect()}
    assert report[2016]["n_rows"] == 1 and report[2017]["n_rows"] == 2
    assert report[None]["n_rows"] == 3 and report[None]["n_files"] >= 2
    assert report[None]["n_bytes"] == report[2016]["n_bytes"] + report[2017]["n_bytes"]


def test_command_line_jobs(spark, tmp, capsys):
    from tarmac.plans import jobs
    land, root, store = (os.path.join(tmp, d) for d in ("land", "fact", "store"))
    write_csv(land, "b0/2016.csv", [HEADER, _with(GOOD, fl_date="2016-01-01"), GOOD])
    write_csv(land, "b0/2017.csv", [HEADER, GOOD])
    assert jobs.main(["ingest-new", "--landing", land, "--warehouse", root]) == 0
    assert jobs.main(["report", "--warehouse", root]) == 0
    assert jobs.main(["audit", "--landing", land, "--out", os.path.join(tmp, "audit")]) == 0
    assert spark.read.parquet(os.path.join(tmp, "audit")).count() == 2
    assert jobs.main(["summaries", "--warehouse", root, "--store", store, "--with-state"]) == 0
    assert jobs.main(["refresh", "--warehouse", root, "--store", store, "--year", "2017"]) == 0
    out = capsys.readouterr().out
    assert "loaded years: [2016, 2017]" in out and "route_carrier_stats" in out


def test_ingest_year_of_header_only_files_empties_the_year(spark, tmp):
    root = os.path.join(tmp, "fact")
    full = {"in/2017.csv": [HEADER, GOOD, GOOD], "in/2016.csv": [HEADER, GOOD]}
    raw_files, raw_lines = _raw(spark, full)
    assert warehouse.ingest_year(spark, raw_files, raw_lines, 2017, root) == 2
    warehouse.ingest_year(spark, raw_files, raw_lines, 2016, root)
    empty_files, empty_lines = _raw(spark, {"in/2017.csv": [HEADER]})
    assert warehouse.ingest_year(spark, empty_files, empty_lines, 2017, root) == 0
    fact = warehouse.read_fact_table(spark, root)
    assert dict(fact.groupBy("year").count().collect()) == {2016: 1}


def test_lines_of_files_keep_their_numbers_across_splits(spark, tmp):
    land = os.path.join(tmp, "land")
    # Made-up landing files for the test, big enough to be cut into several splits.
    big = [HEADER] + [_with(GOOD, op_carrier_fl_num=str(i)) for i in range(400)] + [HEADER]
    write_csv(land, "b0/2017.csv", big)
    write_csv(land, "b1/2018.csv", [HEADER, "junk", GOOD])
    write_csv(land, "b1/notes.txt", ["not data"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = landing.read_lines(spark, land).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["path"]), {})[r["line_no"]] = r["line"]
    assert set(by_file) == {"2017.csv", "2018.csv"}
    assert [by_file["2017.csv"][i + 1] for i in range(len(big))] == big
    assert by_file["2018.csv"] == {1: HEADER, 2: "junk", 3: GOOD}


def test_parse_audit_of_files_matches_the_lines_table(spark, tmp):
    land = os.path.join(tmp, "land")
    files = {"b0/2017.csv": [HEADER, GOOD, HEADER, _with(GOOD, dep_delay="n/a"), "x" * 300],
             "b1/2018.csv": [HEADER]}
    for name, lines in files.items():
        write_csv(land, name, lines)
    from_files = {os.path.basename(r["path"]): r.asDict()
                  for r in warehouse.parse_audit_files(spark, land).collect()}
    raw_files, raw_lines = _raw(spark, files)
    from_table = {os.path.basename(r["path"]): r.asDict()
                  for r in landing.parse_audit(raw_files, raw_lines).collect()}
    assert set(from_files) == set(from_table) == {"2017.csv", "2018.csv"}
    for k in from_files:
        a, b = dict(from_files[k]), dict(from_table[k])
        a.pop("path"), b.pop("path")
        assert a == b


def test_command_line_landing_stream(spark, tmp, capsys):
    from tarmac.plans import jobs
    land, fact, ckpt = (os.path.join(tmp, d) for d in ("land", "fact", "ckpt"))
    write_csv(land, "b0/2016.csv", [HEADER, GOOD, GOOD])
    args = ["stream-landing", "--landing", land, "--warehouse", fact, "--checkpoint", ckpt,
            "--max-files", "1"]
    assert jobs.main(args) == 0
    write_csv(land, "b1/2017.csv", [HEADER, GOOD])
    assert jobs.main(args) == 0
    assert jobs.main(args) == 0
    counts = dict(warehouse.read_fact_table(spark, fact).groupBy("year").count().collect())
    assert counts == {2016: 2, 2017: 1}


def test_command_line_ingest_files(spark, tmp, capsys):
    from tarmac.plans import jobs
    root = os.path.join(tmp, "fact")
    p17 = write_csv(tmp, "land/2017.csv", [HEADER, GOOD, GOOD])
    p16 = write_csv(tmp, "land/2016.csv", [HEADER, GOOD])
    assert jobs.main(["ingest-files", "--warehouse", root, p17, p16]) == 0
    assert "loaded years: [2016, 2017]" in capsys.readouterr().out
    counts = dict(warehouse.read_fact_table(spark, root).groupBy("year").count().collect())
    assert counts == {2016: 1, 2017: 2}


def test_blank_lines_give_rows_by_every_route(spark, tmp):
    """Only the first line of a file is left out, whether files, lines or a stream are read."""
    from tarmac.streaming import landing_stream

    lines = [HEADER, GOOD, "", GOOD, "   ", GOOD]
    write_csv(tmp, "land/2017.csv", lines)
    read = landing.read_csv_files(spark, f"{tmp}/land")
    table = spark.createDataFrame([("land/2017.csv", i + 1, x) for i, x in enumerate(lines)],
                                  "path string, line_no long, line string")
    landing_stream.start_landing_stream(spark, f"{tmp}/land", f"{tmp}/fact", f"{tmp}/check").awaitTermination()
    want = sorted(map(str, landing.fact_rows(table).collect()))
    assert len(want) == 5
    assert sorted(map(str, read.collect())) == want
    assert sorted(map(str, warehouse.read_fact_table(spark, f"{tmp}/fact").collect())) == want


def test_header_only_redelivery_empties_its_year(spark, tmp):
    root = f"{tmp}/fact"
    path = write_csv(tmp, "a/2016.csv", [HEADER, GOOD])
    warehouse.ingest_csv_files(spark, [path], root)
    assert warehouse.read_fact_table(spark, root).count() == 1
    warehouse.ingest_csv_files(spark, [write_csv(tmp, "b/2016.csv", [HEADER])], root)
    assert warehouse.read_fact_table(spark, root).count() == 0


def test_header_only_year_is_loaded_once(spark, tmp):
    write_csv(tmp, "land/2017.csv", [HEADER, GOOD])
    write_csv(tmp, "land/2018.csv", [HEADER])
    assert warehouse.ingest_new_files(spark, f"{tmp}/land", f"{tmp}/fact") == [2017, 2018]
    assert warehouse.ingest_new_files(spark, f"{tmp}/land", f"{tmp}/fact") == []


def test_attempts_and_checksums_are_not_committed(spark):
    paths = ["flights/_temporary/0/a/year=2017/part-0.parquet", "year=2018/part-0.parquet.crc",
             ".spark-staging-1/_temporary/0/year=2016/part-0.parquet"]
    listing = spark.createDataFrame([(p, 1) for p in paths], "path string, size_bytes long")
    flights = spark.createDataFrame([(2017,)], "year int")
    assert warehouse.committed_years(listing).count() == 0
    assert [tuple(r) for r in warehouse.load_report(flights, listing).collect()] == [(None, 0, 0, 0)]


def test_years_are_written_in_shares_of_a_bounded_size(spark, tmp):
    """A writing task gets the rows of a year together, and a large year goes to several tasks."""
    rows = spark.range(0, 40_000, numPartitions=8).select(
        *(F.col("id").cast(f.dataType).alias(f.name) if f.name == "op_carrier_fl_num"
          else (F.col("id") % 2 + 2016).cast("int").alias("year") if f.name == "year"
          else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.FACT_SCHEMA))
    warehouse.write_years(rows, f"{tmp}/whole")
    assert len(tree_digest(f"{tmp}/whole")) == 2
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(size)
    spark.conf.set(size, "40k")
    try:
        warehouse.write_years(rows, f"{tmp}/shares")
    finally:
        spark.conf.set(size, old)
    assert len(tree_digest(f"{tmp}/shares")) > 2
    assert warehouse.read_fact_table(spark, f"{tmp}/shares").exceptAll(rows.select(*schema.FACT_COLUMNS)).isEmpty()


def test_a_year_from_many_partitions_of_lines_is_written_together(spark, tmp):
    raw_files, raw_lines = _raw(spark, {"in/2017.csv": [HEADER, *[GOOD] * 40], "in/2016.csv": [HEADER, GOOD]})
    assert warehouse.ingest_year(spark, raw_files, raw_lines.repartition(8), 2017, f"{tmp}/fact") == 40
    assert len(tree_digest(f"{tmp}/fact")) == 1
