"""The whole batch run: it stops at a failed load, resumes, and opens only the files it needs."""

import os

import pytest

from tarmac.operators import summaries
from tarmac.plans import batch
from tarmac.session import path_exists
from tarmac.sources import landing, summary_store, warehouse

HEADER = "," * 27


def land(folder, year, rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{year}.csv", "w") as f:
        f.write("\n".join([HEADER, *(f"{year}-05-0{i + 1},AA,{i}.0,JFK,LAX" + "," * 23 for i in range(rows))]) + "\n")


def test_stops_at_a_failed_year_and_resumes(spark, tmp_path, monkeypatch):
    folder, root, store = (str(tmp_path / n) for n in ("in", "fact", "store"))
    for year, rows in ((2016, 2), (2017, 3), (2018, 4)):
        land(folder, year, rows)
    real, tried = warehouse.ingest_file_years, []

    def load(spark_, landing_dir, years, root_):
        tried.extend(years)
        if years == [2017] and tried.count(2017) == 1:
            raise OSError("disk full")
        return real(spark_, landing_dir, years, root_)
    monkeypatch.setattr(warehouse, "ingest_file_years", load)
    with pytest.raises(OSError):
        batch.run_on_files(spark, folder, root, store)
    assert tried == [2016, 2017] and not path_exists(spark, store)
    first = batch.run_on_files(spark, folder, root, store).collect()
    assert tried == [2016, 2017, 2017, 2018]
    flights = {r["year"]: r["n_flights"] for r in first if r["summary"] == "routes"}
    assert flights == {2016: 2, 2017: 3, 2018: 4} and len({r["summary"] for r in first}) == 7
    assert sorted(batch.run_on_files(spark, folder, root, store).collect()) == sorted(first)
    assert len(tried) == 4 and sorted(os.listdir(folder)) == ["2016.csv", "2017.csv", "2018.csv"]


def test_a_year_that_lost_rows_stops_the_run(spark, tmp_path):
    folder, root, store = (str(tmp_path / n) for n in ("in", "fact", "store"))
    land(folder, 2016, 2)
    with pytest.raises(RuntimeError, match="2016"):
        batch.load_and_summarise(spark, lambda y: warehouse.ingest_file_years(spark, folder, [y], root)[y] + 1,
                                 [2016], root, store)
    assert not path_exists(spark, store)


def test_files_of_loaded_years_are_not_opened(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "in"), str(tmp_path / "fact")
    land(folder, 2015, 2)
    assert warehouse.ingest_new_files(spark, folder, root) == [2015]
    land(f"{folder}/late", 2015, 5)
    land(f"{folder}/late", 2016, 1)
    read, opened = landing.read_csv_files, []

    def spy(*args, **options):
        rows = read(*args, **options)
        opened.extend(rows.inputFiles())
        return rows
    monkeypatch.setattr(landing, "read_csv_files", spy)
    assert warehouse.ingest_new_files(spark, folder, root) == [2016]
    assert [os.path.basename(p) for p in opened] == ["2016.csv"]
    assert warehouse.read_fact_table(spark, root).count() == 3


def test_a_flag_that_is_no_number_cancels_nothing(spark, tmp_path):
    folder, root, store = (str(tmp_path / n) for n in ("in", "fact", "store"))
    os.makedirs(folder)
    # Made-up landing lines for the test; the 16th field tells whether the flight was cancelled.
    lines = [f"2016-05-01,{carrier},1,JFK,LAX" + "," * 11 + flag + "," * 12
             for carrier, flag in (("AA", "NaN"), ("AA", "1.0"), ("DL", "NaN"), ("DL", "Inf"), ("UA", ""))]
    with open(f"{folder}/2016.csv", "w") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    stored = {(r["summary"], r["n_flights"]) for r in batch.run_on_files(spark, folder, root, store).collect()}
    assert ("carrier_delays", 5) in stored and ("cancellation_causes", 1) in stored
    direct = summaries.summarize(warehouse.read_fact_table(spark, root), "carrier_delays")
    for table in (summary_store.load_summary(spark, store, "carrier_delays"), direct):
        assert {r["op_carrier"]: r["n_cancelled"] for r in table.collect()} == {"AA": 1, "DL": 0, "UA": None}
