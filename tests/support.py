"""Helpers shared by the test suites: a local session, DuckDB runs and row comparison."""

import math
import os
import tempfile

import duckdb
import pandas as pd
from pyspark.sql import SparkSession

from tarmac.operators.summaries import SUMMARIES
from tarmac.session import DEFAULT_CONF, has_checkpoint_root

TABLES = ("flights", "raw_files", "raw_lines", "fact_files", *(f"stored_{name}" for name in SUMMARIES))


def local_session() -> SparkSession:
    b = SparkSession.builder.master("local[8]").appName("tarmac-tests")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8",
                 "spark.ui.enabled": "false"}.items():
        b = b.config(k, v)
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not has_checkpoint_root(s):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-ckpt-"))
    return s


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NA or x is pd.NaT) else _norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                           list(expected.columns))
    a = sorted(rows_of(actual, actual.columns), key=_key)
    e = sorted(rows_of(expected, expected.columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (ra, re_)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert x == y, (ra, re_)
