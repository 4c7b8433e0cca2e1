"""Every catalog job returns the rows its DuckDB SQL states."""

import pytest

from tarmac.plans import catalog
from tarmac.plans.duckdb_sql import duckdb_sql

from support import assert_same_rows, run_duckdb

SQL = duckdb_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    actual = getattr(catalog, name)(spark, data_dir).toPandas()
    expected = run_duckdb(SQL[name], data_dir)
    assert_same_rows(actual, expected)
