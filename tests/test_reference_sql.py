"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs
from salesmart.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_for

SQL = reference_sql()
FOLDERS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    actual = getattr(jobs, name)(spark, path).collect()
    expected = duckdb_for(path).execute(SQL[name]).fetchall()
    assert_same_rows([tuple(r) for r in actual], expected)
