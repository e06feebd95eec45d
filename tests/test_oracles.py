"""Each query with stated SQL gives the same rows and columns as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from skyfare import jobs
from skyfare.plans.sqlfiles import sql_names, sql_text
from tests.compare import assert_same, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql(spark, sf001, name):
    expected_cols, expected = duckdb_rows(sql_text(name), sf001)
    df = getattr(jobs, name)(spark, sf001)
    assert df.columns == expected_cols
    assert_same(spark_rows(df), expected)


@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    expected_cols, expected = duckdb_rows(sql_text(name), odd_dir)
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.columns == expected_cols
    assert_same(spark_rows(df), expected)
