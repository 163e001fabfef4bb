"""Every batch job returns the same rows as its SQL statement, on regular and on odd data."""

from __future__ import annotations

import pytest

from cartflow.plans import batch
from cartflow.plans.statements_sql import SQL_BY_QUERY

from conftest import assert_same_rows, duckdb_rows

BATCH_JOBS = sorted(name for name in SQL_BY_QUERY if hasattr(batch, name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql_statement(spark, sf001, name):
    actual = getattr(batch, name)(spark, sf001).collect()
    expected = duckdb_rows(sf001, SQL_BY_QUERY[name])
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql_statement_on_odd_tables(spark, odd, name):
    actual = getattr(batch, name)(spark, odd).collect()
    expected = duckdb_rows(odd, SQL_BY_QUERY[name])
    assert_same_rows(actual, expected, name)
