"""Tests that each query with reference SQL matches DuckDB's result in columns, types and rows."""

import pytest

from marketsift.plans import sql
from marketsift.plans.catalog import QUERIES
from tests.comparison import assert_same_rows, run_reference_query


@pytest.mark.parametrize("name", [name for name in QUERIES if sql.has_sql(name)])
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_reference_query(name, folder)
    assert expected.num_rows > 0, "the tables do not exercise this query"
    assert_same_rows(QUERIES[name](spark, folder), expected)
