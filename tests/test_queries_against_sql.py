"""Check every query that has a SQL equivalent against DuckDB's results."""

from __future__ import annotations

import pytest

from milepost.plain_sql import load_query_sql, get_sql_path
from milepost.queries import all_queries
from tests.support import assert_same_rows, connect_duckdb

QUERIES = [query for query in all_queries().values() if get_sql_path(query).exists()]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_data, query):
    expected = connect_duckdb(odd_data).sql(load_query_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, odd_data).toArrow(), expected)
