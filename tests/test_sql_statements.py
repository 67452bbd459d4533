"""Check that each named query with a reference SQL statement exactly matches DuckDB's result."""

import pytest

from feedpulse.catalog import discover_queries, load_sql_statements
from tests.support import assert_matches_sql, sweep_params

QUERIES = discover_queries()
SQL_QUERY_NAMES = list(load_sql_statements())


@pytest.mark.parametrize("name", sweep_params(SQL_QUERY_NAMES))
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(QUERIES[name](spark, str(data_dir)), name, data_dir)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_edge_case_tables(spark, awkward_folder, name):
    assert_matches_sql(QUERIES[name](spark, str(awkward_folder)), name, awkward_folder)


@pytest.mark.parametrize("name", sweep_params(QUERIES))
def test_handles_empty_tables(spark, empty_folder, name):
    result_df = QUERIES[name](spark, str(empty_folder))
    if name in SQL_QUERY_NAMES:
        assert_matches_sql(result_df, name, empty_folder)
    else:
        assert result_df.collect() == []
