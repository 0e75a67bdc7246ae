"""Check that each named query with a reference SQL statement returns exactly the same result."""

import pytest

from carebeacon.plans.catalog import (
    build_duckdb_sql,
    discover_queries,
    discover_sql_files,
)
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
EXACT_QUERY_NAMES = sorted(QUERIES.keys() & discover_sql_files().keys())


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), build_duckdb_sql(name), awkward_dir
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_sample_tables_without_broadcast(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), build_duckdb_sql(name), sample_dir
    )
