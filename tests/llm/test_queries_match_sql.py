"""Tests that corpus queries with a reference SQL file return exactly the same result as the SQL."""

from pathlib import Path

import pytest

from carebeacon.llm import queries
from tests.comparison import assert_matches_sql

SQL_FILES = sorted(Path(queries.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_sql_on_sample_data(spark, sample_dir, path):
    result_df = getattr(queries, path.stem)(spark, sample_dir)
    assert_matches_sql(result_df, path.read_text(encoding="utf-8"), sample_dir)
