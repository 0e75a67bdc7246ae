"""Helpers for comparing a Spark DataFrame with the result of a DuckDB query."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the query have the same schema and rows, ignoring row order."""
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql).arrow())
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(map(_to_hashable, table.to_pylist()))


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
