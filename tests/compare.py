"""Helpers for comparing a query's results with those of its reference SQL."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from probelake.sources.dataset import TABLE_FIELDS, table_path
from probelake.statements import get_query_sql, with_definitions

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_FIELDS:
        path = Path(table_path(data_dir, table_name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run ``statement`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_definitions(statement)).fetchall()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows, including duplicates, in any order."""
    actual = _sort_rows(df.collect())
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(
    spark: SparkSession, query: Callable, data_dir: str, result: DataFrame | None = None
) -> int:
    """Assert that ``query``, or a precomputed ``result``, matches the query's reference SQL.

    Returns the number of rows compared.
    """
    result = query(spark, data_dir) if result is None else result
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_query_sql(query))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_rows(result, expected_rows)
    return len(expected_rows)
