"""Helpers for comparing Spark results with DuckDB SQL results over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from storekpi.definitions import definition_sql
from storekpi.sources.schemas import SCHEMAS

# Maps DuckDB result type names to their Spark equivalents.
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def connect_duckdb(source_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in `source_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(source_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def fetch_sql_rows(source_dir: Path | str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in `source_dir` and return its rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples(frame.toArrow())


def assert_matches_definition(
    frame: DataFrame, name: str, source_dir: Path | str
) -> list[tuple]:
    """Assert that column names, types and rows match the named SQL definition; return the rows."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(definition_sql(name))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert frame.dtypes == list(zip(expected.columns, spark_types))
        rows = rows_of(frame)
        assert_same_rows(rows, _to_tuples(expected.to_arrow_table()))
    return rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two row lists are equal, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    rounded = [round(value, 7) if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in rounded]
