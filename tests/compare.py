"""Compares Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from casario.duckdb_sql import with_shared_tables
from casario.sources.archive import ARCHIVE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for table in ARCHIVE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def floats_last_key(row: tuple) -> tuple:
        return tuple(
            repr(value) for value in sorted(row, key=lambda v: isinstance(v, float))
        )

    rows = zip(
        *(map(strip_timezone, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=floats_last_key)


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    assert _column_types(found) == _column_types(
        expected
    ), f"{_column_types(found)} != {_column_types(expected)}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"


def query_shared_tables(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference shared tables such as `clean`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_tables(sql)).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_tables_equal(df.toArrow(), connection.sql(sql).to_arrow_table())
