"""Helpers for comparing DataFrames with expected rows and querying the input tables with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from balancete.catalog import Query, load_equivalent_sql, prepend_common_sql
from balancete.sources.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floats because they do not compare exactly."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each table's Parquet file or directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in `data_dir` and the common SQL definitions, and return its rows."""
    return connect_duckdb(data_dir).sql(prepend_common_sql(statement)).fetchall()


def assert_matches_sql(df: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the query's equivalent SQL run against `data_dir`."""
    expected = connect_duckdb(data_dir).sql(load_equivalent_sql(query))
    assert df.columns == list(expected.columns)
    assert_rows_equal(df, expected.fetchall())
