"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelflife.sources.schemas import DECLARED_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table of an export."""
    connection = duckdb.connect()
    for name in DECLARED_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns of it, as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column of a small DataFrame as a sorted list."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle. The DataFrame must not have been executed yet."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        nodes += map(node.children().apply, range(node.children().size()))
    return shuffles


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame and the SQL result have the same column names, types and rows."""
    with connect(folder) as connection:
        result = connection.sql(sql)
        types = (str(dtype).lower() for dtype in result.types)
        expected_dtypes = list(
            zip(result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        expected = sort_rows(result.fetchall())
    assert df.dtypes == expected_dtypes
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected), (actual[:5], expected[:5])
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
