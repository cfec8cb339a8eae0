"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sokolens.queries.catalog import equivalent_sql

INPUT_TABLES = (
    "raw_listings",
    "page_captures",
    "crawl_requests",
    "adverts",
    "staging_files",
    "category_registry",
)


def sql_result(
    name: str, data_dir: Path | str | None = None, **overrides: pa.Table
) -> pa.Table:
    """Run a query's reference SQL in DuckDB over the tables in `data_dir`, replacing any given in `overrides`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            if table in overrides:
                connection.register(table, overrides[table])
            elif data_dir:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(equivalent_sql(name)).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [repr(value) for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that rows match in any order, including duplicates. `tolerance` allows for float summation order."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        ), (left, right)
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert_same_rows(table, expected)
