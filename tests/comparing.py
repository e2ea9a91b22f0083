"""Helpers for comparing job output with a DuckDB query or a plain Python reference implementation."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import duckdb
from pyspark.sql import DataFrame

from tallyloom.schemas import INPUT_TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def _normalize_value(value):
    if hasattr(value, "timestamp"):
        return round(value.timestamp() * 1e6)
    return value.isoformat() if isinstance(value, date) else value


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point noise cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(map(_normalize_value, row)) for row in collected), key=sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(column_type), str(column_type).lower())
            for column_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


def run_concurrently(func: Callable, *cases) -> list:
    """Return ``func(case)`` for each case. Uses threads because small jobs spend most of their time in planning."""
    with ThreadPoolExecutor(len(cases)) as pool:
        return list(pool.map(func, cases))
