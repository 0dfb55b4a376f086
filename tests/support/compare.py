"""Helpers for comparing query results as multisets, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def to_multiset(rows: DataFrame | Iterable[Sequence[Any]]) -> Counter:
    """Count occurrences of each row. Floats are rounded to ten significant digits; other values are exact."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9e}") if isinstance(value, float) else value
            for value in row
        )
        for row in local_rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[Any]],
    expected: DataFrame | Iterable[Sequence[Any]],
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
            f"{missing.total()} lacking rows, such as {list(missing)[:3]}"
        )


def assert_records_match(
    actual: DataFrame, expected: Iterable[Mapping[str, Any]]
) -> None:
    """Assert that the DataFrame matches the records, ignoring extra record keys and fact table audit timestamps."""
    actual = actual.drop(*AUDIT_TIMESTAMP_COLUMNS)
    columns = actual.columns
    assert_rows_equal(
        actual, [[record[column] for column in columns] for record in expected]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def execute_and_get_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
