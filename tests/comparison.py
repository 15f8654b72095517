"""Helpers for comparing DataFrames with expected rows and with each query's reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tierhouse.definitions import SHARED_VIEWS_PATH
from tierhouse.sources.schemas import RAW_TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def to_row_multiset(rows: Iterable[Sequence] | DataFrame) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_row_multiset(actual)
    expected_counts = to_row_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"


def run_sql(landing_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the raw tables in a landing directory."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.read_parquet(f"{landing_dir}/{table}.parquet").create_view(table)
    return connection.execute(sql)


def select(landing_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the shared views and return its rows."""
    return run_sql(
        landing_dir, f"{SHARED_VIEWS_PATH.read_text('utf-8')} SELECT * FROM ({sql})"
    ).fetchall()


def assert_matches_sql(
    result_df: DataFrame,
    landing_dir: str,
    sql: str,
    ignored_columns: Sequence[str] = (),
) -> None:
    """Assert that the result, excluding ``ignored_columns``, matches the SQL query's columns, types and rows."""
    cursor = run_sql(landing_dir, sql)
    expected_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
    ]
    actual_df = result_df.drop(*ignored_columns)
    assert actual_df.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in expected_dtypes
    ]
    assert_same_rows(actual_df, cursor.fetchall())
