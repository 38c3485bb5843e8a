"""Helpers for running reference SQL on an extract and comparing results exactly."""

from collections import Counter
from pathlib import Path

import duckdb

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(extract_dir, query):
    """Run a DuckDB query on an extract and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(extract_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(query)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def to_multiset(rows):
    """Convert rows to a multiset, treating NaN values as equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple("<NaN>" if value != value else value for value in row) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected, such as {sorted(unexpected, key=str)[:4]}; "
        f"{missing.total()} missing, such as {sorted(missing, key=str)[:4]}"
    )


def assert_matches_sql(actual_df, extract_dir, query):
    expected_dtypes, expected_rows = run_sql(extract_dir, query)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual_df, expected_rows)
