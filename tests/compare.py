"""Assertion helpers that compare a DataFrame with DuckDB query results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from millwright.sources.snapshot import TABLES, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(snapshot_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(snapshot_dir: str, query: str) -> list[tuple]:
    with connect(snapshot_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(
    df: DataFrame, snapshot_dir: str, query: str, *, ordered: bool = False
) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    with connect(snapshot_dir) as connection:
        expected = connection.sql(query)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(data_type)])
            for name, data_type in zip(expected.columns, expected.types)
        ]
        assert_rows(df, expected.fetchall(), ordered=ordered)


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], *, ordered: bool = False
) -> None:
    """Assert that `df` contains exactly the expected rows, comparing floats with a tolerance of 1e-9."""
    actual_rows = [tuple(row) for row in df.collect()]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for ours, theirs in zip(actual_rows, expected_rows):
        assert len(ours) == len(theirs) and all(
            map(_values_equal, ours, theirs)
        ), f"found {ours}, expected {theirs}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that floating-point error cannot reorder distinct rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
