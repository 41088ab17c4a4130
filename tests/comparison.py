"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame matches the query's column names, column types and rows."""
    columns = [row[:2] for row in sql_rows(data_dir, f"DESCRIBE {sql}")]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_rows(actual_df, sql_rows(data_dir, sql), ordered)


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        _to_tuples(rows, ordered) for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _to_tuples(rows: DataFrame | Iterable[Sequence], ordered: bool) -> list[tuple]:
    tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return tuples if ordered else sorted(tuples, key=_sort_key)


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    """Return a sort key that rounds floats and uses their full precision only to break ties."""
    rounded = [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]
    return rounded, [value for value in row if isinstance(value, float)]


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
