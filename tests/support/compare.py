"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lotline.definitions import build_sql_query
from lotline.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "VARCHAR[]": "array<string>",
}


def load_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Load each table in ``folder`` into an in-memory DuckDB database."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.sql(
            f"CREATE TABLE {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(
    folder: str, query_name: str, *setup_statements: str
) -> list[tuple]:
    """Apply ``setup_statements`` to the tables, then return the rows of the reference query ``query_name``."""
    connection = load_duckdb(folder)
    for statement in setup_statements:
        connection.sql(statement)
    return connection.sql(build_sql_query(query_name)).fetchall()


def assert_matches_reference_sql(
    result_df: DataFrame, folder: str, query_name: str
) -> None:
    expected = load_duckdb(folder).sql(build_sql_query(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types, strict=True)
    ), result_df.dtypes
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert _approx_equal(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0:.3f}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-5) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    return got == wanted
