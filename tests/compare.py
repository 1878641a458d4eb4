"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallystar.schemas import INPUT_TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `folder`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same schema and rows as the DuckDB query, ignoring row order.

    Doubles are compared with a tolerance of 1e-9.
    """
    expected = connect_duckdb(folder).sql(sql)
    dtypes = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in (str(t).lower() for t in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, dtypes))

    sort_indices = [index for index, dtype in enumerate(dtypes) if dtype != "double"]

    def sort_rows(rows) -> list[tuple]:
        return sorted(
            rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
        )

    actual_rows = sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns))
    )
    expected_rows = sort_rows(expected.fetchall())
    for actual, wanted in zip(actual_rows, expected_rows):
        assert actual == wanted or all(map(_is_close, actual, wanted)), (actual, wanted)
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
