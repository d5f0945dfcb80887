"""Helpers for comparing Spark results with expected rows and DuckDB queries."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.builders import settings

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
    return output.getvalue()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _row_sort_key(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot reorder distinct rows."""
    exact_values = [
        (index, repr(value))
        for index, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    rounded_floats = [
        (index, float(f"{value:.7g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `result` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(map(tuple, result.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that `result` has the same columns, types and rows that DuckDB returns for `sql`."""
    expected = connect_duckdb(folder).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(result, expected.fetchall())
