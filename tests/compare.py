"""Compare results regardless of row order, within a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardlake.sources.datasets import SCHEMAS, dataset_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    # Floating-point error can reorder nearly equal rows, so compare the mismatches again ignoring position.
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected, strict=True)
        if not _is_close(actual_row, expected_row)
    ]
    unmatched = [expected_row for _, expected_row in mismatches]
    for actual_row, expected_row in mismatches:
        match = next((row for row in unmatched if _is_close(actual_row, row)), None)
        assert match is not None, f"got {actual_row}, but expected {expected_row}"
        unmatched.remove(match)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(actual, expected.fetchall())


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(dataset_path(data_dir, name))).exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(actual_row: Sequence, expected_row: Sequence) -> bool:
    return len(actual_row) == len(expected_row) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )
