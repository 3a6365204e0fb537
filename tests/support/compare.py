"""Helpers for comparing results as plain Python rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

DATASETS = (
    "stored_events",
    "landing_lines",
    "landing_files",
    "wire_events",
    "batch_log",
    "later_batch_log",
    "batch_files",
    "documents",
)


def collect_dicts(df: DataFrame, *columns: str) -> list[dict]:
    """Collect rows as dicts, using Arrow to keep timestamps timezone-aware."""
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df, *columns)), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in `data_dir`."""
    with duckdb.connect() as conn:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path_glob}')"
                )
        return conn.sql(sql).to_arrow_table()


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a dataset without Spark."""
    return run_sql(f"SELECT * FROM {name}", data_dir).to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def row_key(row: dict) -> list:
        ordered_columns = sorted(
            row, key=lambda name: (isinstance(row[name], float), name)
        )
        return _sort_key(row[name] for name in ordered_columns)

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}, expected {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(values: Iterable) -> list:
    return [
        (
            type(value).__name__,
            repr(value) if isinstance(value, dict | list | None) else value,
        )
        for value in values
    ]
