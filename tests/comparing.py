"""Helpers for comparing results with expected rows and reference SQL."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from costloom.definitions import build_sql_definition
from tests.building import TABLES


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls last."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_null_safe_sort_key)


def run_reference_sql(input_dir: str, name: str) -> pa.Table:
    """Run the reference query ``name`` in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(input_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(build_sql_definition(name)).to_arrow_table()


def assert_matches_reference(df: DataFrame, name: str, input_dir: str) -> int:
    """Assert that ``df`` matches the reference query ``name``, ignoring row order, and return the row count."""
    return assert_same_rows(df.toArrow(), run_reference_sql(input_dir, name))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> int:
    """Assert that two tables have the same columns and rows, ignoring row order, and return the row count."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _nearly_equal(actual_row, expected_row)
    return actual.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by the non-float columns first, so floating-point error does not affect the order."""
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    # Scale by an irrational number to keep whole-cent amounts away from rounding boundaries.
    float_keys = [
        f'("{field.name}" * pi())::FLOAT'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    with duckdb.connect() as conn:
        return (
            conn.from_arrow(table).order(", ".join(exact_keys + float_keys)).fetchall()
        )


def _nearly_equal(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _nearly_equal(list(got.items()), list(wanted.items()))
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_nearly_equal, got, wanted))
    return got == wanted


def _null_safe_sort_key(value: Any) -> tuple:
    if isinstance(value, list | tuple):
        return False, tuple(map(_null_safe_sort_key, value))
    return value is None, value
