"""Helpers for running reference SQL in DuckDB and for collecting and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from saleslake.plans.catalog import load_expected_sql
from tests.awkward import TABLE_SCHEMAS


def run_expected_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL file in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(load_expected_sql(name)).to_arrow_table()


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert ``data`` to an Arrow table with all timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their original order, selecting only ``columns`` if given."""
    table = to_arrow_table(data.select(list(columns)) if columns else data)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and floating-point columns used only as tie-breakers."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return exact_keys, [
            (value is None, round(value or 0, 4))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    table = to_arrow_table(data.select(list(columns)) if columns else data)
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(to_tuples(table), key=sort_key)


def values(data: DataFrame | pa.Table, column: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in to_sorted_tuples(data, column)]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} differs from {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted
