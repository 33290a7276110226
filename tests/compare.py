"""Compare results as multisets of rows, with a small tolerance for floating-point values."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewatch.schemas import TABLE_SCHEMAS


@cache
def _database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create(table_name)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir`."""
    return _database(data_dir).sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_records(rows: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        rows.to_pylist() if isinstance(rows, pa.Table) else [dict(row) for row in rows]
    )


def values(table: DataFrame | pa.Table, *columns: str) -> list:
    """Return the values of one column, or tuples for multiple columns, sorted with nulls first."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in collect_records(table.select(list(columns)))),
        key=_nulls_first_key,
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def _nulls_first_key(row: Iterable) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _exact_values_first_key(row: dict) -> list[tuple]:
    ordered_values = [row[name] for name in sorted(row)]
    exact_values = [
        None if isinstance(value, float) else value for value in ordered_values
    ]
    return _nulls_first_key([*exact_values, *ordered_values])


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=1e-12
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = sorted(collect_records(actual), key=_exact_values_first_key)
    expected = sorted(collect_records(expected), key=_exact_values_first_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
