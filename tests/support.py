"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
import os
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def day(number: int) -> date:
    """Return the date for a day number, where 1 is 2025-01-01. ``day(29)`` is the default production date."""
    return date(2025, 1, 1) + timedelta(days=number - 1)


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *[
                [_to_naive_utc(value) for value in column.to_pylist()]
                for column in table.columns
            ]
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared to nine digits."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    relation = connect_duckdb(data_dir).sql(sql)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, spark_types))
    assert_same_rows(df, relation.fetchall())


def arrow_table(rows: Iterable[dict], columns: dict[str, str]) -> pa.Table:
    """Build an Arrow table from rows and Spark column types. Columns missing from a row are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES.get(dtype) or pa.type_for_alias(dtype))
            for name, dtype in columns.items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
