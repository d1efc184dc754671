"""Helpers to build test DataFrames and compare results, ignoring row order and rounding error."""

import math
from collections.abc import Iterable
from datetime import date

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketline.schemas import CATEGORIES, PRICES, Schema, to_ddl
from basketline.sources.tables import TABLE_NAMES

Rows = DataFrame | Iterable[tuple]

day = date.fromisoformat


def table(spark: SparkSession, schema: Schema, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def create_arrow_table(schema: Schema, rows: Iterable[tuple]) -> pa.Table:
    types = {
        "bigint": "int64",
        "int": "int32",
        "date": "date32",
        "timestamp_ntz": "timestamp[us]",
    }
    fields = {
        name: pa.type_for_alias(types.get(dtype, dtype))
        for name, dtype in schema.items()
    }
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(fields)
    )


def price_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a prices DataFrame from (product ID, category ID, ISO date, price) tuples."""
    return table(
        spark,
        PRICES,
        [(p, c, None, price, day(iso_date)) for p, c, iso_date, price in rows],
    )


def create_basket_df(spark: SparkSession, weights: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of level-3 categories from (category ID, weight) pairs."""
    return table(
        spark,
        CATEGORIES,
        [(category_id, "3", weight, None, None) for category_id, weight in weights],
    )


class Stopped(Exception):
    """Raised to simulate an interrupted job."""


def stop(*args: object, **kwargs: object) -> None:
    raise Stopped


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
