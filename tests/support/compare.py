"""Helpers for order-insensitive comparison of query results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rideshed.execution import create_local_df
from rideshed.sources.schemas import STUDY_TABLES

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    sides = (
        collect_rows(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    left, right = (sorted(side, key=_sort_key) for side in sides)
    for left_row, right_row in zip(left, right):
        matches = left_row == right_row or (
            len(left_row) == len(right_row) and all(map(_is_close, left_row, right_row))
        )
        assert (
            matches
        ), f"got {left_row}, expected {right_row} ({len(left)} rows against {len(right)})"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    for table in STUDY_TABLES:
        path = Path(folder, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(sql: str, folder: str) -> list[tuple]:
    return connect(folder).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run against the data folder."""
    connection = connect(folder)
    expected_schema = [
        (name, dtype)
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(df, connection.sql(sql).fetchall())


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    return create_local_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def read_csv_rows(folder: Path | str) -> list[dict[str, str]]:
    """Read the records of all CSV files in a folder, in file order, using a parser independent of Spark."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under a folder, keyed by path."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}
