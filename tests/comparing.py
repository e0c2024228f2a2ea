"""Helpers for building small DataFrames and comparing results with expected rows or SQL output."""

from __future__ import annotations

import math
import os
import textwrap
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.definitions import build_standalone_sql


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect `columns` into a dict indexed by `key`, which must be unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under a folder, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(query: str, folder: str) -> list[dict]:
    """Run a query that may reference the library's SQL definitions and return its rows."""
    return run_sql(build_standalone_sql(textwrap.dedent(query)), folder).to_pylist()


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[column].to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int, Decimal)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match in any order: doubles with a 1e-9 tolerance, other types exactly."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    columns = sorted(
        actual.column_names,
        key=lambda column: pa.types.is_floating(actual.schema.field(column).type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        mismatches = {
            column: pair
            for column, pair in zip(columns, zip(actual_row, expected_row))
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {dict(zip(columns, actual_row))}"
