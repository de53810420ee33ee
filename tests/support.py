"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "accounts_train",
    "accounts_test",
    "quotes_train",
    "quotes_test",
    "scoring_requests",
    "upload_files",
    "model_trees",
    "model_features",
    "state_regions",
)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark session configs. They are unset on exit, not restored to earlier values."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of mappings to a list of dictionaries."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [dict(row) for row in table]
    )


def index_by_key(table, key: str = "account_uuid") -> dict:
    """Index rows by a key column, which must be unique."""
    rows = to_records(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(row[name]) for name in sorted(row) if name not in float_columns
        ]
        return exact_values, [
            (row[name] is None, float(f"{row[name] or 0:.8g}"))
            for name in sorted(float_columns)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if name in float_columns and None not in (value, actual_row[name]):
                assert math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame before execution."""
    return df._jdf.queryExecution().executedPlan().toString()
