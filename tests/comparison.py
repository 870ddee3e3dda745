"""Helpers for comparing Spark and DuckDB results on the same capture dataset."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loglake.sources.capture import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each capture table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(statement))


def as_tuples(table: pa.Table) -> list[tuple]:
    """Convert to tuples, with naive UTC timestamps and floats rounded to 12 significant digits."""
    columns = []
    for column in _strip_timezones(table).columns:
        values = column.to_pylist()
        if pa.types.is_floating(column.type):
            values = [
                None if value is None else float(f"{value:.12g}") for value in values
            ]
        columns.append(values)
    return list(zip(*columns))


def collect_rows(df: DataFrame) -> list[tuple]:
    return as_tuples(df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    _assert_same_rows(as_tuples(actual), as_tuples(expected))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    _assert_same_rows(collect_rows(df), expected)


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}, missing: {missing}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in _strip_timezones(table).schema]
