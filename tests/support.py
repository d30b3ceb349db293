"""Helpers for building input rows and for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

UTC_TIMESTAMP = pa.timestamp("us", "UTC")

BRONZE_SCHEMA = pa.schema(
    {
        "station_eoi": pa.string(),
        "time_from": pa.string(),
        "time_to": pa.string(),
        "variable": pa.string(),
        "value": pa.string(),
        "station_name": pa.string(),
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "kommune": pa.string(),
        "ingested_at_utc": pa.string(),
        "_ingest_ts": UTC_TIMESTAMP,
    }
)


def utc(text: str) -> datetime:
    """Return the instant that a text like `2026-03-25 05:00` names in UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_reading(
    value: object,
    loaded: str = "2026-03-25 05:00",
    at: str = "2026-03-25T10:00:00Z",
    **overrides,
) -> dict:
    """Return a bronze row for a single timestamp, with defaults for unspecified fields."""
    row = {
        "station_eoi": "S1",
        "time_from": at,
        "time_to": at,
        "variable": "AQI",
        "value": None if value is None else str(value),
        "station_name": "Torget",
        "latitude": 60.0,
        "longitude": 5.0,
        "kommune": "Tromsø",
        "ingested_at_utc": f"{utc(loaded):%Y-%m-%dT%H:%M:%SZ}",
        "_ingest_ts": utc(loaded),
    }
    return row | overrides


def make_bronze_df(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    """Return bronze rows as a DataFrame."""
    return spark.createDataFrame(pa.Table.from_pylist(list(readings), BRONZE_SCHEMA))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas with timezone-naive UTC timestamps to match the SQL query results."""
    return _strip_timezones(df.toArrow()).to_pandas()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = {
        f.name: pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    return table.cast(pa.schema(types))


def _sort_key(row: tuple) -> tuple:
    def value_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, value)
        return (0,) if value is None else (1, value)

    return tuple(map(value_key, row))


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order. Floats are compared with a tolerance."""
    actual_table = _strip_timezones(actual.toArrow())
    expected_table = _strip_timezones(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert {f.name: f.type.id for f in actual_table.schema} == {
        f.name: f.type.id for f in expected_table.schema
    }
    assert actual_table.num_rows == expected_table.num_rows

    sort_columns = sorted(
        actual_table.column_names,
        key=lambda name: pa.types.is_floating(actual_table[name].type),
    )
    sorted_rows = (
        sorted(zip(*(t[name].to_pylist() for name in sort_columns)), key=_sort_key)
        for t in (actual_table, expected_table)
    )
    for a, b in zip(*sorted_rows):
        assert all(
            map(_values_equal, a, b)
        ), f"{sort_columns}\n got    {a}\n wanted {b}"


def query_expected_rows(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir` and return the result."""
    return connect_duckdb(data_dir).sql(query).to_arrow_table()


def list_data_files(folder: str) -> set[Path]:
    """Return the data files under a folder. Spark file names are unique, so equal sets mean nothing was rewritten."""
    return set(Path(folder).rglob("part-*"))


def read_sorted_lines(folder: str) -> list[str]:
    """Return the sorted lines of the data files under a folder."""
    return sorted(
        line
        for path in list_data_files(folder)
        for line in path.read_text(encoding="utf-8").splitlines()
    )
