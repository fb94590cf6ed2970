"""Shared test helpers: DataFrame builders, DuckDB views over the sample data, and assertions."""

import contextlib
import csv
import os
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riverflow.sources.schemas import SCHEMAS
from riverflow.sources.tables import Tables

RECORDER = 1
GAUGING = 2
METER = 3
SECOND_RECORDER = 4
LEVEL = 5
DATASET_TYPES = [
    (RECORDER, 1, 2, 1, 1),
    (GAUGING, 1, 2, 2, 1),
    (METER, 1, 4, 1, 1),
    (SECOND_RECORDER, 1, 2, 1, 1),
    (LEVEL, 1, 1, 1, 1),
]


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_tables(spark: SparkSession, **overrides: Iterable[Sequence]) -> Tables:
    """Create input tables from tuples. ``dataset_types`` has default rows; other tables default to empty."""
    rows_by_table = {"dataset_types": DATASET_TYPES} | {
        name: list(rows) for name, rows in overrides.items()
    }
    return Tables(
        spark, lambda name: make_df(spark, SCHEMAS[name], rows_by_table.get(name, []))
    )


def make_daily_value_rows(
    site_id: str, dataset_id: int, start: date, values: Iterable[float | None]
) -> list[tuple]:
    """Build ``daily_values`` rows for consecutive days, each loaded on its observation date. ``None`` skips a day."""
    readings = (
        (start + timedelta(offset), value)
        for offset, value in enumerate(values)
        if value is not None
    )
    return [
        (site_id, dataset_id, day, float(value), utc_datetime(day))
        for day, value in readings
    ]


def utc_datetime(day: date, hour: int = 12) -> datetime:
    """Return a UTC datetime for the given date and hour."""
    return datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc)


def make_line(*points: tuple[float, float]) -> list[dict]:
    """Build the vertices of a line from (x, y) pairs."""
    return [{"x": float(x), "y": float(y)} for x, y in points]


def make_ring(*points: tuple[float, float]) -> list[dict]:
    """Build a closed ring through the given points."""
    return make_line(*points, points[0])


def make_square(x: float, y: float, side: float) -> list[dict]:
    """Build an anticlockwise square ring with its south-west corner at (x, y)."""
    return make_ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_csv_rows(path: str | Path) -> list[dict[str, str]]:
    """Read all rows from a directory of CSV files with headers, in filename order."""
    parts = (
        part.read_text().splitlines(keepends=True)
        for part in sorted(Path(path).glob("*.csv"))
    )
    return [row for lines in parts for row in csv.DictReader(lines)]


def _normalize_table(table: pa.Table) -> pa.Table:
    """Flatten lists of at most two elements into separate columns and cast timestamps to naive UTC."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            padded = [[*items, None, None] for items in column.to_pylist()]
            for i in (0, 1):
                columns[f"{name}[{i}]"] = pa.array(
                    [items[i] for items in padded], column.type.value_type
                )
        else:
            columns[name] = (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
    return pa.table(columns)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-7."""
    actual, expected = (
        _normalize_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if is_float[name]:
            assert pc.is_null(actual[name]).equals(
                pc.is_null(expected[name])
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-7,
                atol,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def assert_close(
    actual: Sequence[Sequence], expected: Sequence[Sequence], atol: float = 1e-9
) -> None:
    """Assert that two lists of rows match in order, comparing floats approximately."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert tuple(actual_row) == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=atol)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
