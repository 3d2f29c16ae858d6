"""Helpers for comparing results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hourgrid.queries.definitions import build_sql_definition

START = datetime(2022, 1, 1, tzinfo=UTC)


def timestamp_at(hour: float) -> datetime:
    """Return the timestamp at the given hour offset from ``START``."""
    return START + timedelta(hours=hour)


def epoch_millis_at(hour: float) -> int:
    return round(timestamp_at(hour).timestamp() * 1000)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with all timestamp columns cast to UTC, regardless of the source engine."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return to_arrow(data).to_pandas()


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    return to_arrow(df.orderBy(*order_by) if order_by else df).to_pylist()


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, ordered by symbol and timestamp by default."""
    order_by = order_by or [
        name for name in ("symbol", "timestamp") if name in df.columns
    ]
    return [row[column] for row in collect_records(df, *order_by)]


def run_sql_file(name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition with DuckDB against the tables in ``data_dir``."""
    return run_sql_statement(build_sql_definition(name), data_dir)


def run_sql_statement(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance: float = 0.0
) -> None:
    """Assert equal schemas and rows, ignoring row order. Numbers must match exactly or within a relative tolerance."""
    actual, expected = to_arrow(actual), to_arrow(expected)
    assert actual.schema == expected.schema
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    left, right = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    compare_options = (
        {"rtol": tolerance, "atol": tolerance * 1e-5}
        if tolerance
        else {"check_exact": True}
    )
    pd.testing.assert_frame_equal(
        left.to_pandas(), right.to_pandas(), **compare_options
    )
    # Compare null counts separately because pandas does not distinguish null from NaN.
    assert [column.null_count for column in left.columns] == [
        column.null_count for column in right.columns
    ]
