"""Helpers for filtering, combining and previewing panels."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    desc,
    get,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from hourgrid.grid import Instant, as_instant
from hourgrid.schemas import KEY_COLUMNS

# Two million 8-byte hashes produce a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def filter_symbols(rows: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter rows to the given symbols. ``None`` or an empty list keeps all rows."""
    return (
        rows.filter(
            col("symbol").isin(*([symbols] if isinstance(symbols, str) else symbols))
        )
        if symbols
        else rows
    )


def filter_time(
    rows: DataFrame, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Filter rows to a time range. Bounds are optional, inclusive and in UTC; a date without a time means midnight."""
    if start:
        rows = rows.filter(col("timestamp") >= as_instant(start))
    if end:
        rows = rows.filter(col("timestamp") <= as_instant(end))
    return rows


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop rows that match none of ``keys`` before any shuffle, using a broadcast semi join.

    ``key_count`` is an upper bound on the number of keys. This is only an optimisation, so the caller must still apply
    an exact filter: keys are compared by hash, and all rows are kept if there are too many keys to broadcast, since
    shuffling raw rows on a skewed key would cost more.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    key_hash = xxhash64(*keys.columns)
    broadcast_keys = broadcast(keys.select(key_hash.alias("_key")))
    return (
        rows.withColumn("_key", key_hash)
        .join(broadcast_keys, "_key", "left_semi")
        .drop("_key")
    )


def active_only(panel: DataFrame) -> DataFrame:
    """Keep the hours from each symbol's first trade through its last."""
    return panel.filter("is_active")


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_active_returns(panel: DataFrame) -> DataFrame:
    """Keep the active rows with a non-null hourly return."""
    return drop_null_rows(active_only(panel), "ret_1h")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Does not trigger a shuffle."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it preserves a report's fixed groups on empty input."""
    return union_all(rows, rows.sparkSession.range(1, numPartitions=1).select())


def aggregate_hourly_by_setting(
    rows: DataFrame, labels: Sequence[str], metrics: Mapping[tuple, Column]
) -> DataFrame:
    """Compute one aggregate per setting and hour, returning ``timestamp``, the ``labels`` columns and ``figure``.

    All settings share one aggregation, so input rows are not duplicated. Every setting appears even on empty input.
    """
    hourly = rows.groupBy("timestamp").agg(array(*metrics.values()).alias("figures"))
    settings = (
        struct(*map(lit, setting), get("figures", i))
        for i, setting in enumerate(metrics)
    )
    return append_null_row(hourly).select(
        "timestamp", inline(array(*settings)).alias(*labels, "figure")
    )


def sort_panel(rows: DataFrame, by: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Sort by the given columns, by default symbol (in code-point order) and timestamp."""
    return rows.orderBy(*by)


def preview_panel(panel: DataFrame, rows: int = 5, tail: bool = False) -> DataFrame:
    """Return the first or last rows by symbol and timestamp, with ``place`` as the row number from that end.

    Each task keeps only its own top rows, which avoids a full sort of the panel.
    """
    sort_order = [desc(name) if tail else asc(name) for name in KEY_COLUMNS]
    return (
        panel.orderBy(*sort_order)
        .limit(rows)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )
