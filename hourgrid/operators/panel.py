"""Build the hourly panel: one row for every symbol and every hour of the grid.

A build needs two shuffles. The first aggregates readings by symbol and hour, which removes any skew, and the second
partitions the result by symbol. Missing hours are generated after the last shuffle, and all downstream per-symbol
windows and aggregations reuse that partitioning.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from hourgrid.feeds import CANDLES
from hourgrid.functions.numeric import relative_change
from hourgrid.functions.time import hour_number, hour_start, utc_day
from hourgrid.functions.windows import (
    lag_hours,
    symbol_window,
    last_known,
    lead_hours,
    unbounded_frame,
)
from hourgrid.grid import Grid, as_date
from hourgrid.operators.hourly import align_feeds, filter_valid_timestamps
from hourgrid.schemas import KEY_COLUMNS


def filter_candle_readings(readings: DataFrame) -> DataFrame:
    """Return the candle readings with a valid timestamp. Spark prunes the other feeds' scans from the plan."""
    return filter_valid_timestamps(readings.filter(col("feed") == CANDLES.name))


def get_panel_symbols(readings: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the symbols a panel would contain: universe symbols with at least one candle."""
    return (
        filter_candle_readings(readings)
        .select("symbol")
        .distinct()
        .join(universe, "symbol", "left_semi")
    )


def latest_candle_day(readings: DataFrame) -> date | None:
    """Return the UTC date of the latest candle across all symbols. This scans a single column."""
    return filter_candle_readings(readings).agg(utc_day("max(timestamp)")).first()[0]


def resolve_grid(
    readings: DataFrame, end_date: str | date | None = None, **options
) -> Grid:
    """Return the grid through ``end_date`` (default: the latest candle date), or an empty grid if neither exists."""
    end = latest_candle_day(readings) if end_date is None else as_date(end_date)
    return Grid(end, **options) if end else Grid.empty(**options)


def has_any_candle() -> Column:
    """Return whether each aligned row's symbol has a candle in any hour, including hours outside the grid."""
    return bool_or("has_candle").over(unbounded_frame(symbol_window()))


def densify_to_grid(
    observed: DataFrame,
    grid: Grid,
    predicate: Column | bool = True,
    from_first_row: bool = False,
) -> DataFrame:
    """Reindex hourly rows to the grid, adding null rows for missing hours and dropping rows outside the grid.

    Each row is exploded through the hour before the next row, which avoids joining or shuffling a grid table.

    Args:
        predicate: a symbol-level filter. If it is a window expression, it is evaluated in the same pass.
        from_first_row: start each symbol at its first row instead of at the start of the grid.
    """
    value_columns = [name for name in observed.columns if name not in KEY_COLUMNS]
    windowed = observed.withColumns(
        {
            "_row": row_number().over(symbol_window()),
            "_next": lead_hours("timestamp"),
            "_wanted": lit(predicate),
        }
    )
    hour = hour_number()
    grid_hours = grid.hour_numbers
    start = greatest(
        hour if from_first_row else when(col("_row") > 1, hour), lit(grid_hours.start)
    )
    stop = least(hour_number("_next"), lit(grid_hours.stop))
    spans = windowed.withColumns({"_own": hour, "_start": start, "_stop": stop})
    dense = spans.filter("_wanted AND _start < _stop").selectExpr(
        "*", "explode(sequence(_start, _stop - 1)) AS _hour"
    )
    value_exprs = (
        expr(f"IF(_hour = _own, `{name}`, NULL) AS `{name}`") for name in value_columns
    )
    return dense.select("symbol", hour_start("_hour").alias("timestamp"), *value_exprs)


def forward_fill(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill ``columns`` per symbol with no fill limit. Leading nulls are preserved."""
    return panel.withColumns({name: last_known(name) for name in columns})


def trade_bounds() -> tuple[Column, Column]:
    """Return window expressions for each symbol's first and last hour with positive volume."""
    trade_timestamp = expr("IF(volume > 0, timestamp, NULL)")
    window = unbounded_frame(symbol_window())
    return F.min(trade_timestamp).over(window), F.max(trade_timestamp).over(window)


def mark_active(panel: DataFrame) -> DataFrame:
    """Add ``is_active``: true from the first through the last hour with positive volume, including gaps."""
    return panel.withColumn(
        "is_active", coalesce(col("timestamp").between(*trade_bounds()), lit(False))
    )


def dollar_volume(panel: DataFrame) -> DataFrame:
    return panel.withColumn("dollar_volume", expr("close * volume"))


def next_funding_rate(panel: DataFrame) -> DataFrame:
    """Add the next hour's funding rate."""
    return panel.withColumn("next_funding_rate", lead_hours("funding_rate"))


def add_trailing_return(
    panel: DataFrame, hours: int, name: str, bridge_gaps: bool = False
) -> DataFrame:
    """Add the simple return over the trailing ``hours``.

    The return is null if either close is missing. With ``bridge_gaps``, closes are forward-filled first, so the hourly
    return is 0 inside a gap and the full price change is attributed to the first hour after it.
    """
    if not bridge_gaps:
        return panel.withColumn(
            name, relative_change("close", lag_hours("close", hours))
        )
    filled = panel.withColumn("_close", last_known("close"))
    return filled.withColumn(
        name, relative_change("_close", lag_hours("_close", hours))
    ).drop("_close")


def hourly_return(
    panel: DataFrame, bridge_gaps: bool = False, name: str = "ret_1h"
) -> DataFrame:
    """Add the one-hour trailing return. See :func:`add_trailing_return`."""
    return add_trailing_return(panel, 1, name, bridge_gaps)


def forward_return(panel: DataFrame) -> DataFrame:
    """Add the simple return over the next hour."""
    return panel.withColumn("fwd_ret_1h", relative_change(lead_hours("close"), "close"))


def derive_columns(dense: DataFrame, fill_columns: Sequence[str]) -> DataFrame:
    """Add the panel's derived columns to densified rows and forward-fill ``fill_columns``, skipping absent inputs."""
    available_columns = dense.columns
    # This ordering lets Spark collapse the window operations into a single pass.
    panel = (
        dense.transform(mark_active).transform(hourly_return).transform(forward_return)
    )
    panel = dollar_volume(
        forward_fill(
            panel, [name for name in fill_columns if name in available_columns]
        )
    )
    return next_funding_rate(panel) if "funding_rate" in available_columns else panel


def build_panel(
    readings: DataFrame, universe: DataFrame, grid: Grid, in_symbol_ranges: bool = False
) -> DataFrame:
    """Build the panel for all universe symbols with at least one candle.

    The columns in ``grid.carried`` are forward-filled; candles never are. Readings outside the grid contribute no
    values. ``readings`` must contain ``close`` and ``volume``; other feed columns are included if present.

    With ``in_symbol_ranges``, the second shuffle uses range instead of hash partitioning, so the result can be written
    in symbol order without a third shuffle.
    """
    aligned = align_feeds(readings).join(universe, "symbol", "left_semi")
    return build_panel_from_aligned(
        aligned.repartitionByRange("symbol") if in_symbol_ranges else aligned, grid
    )


def build_panel_from_aligned(aligned: DataFrame, grid: Grid) -> DataFrame:
    """Build the panel from aligned hourly rows, keeping only symbols with at least one candle."""
    return derive_columns(
        densify_to_grid(aligned, grid, has_any_candle()).drop("has_candle"),
        grid.carried,
    )
