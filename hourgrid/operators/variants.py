"""Other views of the same data: filled candles, other returns, coarser bars and strictly point-in-time values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lit,
    log,
    struct,
    when,
)

from hourgrid.feeds import CANDLES, MARK_PRICE
from hourgrid.functions.numeric import positive_or_null
from hourgrid.functions.time import ceil_hour, hour_number, hour_start, add_hours
from hourgrid.functions.windows import lag_hours, last_known, expanding_frame
from hourgrid.grid import Grid
from hourgrid.operators.hourly import LINE_ORDER, VIOLATION, filter_valid_timestamps
from hourgrid.operators.panel import forward_fill, has_any_candle, densify_to_grid
from hourgrid.operators.selection import active_only, drop_null_rows
from hourgrid.schemas import KEY_COLUMNS, PRICE_COLUMNS

BAR_HOURS = {"4h": 4, "1d": 24, "1w": 168}

# Bars are counted from the first Monday of the epoch, 1970-01-05.
_FIRST_MONDAY_HOUR = 96
_AVAILABILITY_TIME_COLUMNS = {
    "funding_rate": "funding_time",
    "mark_price": "mark_time",
    "open_interest": "open_interest_time",
}


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Give active hours without a candle the last close as all four prices and zero volume, flagged ``is_filled``."""
    known = panel.withColumn("_close", last_known("close"))
    flagged = known.withColumn(
        "is_filled", expr("is_active AND data_quality IS NULL AND _close IS NOT NULL")
    )
    invented = dict.fromkeys(PRICE_COLUMNS, "_close") | {"volume": "0D"}
    return flagged.withColumns(
        {
            name: expr(f"IF(is_filled, {value}, {name})")
            for name, value in invented.items()
        }
    ).drop("_close")


def add_log_return(panel: DataFrame) -> DataFrame:
    """Add ``log_ret_1h``, which is null unless this close and the previous one are positive."""
    return panel.withColumn(
        "log_ret_1h",
        log(positive_or_null("close") / lag_hours(positive_or_null("close"))),
    )


def add_next_payment_time(sparse_panel: DataFrame) -> DataFrame:
    """Add the symbol's first later hour with a funding payment."""
    # A frame that grows is evaluated in linear time and one that shrinks in quadratic time, so walk backwards.
    backwards = Window.partitionBy("symbol").orderBy(desc("timestamp"))
    payment = when(col("funding_rate").isNotNull(), col("timestamp"))
    upcoming = sparse_panel.withColumn("_payment", lag(payment).over(backwards))
    return upcoming.withColumn(
        "next_payment_time", F.min("_payment").over(expanding_frame(backwards))
    ).drop("_payment")


def resample_bars(
    panel: DataFrame, periods: Mapping[str, int] = BAR_HOURS
) -> DataFrame:
    """Aggregate active candles into UTC bars of each named length in hours. Weeks start on Monday."""
    lengths = array(
        *(struct(lit(period), lit(hours)) for period, hours in periods.items())
    )
    candles = drop_null_rows(active_only(panel), "data_quality").withColumn(
        "_hour", hour_number()
    )
    candles = candles.select("*", inline(lengths).alias("period", "_length"))
    bar_start = hour_start(f"_hour - pmod(_hour - {_FIRST_MONDAY_HOUR}, _length)")
    return candles.groupBy("period", "symbol", bar_start.alias("bar_start")).agg(
        expr("min_by(open, timestamp) FILTER (WHERE open IS NOT NULL)").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        expr("max_by(close, timestamp) FILTER (WHERE close IS NOT NULL)").alias(
            "close"
        ),
        F.sum("volume").alias("volume"),
        F.sum("dollar_volume").alias("dollar_volume"),
        count("*").alias("candle_count"),
        count_if(col("data_quality") == VIOLATION).alias("violation_count"),
    )


def point_in_time_values(
    readings: DataFrame, universe: DataFrame, grid: Grid
) -> DataFrame:
    """For every panel hour, the latest funding rate, mark price and open interest known at its first instant.

    A line is known from its exact time; a mark price, being a close, from the end of its hour. Each value comes with
    that time. This is a backward as-of join without a range join: a line is filed under the first grid hour that can
    know it, the best line of each such hour is kept, and the result is carried forward.
    """
    known = when(col("feed") == MARK_PRICE.name, add_hours("timestamp", 1)).otherwise(
        col("time")
    )
    lines = filter_valid_timestamps(readings).withColumn("known", known)
    filed = lines.withColumn(
        "timestamp", greatest(ceil_hour("known"), lit(grid.first_hour))
    )
    best = filed.groupBy(*KEY_COLUMNS).agg(
        bool_or(col("feed") == CANDLES.name).alias("has_candle"),
        *(
            F.max(
                when(col(value).isNotNull(), struct("known", *LINE_ORDER, value))
            ).alias(f"{value}_line")
            for value in _AVAILABILITY_TIME_COLUMNS
        ),
    )
    fields = {}
    for value, time in _AVAILABILITY_TIME_COLUMNS.items():
        fields |= {
            value: col(f"{value}_line.{value}"),
            time: col(f"{value}_line.known"),
        }
    observed = (
        best.withColumns(fields)
        .select(*KEY_COLUMNS, "has_candle", *fields)
        .join(universe, "symbol", "left_semi")
    )
    return forward_fill(
        densify_to_grid(observed, grid, has_any_candle()).drop("has_candle"),
        list(fields),
    )
