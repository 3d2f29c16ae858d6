"""Trend following: long while the fast moving average is above the slow one, short while it is below."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, signum, when

from hourgrid.functions.numeric import snap_to_zero
from hourgrid.functions.windows import lag_hours, symbol_window, expanding_frame
from hourgrid.operators.rolling import add_moving_averages
from hourgrid.operators.selection import drop_null_rows

FAST_HOURS = 24
SLOW_HOURS = 168

# When prices are flat the two averages differ only by rounding error, which must not trigger a signal.
_TIE_TOLERANCE = 1e-9


def add_crossover_position(averages: DataFrame) -> DataFrame:
    """Add ``target_position``, the sign of ``sma_fast - sma_slow``: 1, -1, or 0 for a tie; null if either is null."""
    spread = col("sma_fast") - col("sma_slow")
    is_tie = F.abs(spread) <= _TIE_TOLERANCE * F.abs("sma_slow")
    return averages.withColumn(
        "target_position", when(is_tie, 0.0).otherwise(signum(spread))
    )


def add_strategy_return(positions: DataFrame) -> DataFrame:
    """Add ``strat_return``, the position's return over the next hour before costs."""
    return positions.withColumn("strat_return", expr("target_position * fwd_ret_1h"))


def add_trend_signal(
    panel: DataFrame, fast: int = FAST_HOURS, slow: int = SLOW_HOURS
) -> DataFrame:
    """Add the fast and slow moving averages, target position and strategy return to every row."""
    return add_strategy_return(
        add_crossover_position(
            add_moving_averages(panel, {"sma_fast": fast, "sma_slow": slow})
        )
    )


def cumulative_growth(return_column: str) -> Column:
    """Return the cumulative product of ``1 + return_column`` per symbol. A null return only nulls its own row."""
    return when(
        col(return_column).isNotNull(),
        F.product(1 + col(return_column)).over(expanding_frame(symbol_window())),
    )


def sma_crossover_returns(
    panel: DataFrame, fast: int = FAST_HOURS, slow: int = SLOW_HOURS
) -> DataFrame:
    """Compute cumulative strategy and buy-and-hold growth for the rows that have a slow moving average."""
    return drop_null_rows(add_trend_signal(panel, fast, slow), "sma_slow").withColumns(
        {
            "cum_bh_return": cumulative_growth("fwd_ret_1h"),
            "cum_strat_return": cumulative_growth("strat_return"),
        }
    )


def compute_total_returns(crossover_returns: DataFrame) -> DataFrame:
    """Compute the total strategy and buy-and-hold returns per symbol.

    Totals are taken as of the second-to-last row, since the last row has no following hour to earn a return in.
    """
    totals = {
        "as_of": col("timestamp"),
        "strategy_total": snap_to_zero(col("cum_strat_return") - 1, 1e-10),
        "buy_hold_total": snap_to_zero(col("cum_bh_return") - 1, 1e-10),
    }
    lagged = crossover_returns.withColumns(
        {name: lag_hours(value) for name, value in totals.items()}
    )
    return lagged.groupBy("symbol").agg(
        count("*").alias("row_count"),
        *(max_by(name, "timestamp").alias(name) for name in totals),
    )


def sma_parameter_sweep(
    panel: DataFrame,
    fast: Sequence[int] = (6, 12, 24),
    slow: Sequence[int] = (48, 96, 168),
) -> DataFrame:
    """Compute position hours and growth per symbol and pair of window sizes. Each moving average is computed once."""
    averages = add_moving_averages(
        panel, {f"sma_{hours}": hours for hours in (*fast, *slow)}
    )
    pairs = ", ".join(
        f"struct({fast_n} AS fast_hours, {slow_n} AS slow_hours, sma_{fast_n} AS sma_fast, sma_{slow_n} AS sma_slow)"
        for fast_n, slow_n in product(fast, slow)
    )
    returns = add_strategy_return(
        add_crossover_position(
            averages.selectExpr("symbol", "fwd_ret_1h", f"inline(array({pairs}))")
        )
    )
    return (
        drop_null_rows(returns, "strat_return")
        .groupBy("symbol", "fast_hours", "slow_hours")
        .agg(
            count("*").alias("hours"),
            expr("count_if(target_position = 1)").alias("long_hours"),
            expr("count_if(target_position = -1)").alias("short_hours"),
            F.product(1 + col("strat_return")).alias("strategy_growth"),
            F.product(1 + col("fwd_ret_1h")).alias("buy_hold_growth"),
        )
    )
