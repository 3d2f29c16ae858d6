"""Hourly long-short portfolios: long the symbols with the lowest signal, short those with the highest."""

import math
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from hourgrid.functions import ColumnOrName, as_column
from hourgrid.functions.numeric import snap_to_zero, has_multiple_values
from hourgrid.functions.time import HOURS_PER_YEAR, month_label, utc_month
from hourgrid.functions.windows import (
    cross_section_rank,
    lag_hours,
    expanding_frame,
    market_window,
)
from hourgrid.operators.panel import forward_fill, next_funding_rate
from hourgrid.operators.selection import (
    drop_null_rows,
    aggregate_hourly_by_setting,
    append_null_row,
)
from hourgrid.operators.trend import add_trend_signal

# Transaction cost per unit of position traded: the average of the maker and taker fees.
FEE_RATE = 0.0004
LONG_BELOW = 0.2
SHORT_ABOVE = 0.8

PNL_COLUMNS = ["gross_ret", "txn_cost", "funding_cost", "net_ret"]


class Signal(NamedTuple):
    """A value to rank symbols by, and whether nulls count towards the size of the cross-section."""

    value: ColumnOrName
    count_nulls: bool = True


def rank_signals(panel: DataFrame, signals: Mapping[str, Signal]) -> DataFrame:
    """Add each signal's rank as ``<name>``, its previous-hour rank as ``<name>_before``, and ``is_first_hour``.

    Every hour of a dense panel has the same symbols, so the lagged rank equals the rank of the lagged value.
    Lagging *before* ranking therefore avoids two extra shuffles: back by symbol, then by hour again.
    """
    signal_columns = {}
    for name, signal in signals.items():
        signal_columns |= {
            name: as_column(signal.value),
            f"{name}_before": lag_hours(signal.value),
        }
    lagged = panel.withColumns(
        signal_columns | {"is_first_hour": lag_hours("timestamp").isNull()}
    )
    return lagged.withColumns(
        {
            column: cross_section_rank(column, signal.count_nulls)
            for name, signal in signals.items()
            for column in (name, f"{name}_before")
        }
    )


def quantile_position(
    rank: ColumnOrName, low: float = LONG_BELOW, high: float = SHORT_ABOVE
) -> Column:
    """Return 1 for a rank strictly below ``low``, -1 strictly above ``high``, and 0 otherwise, including for null."""
    rank = as_column(rank)
    return when(rank > high, -1).when(rank < low, 1).otherwise(0)


def add_positions(
    ranked: DataFrame, rank_col: str, low: float = LONG_BELOW, high: float = SHORT_ABOVE
) -> DataFrame:
    """Add ``position`` and ``held``, the previous hour's position (null in the first hour)."""
    position, prev_position = _build_position_columns(rank_col, low, high)
    return ranked.withColumns({"position": position, "held": prev_position})


def gross_return(book: DataFrame) -> DataFrame:
    return book.withColumn("gross_ret", expr("held * ret_1h"))


def transaction_cost(book: DataFrame, rate: float = FEE_RATE) -> DataFrame:
    """Add ``txn_cost``. Reversing a position incurs twice the fee."""
    return book.withColumn("txn_cost", rate * expr("abs(position - held)"))


def funding_cost(book: DataFrame) -> DataFrame:
    """Add ``funding_cost``. On a forward-filled panel, this charges the full funding period's rate every hour."""
    return book.withColumn("funding_cost", expr("position * funding_rate"))


def net_return(book: DataFrame) -> DataFrame:
    """Add ``net_ret``, which is null if any of its components is null."""
    return book.withColumn("net_ret", expr("gross_ret - txn_cost - funding_cost"))


def build_long_short_book(
    panel: DataFrame,
    signal: ColumnOrName = "next_funding_rate",
    low: float = LONG_BELOW,
    high: float = SHORT_ABOVE,
    rate: float = FEE_RATE,
    active_only: bool = False,
) -> DataFrame:
    """Add ``rank``, ``position``, ``held`` and the four PnL columns to a dense panel.

    By default, the signal has a one-hour look-ahead bias and inactive symbols are ranked too. With ``active_only``,
    inactive symbols stay flat and percentile ranks are relative to the symbols actually ranked. See also
    :func:`realistic_long_short_returns`.
    """
    ranking_signal = _mask_inactive_signal(signal) if active_only else Signal(signal)
    positions = add_positions(
        rank_signals(panel, {"rank": ranking_signal}), "rank", low, high
    )
    return _add_pnl_columns(positions, rate).drop("rank_before", "is_first_hour")


def compute_portfolio_return(book: DataFrame) -> DataFrame:
    """Compute the mean ``net_ret`` per hour, including flat symbols and excluding null returns."""
    return book.groupBy("timestamp").agg(avg("net_ret").alias("net_ret"))


def add_equity_curve(returns: DataFrame) -> DataFrame:
    """Add ``equity``, the cumulative sum of ``net_ret``. It is null for null returns and resumes afterwards."""
    return returns.withColumn(
        "equity",
        when(
            col("net_ret").isNotNull(),
            F.sum("net_ret").over(expanding_frame(market_window())),
        ),
    )


def long_short_returns(
    panel: DataFrame, signal: ColumnOrName = "next_funding_rate", **rules
) -> DataFrame:
    """Return ``timestamp, net_ret, equity`` for the hourly rebalanced portfolio from :func:`build_long_short_book`."""
    return add_equity_curve(
        compute_portfolio_return(build_long_short_book(panel, signal, **rules))
    )


def realistic_long_short_returns(
    sparse_panel: DataFrame, rate: float = FEE_RATE
) -> DataFrame:
    """Compute hourly ``longs``, ``shorts``, ``net_ret`` and ``equity`` for a tradable version of the funding strategy.

    Only active symbols are ranked, by their most recently paid funding rate. Funding is charged only in payment hours,
    and the return is averaged over the symbols held or traded.
    """
    ranked = rank_signals(
        _add_funding_payments(sparse_panel),
        {"rank": _mask_inactive_signal("funding_rate")},
    )
    hourly_returns = (
        _add_realised_return(ranked, "rank", rate)
        .groupBy("timestamp")
        .agg(
            expr("count_if(position = 1)").alias("longs"),
            expr("count_if(position = -1)").alias("shorts"),
            _mean_realised_return().alias("net_ret"),
        )
    )
    return add_equity_curve(hourly_returns)


def sharpe_ratio(
    returns: ColumnOrName, periods_per_year: int = HOURS_PER_YEAR
) -> Column:
    """Aggregate returns into an annualised Sharpe ratio with a zero risk-free rate; null unless the returns vary."""
    return when(
        has_multiple_values(returns),
        try_divide(avg(returns), stddev_samp(returns)) * math.sqrt(periods_per_year),
    )


def summarise_performance(hourly_returns: DataFrame) -> DataFrame:
    """Compute performance metrics from ``timestamp`` and one return column per strategy, ignoring null returns.

    ``max_drawdown`` is the largest peak-to-trough decline in cumulative return, counting the initial 0 as a peak.
    """
    series = append_null_row(hourly_returns).unpivot(
        "timestamp", None, "strategy", "ret"
    )
    window = expanding_frame(market_window("strategy"))
    series = series.withColumn("equity", F.sum("ret").over(window))
    series = series.withColumn(
        "drawdown", greatest(F.max("equity").over(window), lit(0.0)) - col("equity")
    )
    return series.groupBy("strategy").agg(
        count("ret").alias("hours"),
        avg("ret").alias("mean_ret"),
        stddev_samp("ret").alias("std_ret"),
        F.sum("ret").alias("total_ret"),
        sharpe_ratio("ret").alias("sharpe"),
        F.max("drawdown").alias("max_drawdown"),
    )


def compute_strategy_returns(sparse_panel: DataFrame) -> DataFrame:
    """Compute hourly returns for both funding strategies and for trend following in a single pass over the panel."""
    signals = {
        "rank": Signal("next_funding_rate"),
        "tradable_rank": _mask_inactive_signal("funding_rate"),
    }
    ranked = rank_signals(
        add_trend_signal(next_funding_rate(_add_funding_payments(sparse_panel))),
        signals,
    )
    books = _add_realised_return(
        _add_pnl_columns(add_positions(ranked, "rank"), FEE_RATE),
        "tradable_rank",
        FEE_RATE,
    )
    return books.groupBy("timestamp").agg(
        avg("net_ret").alias("funding_long_short"),
        _mean_realised_return().alias("realistic_long_short"),
        avg("strat_return").alias("sma_crossover"),
    )


def pnl_attribution(book: DataFrame) -> DataFrame:
    """Break down the portfolio's PnL components by symbol and month, with subtotals labelled ``*``.

    Each row has the same weight as in the hourly mean return, so every ``level`` sums to the final equity.
    """
    with_counts = drop_null_rows(book, "net_ret").withColumn(
        "peers", count("*").over(Window.partitionBy("timestamp"))
    )
    monthly_pnl = with_counts.groupBy("symbol", utc_month().alias("month")).agg(
        count("*").alias("row_count"),
        expr("count_if(txn_cost > 0)").alias("trades"),
        *(expr(f"sum({name} / peers)").alias(name) for name in PNL_COLUMNS),
    )
    totals = monthly_pnl.cube("symbol", "month").agg(
        get(
            lit(["symbol_month", "symbol", "month", "total"]), grouping_id().cast("int")
        ).alias("level"),
        F.sum("row_count").alias("row_count"),
        F.sum("trades").alias("trades"),
        *(snap_to_zero(F.sum(name), 1e-12).alias(name) for name in PNL_COLUMNS),
    )
    labelled = totals.withColumn("month", month_label("month")).fillna(
        "*", ["symbol", "month"]
    )
    return labelled.select(
        "level", "symbol", "month", "row_count", "trades", *PNL_COLUMNS
    )


def run_cost_sweep(
    panel: DataFrame,
    signals: Sequence[str] = ("next_funding_rate", "funding_rate"),
    tail_percents: Sequence[int] = (10, 20, 30),
    fees_bps: Sequence[int] = (0, 4, 10),
) -> DataFrame:
    """Compute hours, total return, Sharpe ratio and turnover of :func:`long_short_returns` per parameter combination.

    Each signal is ranked once. Returns are linear in the fee, so fees are applied to the hourly means.
    """
    ranked = rank_signals(
        panel, {f"{signal}_rank": Signal(signal) for signal in signals}
    )
    metrics = {}
    for signal, tail_pct in product(signals, tail_percents):
        position, prev_position = _build_position_columns(
            f"{signal}_rank", tail_pct / 100, (100 - tail_pct) / 100
        )
        turnover = F.abs(position - prev_position)
        pre_fee_return = prev_position * col("ret_1h") - position * col("funding_rate")
        metrics[signal, tail_pct] = struct(
            avg(pre_fee_return).alias("before_fees"),
            avg(when(pre_fee_return.isNotNull(), turnover)).alias("mean_trade"),
            F.sum(turnover).alias("turnover"),
        )
    hourly_metrics = aggregate_hourly_by_setting(
        ranked, ("signal", "tail_pct"), metrics
    ).select("*", "figure.*")
    with_fees = hourly_metrics.withColumn("fee_bps", explode(lit(list(fees_bps))))
    with_fees = with_fees.withColumn(
        "net_ret", expr("before_fees - fee_bps / 10000 * mean_trade")
    )
    return with_fees.groupBy("signal", "tail_pct", "fee_bps").agg(
        count("net_ret").alias("hours"),
        F.sum("net_ret").alias("total_ret"),
        sharpe_ratio("net_ret").alias("sharpe"),
        F.sum("turnover").alias("turnover"),
    )


def _build_position_columns(
    rank_col: str, low: float, high: float
) -> tuple[Column, Column]:
    prev_position = when(
        ~col("is_first_hour"), quantile_position(f"{rank_col}_before", low, high)
    )
    return quantile_position(rank_col, low, high), prev_position


def _add_pnl_columns(positions: DataFrame, rate: float) -> DataFrame:
    return net_return(funding_cost(transaction_cost(gross_return(positions), rate)))


def _add_funding_payments(sparse_panel: DataFrame) -> DataFrame:
    """Copy each payment hour's rate to ``paid``, then forward-fill ``funding_rate``."""
    return forward_fill(
        sparse_panel.withColumn("paid", col("funding_rate")), ["funding_rate"]
    )


def _mask_inactive_signal(signal: ColumnOrName) -> Signal:
    return Signal(when(col("is_active"), as_column(signal)), count_nulls=False)


def _add_realised_return(ranked: DataFrame, rank_col: str, rate: float) -> DataFrame:
    """Add ``realised_ret`` for the symbols that are held or traded; the book starts flat."""
    book = add_positions(ranked, rank_col).fillna({"held": 0})
    net_ret = expr(
        "held * coalesce(ret_1h, 0) - held * coalesce(paid, 0)"
    ) - rate * expr("abs(position - held)")
    return book.withColumn(
        "realised_ret", when(expr("position != 0 OR held != 0"), net_ret)
    )


def _mean_realised_return() -> Column:
    return coalesce(avg("realised_ret"), lit(0.0))
