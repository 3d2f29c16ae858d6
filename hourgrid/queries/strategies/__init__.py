"""Backtests of the funding long-short and trend-following strategies."""

from pyspark.sql import DataFrame, SparkSession

from hourgrid.functions.numeric import snap_to_zero
from hourgrid.operators import long_short, trend
from hourgrid.schemas import KEY_COLUMNS
from hourgrid.sources.market_data import MarketData


def funding_rank_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long-short book: each symbol's hourly rank, position, gross return, fee and funding cost."""
    book = long_short.build_long_short_book(
        MarketData(spark, folder).panel("funding_rate")
    )
    pnl_columns = (
        snap_to_zero(name, 1e-15).alias(name) for name in long_short.PNL_COLUMNS
    )
    return book.select(*KEY_COLUMNS, "rank", "position", *pnl_columns)


def funding_long_short_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly net return and equity from going long the bottom funding-rate quintile and short the top."""
    return long_short.long_short_returns(
        MarketData(spark, folder).panel("funding_rate")
    )


def active_long_short_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-short returns on active symbols only, to show the effect of ranking unlisted and delisted ones."""
    return long_short.long_short_returns(
        MarketData(spark, folder).panel("funding_rate"), active_only=True
    )


def realistic_long_short_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-short returns with active symbols only, no look-ahead, and funding charged only when it is paid."""
    return long_short.realistic_long_short_returns(
        MarketData(spark, folder).panel("funding_rate", carried=())
    )


def pnl_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute long-short PnL to price return, fees and funding by symbol and month, with subtotals."""
    return long_short.pnl_attribution(
        long_short.build_long_short_book(
            MarketData(spark, folder).panel("funding_rate")
        )
    )


def long_short_cost_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run a long-short parameter sweep over the signal, the fraction of symbols traded and the fee."""
    return long_short.run_cost_sweep(MarketData(spark, folder).panel("funding_rate"))


def strategy_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three strategies by Sharpe ratio, total return and maximum drawdown."""
    sparse_panel = MarketData(spark, folder).panel("funding_rate", carried=())
    return long_short.summarise_performance(
        long_short.compute_strategy_returns(sparse_panel)
    )


def sma_crossover_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and weekly moving averages, target position and cumulative returns per symbol and hour."""
    return trend.sma_crossover_returns(MarketData(spark, folder).panel()).select(
        *KEY_COLUMNS,
        "close",
        "sma_fast",
        "sma_slow",
        "target_position",
        "fwd_ret_1h",
        "strat_return",
        "cum_bh_return",
        "cum_strat_return",
    )


def sma_total_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's total return from trend following and from buy-and-hold."""
    return trend.compute_total_returns(sma_crossover_returns(spark, folder))


def sma_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest trend following per symbol over a grid of fast and slow window lengths."""
    return trend.sma_parameter_sweep(MarketData(spark, folder).panel())
