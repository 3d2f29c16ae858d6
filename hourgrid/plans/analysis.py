"""Analyses that run on a slice of the published panel, without reading raw feeds.

A slice is treated as the whole panel: lookback windows, positions and cumulative metrics reset at its start, and ranks
cover only the loaded symbols. Stored columns are not recomputed, so forward-looking values in the last hour still
reflect data beyond the slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hourgrid.functions.numeric import snap_to_zero
from hourgrid.grid import Instant
from hourgrid.operators import symbols as symbol_table
from hourgrid.operators.factors import momentum_funding_factors
from hourgrid.operators.long_short import (
    add_equity_curve,
    build_long_short_book,
    long_short_returns,
    compute_portfolio_return,
)
from hourgrid.operators.trend import sma_crossover_returns, compute_total_returns
from hourgrid.schemas import KEY_COLUMNS
from hourgrid.storage.snapshots import load_metadata, load_panel


def factors_and_strategies(panel: DataFrame) -> DataFrame:
    """Combine both factors, the long-short book and equity, and the trend position, growth and totals for each row.

    A metric is null where its analysis has no row: factors in inactive hours, and trend metrics before the slow moving
    average is available.
    """
    book = build_long_short_book(panel)
    trend = sma_crossover_returns(panel)
    metrics = (
        book.select(
            *KEY_COLUMNS, "position", snap_to_zero("net_ret", 1e-15).alias("net_ret")
        )
        .join(
            add_equity_curve(compute_portfolio_return(book)).drop("net_ret"),
            "timestamp",
        )
        .join(compute_total_returns(trend), "symbol", "left")
        .join(
            momentum_funding_factors(panel).select(
                *KEY_COLUMNS, "mom_24h", "avg_funding_8h"
            ),
            KEY_COLUMNS,
            "left",
        )
        .join(
            trend.select(
                *KEY_COLUMNS, "target_position", "cum_bh_return", "cum_strat_return"
            ),
            KEY_COLUMNS,
            "left",
        )
    )
    return metrics.select(
        *KEY_COLUMNS,
        *("mom_24h", "avg_funding_8h"),
        *("position", "net_ret", "equity"),
        *(
            "target_position",
            "cum_bh_return",
            "cum_strat_return",
            "strategy_total",
            "buy_hold_total",
        ),
    )


ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "all": factors_and_strategies,
    "factors": momentum_funding_factors,
    "long-short": long_short_returns,
    "trend": sma_crossover_returns,
    "trend-totals": lambda panel: compute_total_returns(sma_crossover_returns(panel)),
}


def analyse_slice(
    spark: SparkSession,
    root: str,
    start: Instant | None = None,
    end: Instant | None = None,
    symbols: Sequence[str] | None = None,
    listed_before: Instant | None = None,
    analysis: str = "all",
) -> DataFrame:
    """Run one of the :data:`ANALYSES` on a slice of the latest snapshot in a data directory.

    Args:
        start, end, symbols: see :func:`~hourgrid.storage.snapshots.load_panel`.
        listed_before: keep only symbols listed before this time, according to the stored symbol table.
    """
    if analysis not in ANALYSES:
        raise ValueError(
            f"Unknown analysis {analysis!r}; choose from {', '.join(ANALYSES)}"
        )
    panel = load_panel(spark, root, start, end, symbols)
    if listed_before:
        panel = symbol_table.listed_before(
            panel, load_metadata(spark, root), listed_before
        )
    return ANALYSES[analysis](panel)
