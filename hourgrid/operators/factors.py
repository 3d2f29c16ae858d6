"""Factors: per-symbol and cross-sectional signals. Each operator adds columns to a dense panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    signum,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from hourgrid.functions.numeric import (
    positive_or_null,
    relative_change,
    snap_to_zero,
    has_multiple_values,
)
from hourgrid.functions.windows import lag_hours, trailing_window
from hourgrid.operators.panel import add_trailing_return
from hourgrid.operators.rolling import (
    WindowSegment,
    aggregate_full_window,
    add_moving_stddevs,
    add_rolling_statistics,
)
from hourgrid.operators.selection import active_only, filter_active_returns


def momentum(panel: DataFrame, hours: int = 24, bridge_gaps: bool = False) -> DataFrame:
    """Add ``mom_<hours>h``, the simple return over that many hours. Gaps between the two closes are ignored."""
    return add_trailing_return(panel, hours, f"mom_{hours}h", bridge_gaps)


def average_funding(
    panel: DataFrame, hours: int = 3, name: str = "avg_funding_8h"
) -> DataFrame:
    """Add the rolling mean of the hourly funding rate, treating nulls as 0.

    Despite the legacy column name ``avg_funding_8h``, the default window has always been three hours.
    """
    return panel.withColumn(
        name, aggregate_full_window(avg, coalesce("funding_rate", lit(0.0)), hours)
    )


def momentum_funding_factors(panel: DataFrame) -> DataFrame:
    """Return active rows with ``mom_24h`` and ``avg_funding_8h``. Both lookback windows include inactive hours."""
    factors = active_only(panel.transform(momentum).transform(average_funding))
    return factors.withColumns(
        {name: snap_to_zero(name, 1e-15) for name in ("mom_24h", "avg_funding_8h")}
    )


def vwap_deviation(
    panel: DataFrame, notional: str = "dollar_volume", name: str = "vwap_deviation"
) -> DataFrame:
    """Add ``vwap_1h`` (``notional / volume``) and the close's relative deviation from it.

    ``dollar_volume`` is ``close * volume``, so it yields only rounding noise. Use ``quote_volume`` for the true VWAP.
    """
    with_vwap = panel.withColumn("vwap_1h", try_divide(notional, "volume"))
    return with_vwap.withColumn(name, relative_change("close", "vwap_1h"))


def add_vwap_factors(panel: DataFrame) -> DataFrame:
    """Add the true hourly and 24-hour VWAP and the close's deviation from each. Requires ``quote_volume``."""
    has_volume = F.expr("quote_volume > 0 AND volume > 0")
    notional, volume = (
        F.sum(when(has_volume, col(name))).over(trailing_window(24))
        for name in ("quote_volume", "volume")
    )
    with_vwap = vwap_deviation(
        panel.withColumn("vwap_24h", notional / volume), "quote_volume"
    )
    deviations = {
        "vwap_deviation": col("vwap_deviation"),
        "vwap_24h_deviation": relative_change("close", "vwap_24h"),
    }
    return with_vwap.withColumns(
        {name: snap_to_zero(value, 1e-12) for name, value in deviations.items()}
    )


def compute_risk_factors(panel: DataFrame) -> DataFrame:
    """Return active rows with trailing volatility, price range, dollar volume and illiquidity over complete windows."""
    rolling_stats = panel.withColumns(
        {
            "_high": aggregate_full_window(F.max, "high", 24),
            "_low": aggregate_full_window(F.min, "low", 24),
            "_movement": aggregate_full_window(F.sum, F.abs("ret_1h"), 24),
            "dollar_volume_24h": aggregate_full_window(F.sum, "dollar_volume", 24),
        }
    )
    factors = active_only(
        add_moving_stddevs(rolling_stats, {"vol_24h": 24, "vol_168h": 168})
    ).withColumns(
        {
            "range_24h": relative_change("_high", positive_or_null("_low")),
            "illiquidity_24h": col("_movement") / positive_or_null("dollar_volume_24h"),
        }
    )
    return factors.drop("_high", "_low", "_movement")


def add_hourly_aggregates(panel: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate over each hour's active symbols and join the results to all rows of that hour.

    The aggregates have one row per hour in the date range, so they are small enough to broadcast. The panel is read
    twice, but it is not shuffled and stays partitioned by symbol.
    """
    hourly_stats = (
        active_only(panel)
        .groupBy("timestamp")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return panel.join(broadcast(hourly_stats), "timestamp", "left")


def positioning_factors(panel: DataFrame) -> DataFrame:
    """Return active rows with crowding factors: 24-hour open interest and price changes, ``basis`` and ``regime``."""
    open_interest = positive_or_null("open_interest")
    price = positive_or_null("close")
    changes = panel.withColumns(
        {
            "oi_change_24h": relative_change(
                open_interest, lag_hours(open_interest, 24)
            ),
            "price_change_24h": relative_change(price, lag_hours(price, 24)),
            "basis": relative_change(price, positive_or_null("mark_price")),
        }
    )
    regime = F.expr(
        """CASE WHEN price_change_24h IS NULL OR oi_change_24h IS NULL THEN NULL
                WHEN price_change_24h = 0 OR oi_change_24h = 0 THEN 'flat'
                WHEN oi_change_24h > 0 THEN IF(price_change_24h > 0, 'new_longs', 'new_shorts')
                ELSE IF(price_change_24h > 0, 'shorts_closing', 'longs_closing') END"""
    )
    return active_only(changes).withColumn("regime", regime)


def add_open_interest_share(panel: DataFrame) -> DataFrame:
    """Add ``oi_share``: open interest divided by the hourly total across active symbols, using positive values only."""
    totals = add_hourly_aggregates(
        panel, _market=F.sum(positive_or_null("open_interest"))
    )
    return totals.withColumn(
        "oi_share", positive_or_null("open_interest") / col("_market")
    ).drop("_market")


def factor_zscores(panel: DataFrame, limit: float = 3.0) -> DataFrame:
    """Return active rows with hourly cross-sectional z-scores of momentum and funding, and their ``composite``.

    Z-scores are clipped to ``[-limit, limit]``, and are null in an hour with fewer than two distinct values.
    """
    inputs = {"z_momentum": "mom_24h", "z_funding": "funding_rate"}
    aggregates = {}
    for column in inputs.values():
        aggregates |= {
            f"_mean_{column}": avg(column),
            f"_std_{column}": when(has_multiple_values(column), stddev_samp(column)),
        }
    with_stats = active_only(add_hourly_aggregates(momentum(panel), **aggregates))

    def compute_zscore(column: str) -> Column:
        raw = F.expr(f"try_divide({column} - _mean_{column}, _std_{column})")
        return snap_to_zero(
            when(F.abs(raw) > limit, signum(raw) * limit).otherwise(raw), 1e-9
        )

    with_zscores = with_stats.withColumns(
        {name: compute_zscore(column) for name, column in inputs.items()}
    ).drop(*aggregates)
    return with_zscores.withColumn(
        "composite", snap_to_zero(F.expr("(z_momentum - z_funding) / 2"), 1e-9)
    )


def rolling_market_beta(
    panel: DataFrame, hours: int = 168, min_hours: int = 72
) -> DataFrame:
    """Compute the hourly ``market_ret``, rolling market ``beta`` and ``residual_ret`` for each active return.

    Beta is the least-squares slope over the ``hours`` before the row, and requires at least ``min_hours`` returns.
    """
    has_active_return = F.expr("is_active AND ret_1h IS NOT NULL")
    paired_returns = add_hourly_aggregates(panel, market_ret=avg("ret_1h")).withColumns(
        {
            "_x": when(has_active_return, col("market_ret")),
            "_y": when(has_active_return, col("ret_1h")),
        }
    )
    sum_terms = {
        "n": "IF(_x IS NULL, 0L, 1L)",
        "x": "_x",
        "y": "_y",
        "xx": "_x * _x",
        "xy": "_x * _y",
    }

    def aggregate_segment(segment_hours: int) -> Column:
        frame = trailing_window(segment_hours)
        return struct(
            F.min("_x").over(frame).alias("least"),
            F.max("_x").over(frame).alias("greatest"),
            *(
                F.sum(F.expr(term)).over(frame).alias(name)
                for name, term in sum_terms.items()
            ),
        )

    def merge_segments(segments: list[WindowSegment]) -> str:
        sums = [
            " + ".join(f"coalesce({segment.column}.{name}, 0)" for segment in segments)
            + f" AS {name}"
            for name in sum_terms
        ]
        extremes = [
            f"{name}(NULL, {', '.join(f'{segment.column}.{name}' for segment in segments)}) AS {name}"
            for name in ("least", "greatest")
        ]
        return f"struct({', '.join(sums + extremes)})"

    rolling_stats = filter_active_returns(
        add_rolling_statistics(
            paired_returns, {"_past": hours}, aggregate_segment, merge_segments, skip=1
        )
    )
    slope = "try_divide(_past.n * _past.xy - _past.x * _past.y, _past.n * _past.xx - _past.x * _past.x)"
    fitted = rolling_stats.withColumns(
        {
            "history_hours": col("_past.n"),
            "beta": F.expr(
                f"IF(_past.n >= {min_hours} AND _past.least < _past.greatest, {slope}, NULL)"
            ),
        }
    )
    fitted = fitted.withColumn(
        "residual_ret", F.expr("ret_1h - beta * market_ret")
    ).drop("_x", "_y", "_past")
    return fitted.withColumns(
        {
            name: snap_to_zero(name, 1e-12)
            for name in ("market_ret", "beta", "residual_ret")
        }
    )
