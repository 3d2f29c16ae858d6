"""Research tables covering market-wide statistics, funding and factor performance."""

import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    expr,
    lag,
    posexplode,
    row_number,
    std,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from hourgrid.functions.numeric import positive_or_null, relative_change, snap_to_zero
from hourgrid.functions.time import (
    HOURS_PER_YEAR,
    hour_number,
    month_label,
    utc_day,
    utc_month,
)
from hourgrid.functions.windows import (
    cross_section_window,
    lag_hours,
    symbol_window,
    lead_hours,
    expanding_frame,
    unbounded_frame,
    market_window,
)
from hourgrid.operators.factors import momentum
from hourgrid.operators.selection import (
    active_only,
    drop_null_rows,
    aggregate_hourly_by_setting,
)
from hourgrid.schemas import KEY_COLUMNS

# A ranking task buffers its rows once per sort. This many rows, summed over all of its sorts, use about 200 MB.
_MAX_SORTED_ROWS = 1_000_000


def market_index(panel: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute hourly index returns and levels over the active symbols.

    One index is equal-weighted; the other is weighted by the previous hour's open interest.
    """
    constituents = panel.select(
        "timestamp",
        expr("IF(is_active, ret_1h, NULL) AS ret"),
        lag_hours(positive_or_null("open_interest")).alias("weight"),
    )
    weighted_return = expr(
        "sum(ret * weight) / sum(weight) FILTER (WHERE ret IS NOT NULL)"
    )
    hourly = constituents.groupBy("timestamp").agg(
        count("ret").alias("members"),
        snap_to_zero(avg("ret"), 1e-15).alias("equal_ret"),
        snap_to_zero(weighted_return, 1e-15).alias("weighted_ret"),
    )
    return hourly.withColumns(
        {
            f"{kind}_level": base_level
            * F.product(expr(f"1 + coalesce({kind}_ret, 0)")).over(
                expanding_frame(market_window())
            )
            for kind in ("equal", "weighted")
        }
    )


def liquidity_universe(
    candles: DataFrame, top_n: int = 100, days: int = 30
) -> DataFrame:
    """Select each day's ``top_n`` symbols by dollar volume over the preceding ``days`` days.

    A symbol is eligible if it traded on the previous day, which avoids look-ahead bias. ``is_new`` flags new entrants.
    """
    volume_column = f"dollar_volume_{days}d"
    # Sum in time order so that identical histories give exactly equal sums. Ties are then broken by symbol.
    traded = (
        candles.filter("close > 0 AND volume > 0")
        .repartition("symbol")
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    daily = traded.groupBy("symbol", date_add(utc_day(), 1).alias("day")).agg(
        expr("sum(close * volume) AS traded")
    )
    lookback = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    eligible = daily.withColumn(volume_column, F.sum("traded").over(lookback))
    # Spark applies the limit within each task before it shuffles by day.
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc(volume_column), "symbol")
    )
    top_symbols = eligible.withColumn("place", rank).filter(col("place") <= top_n)
    was_member = date_sub("day", 1).eqNullSafe(
        lag("day").over(Window.partitionBy("symbol").orderBy("day"))
    )
    return top_symbols.select(
        "day", "place", "symbol", volume_column, (~was_member).alias("is_new")
    )


def survivorship_bias(panel: DataFrame) -> DataFrame:
    """Compute daily listing and delisting counts, and the mean return of all symbols versus survivors only.

    A survivor is a symbol that is active on the panel's last day.
    """
    daily = panel.groupBy("symbol", utc_day().alias("day")).agg(
        bool_or("is_active").alias("active"),
        (F.product(expr("IF(is_active, 1 + ret_1h, NULL)")) - 1).alias("ret"),
    )
    window = Window.partitionBy("symbol")
    active_day = expr("IF(active, day, NULL)")
    with_active_range = daily.withColumns(
        {
            "listed": F.min(active_day).over(window),
            "last_active": F.max(active_day).over(window),
            "end_date": F.max("day").over(window),
        }
    )
    return with_active_range.groupBy("day").agg(
        count_if("active").alias("active_symbols"),
        expr("count_if(day = listed)").alias("listings"),
        expr("count_if(day = last_active AND last_active < end_date)").alias(
            "delistings"
        ),
        avg("ret").alias("all_ret"),
        expr("avg(ret) FILTER (WHERE last_active = end_date)").alias("survivor_ret"),
    )


def max_drawdowns(panel: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in close price, with its peak, trough and recovery times."""
    closes = active_only(panel).filter("close > 0")
    # Structs compare field by field, so ties resolve to the latest peak and the earliest trough.
    with_peak = closes.withColumn(
        "peak",
        F.max(struct("close", "timestamp")).over(expanding_frame(symbol_window())),
    )
    drawdown = struct(
        expr("1 - close / peak.close AS depth"),
        (-hour_number()).alias("earliness"),
        "timestamp",
        "peak",
    )
    max_drawdowns = with_peak.withColumn(
        "worst", F.max(drawdown).over(unbounded_frame(symbol_window()))
    ).selectExpr(
        "symbol",
        "worst.depth AS max_drawdown",
        "IF(worst.depth > 0, worst.peak.timestamp, NULL) AS peak_time",
        "IF(worst.depth > 0, worst.timestamp, NULL) AS trough_time",
        "timestamp",
        "close >= worst.peak.close AS at_peak",
    )
    return max_drawdowns.groupBy(
        "symbol", "max_drawdown", "peak_time", "trough_time"
    ).agg(
        expr("min(timestamp) FILTER (WHERE at_peak AND timestamp > trough_time)").alias(
            "recovery_time"
        )
    )


def funding_carry(sparse_panel: DataFrame) -> DataFrame:
    """Compute the total and annualised funding paid by a long position in active hours, per symbol and month."""
    monthly = (
        active_only(sparse_panel)
        .groupBy("symbol", utc_month().alias("month"))
        .agg(
            count("*").alias("active_hours"),
            count("funding_rate").alias("payments"),
            expr("count_if(funding_rate > 0)").alias("positive_payments"),
            expr("coalesce(sum(funding_rate), 0)").alias("total_rate"),
        )
    )
    return monthly.withColumns(
        {
            "month": month_label("month"),
            "total_rate": snap_to_zero("total_rate", 1e-12),
            "annual_rate": snap_to_zero(
                col("total_rate") * HOURS_PER_YEAR / col("active_hours"), 1e-12
            ),
        }
    )


def funding_event_study(
    sparse_panel: DataFrame, max_offset: int = 8, rate_threshold: float = 0.0005
) -> DataFrame:
    """Compute the mean and standard deviation of active returns within ``max_offset`` hours of funding payments.

    Results are grouped by hour offset and funding rate band: ``high``, ``low`` or ``normal``.
    """
    returns = sparse_panel.withColumn("ret", expr("IF(is_active, ret_1h, NULL)"))
    windowed = returns.withColumn(
        "around",
        array(
            *(
                lead_hours("ret", offset)
                for offset in range(-max_offset, max_offset + 1)
            )
        ),
    )
    rate = col("funding_rate")
    band = (
        when(rate >= rate_threshold, "high")
        .when(rate <= -rate_threshold, "low")
        .otherwise("normal")
    )
    events = drop_null_rows(active_only(windowed), "funding_rate")
    observations = events.select(
        band.alias("band"), posexplode("around").alias("index", "ret")
    )
    return (
        drop_null_rows(observations, "ret")
        .groupBy("band", (col("index") - max_offset).alias("offset_hours"))
        .agg(
            count("*").alias("observations"),
            avg("ret").alias("mean_ret"),
            stddev_samp("ret").alias("std_ret"),
        )
    )


def momentum_quintile_returns(panel: DataFrame) -> DataFrame:
    """Compute the mean momentum and mean forward return of active symbols, per hour and momentum quintile."""
    window = Window.partitionBy("timestamp").orderBy("mom_24h", "symbol")
    ranked = drop_null_rows(active_only(momentum(panel)), "mom_24h").withColumns(
        {
            "place": row_number().over(window),
            "peers": count("*").over(unbounded_frame(window)),
        }
    )
    return (
        ranked.filter("peers >= 5")
        .groupBy(
            "timestamp",
            expr("CAST(5L * (place - 1) DIV peers + 1 AS INT)").alias("quintile"),
        )
        .agg(
            count("*").alias("symbols"),
            snap_to_zero(avg("mom_24h"), 1e-12).alias("mean_momentum"),
            snap_to_zero(avg("fwd_ret_1h"), 1e-12).alias("mean_fwd_ret"),
        )
    )


def factor_rank_correlation(
    panel: DataFrame,
    factors: Sequence[str],
    horizons: Sequence[int] = (1, 8, 24),
    min_symbols: int = 5,
    row_count: int | None = None,
) -> DataFrame:
    """Compute the mean and standard deviation of the information coefficient (IC) per factor column and horizon.

    The IC is the hourly Spearman correlation between a factor and the forward return. Each pair is ranked among the
    active symbols that have both values. The panel is shuffled once and sorted once per factor and per horizon, not
    once per pair. Spark would size the partitions for a single sort, so their number is derived from ``row_count``,
    the number of panel rows. An estimate is sufficient; if omitted, the rows are counted first.
    """
    forward_returns = {
        f"_return_{hours}h": relative_change(lead_hours("close", hours), "close")
        for hours in horizons
    }
    rows_to_sort = (panel.count() if row_count is None else row_count) * (
        len(factors) + len(forward_returns)
    )
    num_partitions = max(
        panel.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows_to_sort / _MAX_SORTED_ROWS),
    )
    rows = active_only(panel.withColumns(forward_returns)).repartition(
        num_partitions, "timestamp"
    )
    for columns, paired_columns in (
        (factors, forward_returns),
        (forward_returns, factors),
    ):
        for column in columns:
            rows = _add_average_ranks(rows, column, paired_columns)

    ic_exprs = {}
    for factor, (hours, return_column) in product(
        factors, zip(horizons, forward_returns)
    ):
        x = f"{factor}_with_{return_column}"
        y = f"{return_column}_with_{factor}"
        is_valid = f"count({x}) >= {min_symbols} AND min({x}) < max({x}) AND min({y}) < max({y})"
        correlation = f"covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y}))"
        ic_exprs[factor, hours] = expr(f"IF({is_valid}, {correlation}, NULL)")
    labels = ("factor", "horizon_hours")
    return (
        aggregate_hourly_by_setting(rows, labels, ic_exprs)
        .groupBy(*labels)
        .agg(
            count("figure").alias("hours"),
            avg("figure").alias("mean_ic"),
            std("figure").alias("std_ic"),
        )
    )


def _add_average_ranks(
    rows: DataFrame, value: str, paired_columns: Iterable[str]
) -> DataFrame:
    """Add ``<value>_with_<other>``: the average rank of ``value`` among the hour's rows where both are non-null.

    A frame spanning a row's ties would buffer them all in memory, and most rows in an hour can be tied. Only expanding
    frames are used instead, and the count preceding the first tied row is carried forward across the ties.
    """
    window = cross_section_window(value)
    masked_values = {
        f"{value}_with_{other}": expr(f"IF({other} IS NULL, NULL, {value})")
        for other in paired_columns
    }
    is_new_value = ~col(value).eqNullSafe(lag(value).over(window))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    with_counts = rows.withColumns(
        {
            name: when(is_new_value, count(masked).over(preceding))
            for name, masked in masked_values.items()
        }
    )
    return with_counts.withColumns(
        {
            name: when(
                masked.isNotNull(),
                (F.max(name).over(window) + 1 + count(masked).over(window)) / 2,
            )
            for name, masked in masked_values.items()
        }
    )
