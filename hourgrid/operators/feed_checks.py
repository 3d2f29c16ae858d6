"""Data quality checks on the raw feeds, run before the panel is built."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from hourgrid.feeds import (
    CANDLES,
    FUNDING,
    MARK_PRICE,
    OPEN_INTEREST,
    AUXILIARY_COLUMNS,
)
from hourgrid.functions.bitmaps import count_distinct_in_bucket, bitmap_bucket
from hourgrid.functions.time import hour_number, month_label, utc_month
from hourgrid.functions.windows import lag_hours, symbol_window, expanding_frame
from hourgrid.grid import Grid
from hourgrid.operators.hourly import (
    LINE_ORDER,
    VIOLATION,
    get_last_hourly_values,
    filter_valid_timestamps,
)
from hourgrid.operators.panel import filter_candle_readings, trade_bounds
from hourgrid.operators.selection import (
    drop_null_rows,
    filter_time,
    prefilter_by_keys,
    union_all,
)
from hourgrid.schemas import KEY_COLUMNS, OHLCV, PRICE_COLUMNS
from hourgrid.storage.scratch import materialize

REGULAR_FUNDING_HOURS = (1, 4, 8)

_FEED_FLAGS = {
    "has_candles": CANDLES,
    "has_funding": FUNDING,
    "has_mark_price": MARK_PRICE,
    "has_open_interest": OPEN_INTEREST,
}


def integrity_report(readings: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Count data quality issues per feed and symbol.

    Covers duplicate rows; invalid, duplicate and out-of-order timestamps; and null and negative values. Value checks
    apply to candle volume or an auxiliary feed's single value column; negative funding rates are valid. Ordering is
    checked within blocks of ``block_lines`` line numbers and then across block boundaries, so that even a single large
    file is processed in parallel.
    """
    blocks = _aggregate_line_blocks(readings, block_lines)
    file_window = Window.partitionBy("feed", "symbol", "path").orderBy("block")
    boundary_out_of_order = col("first_time") < expr(
        "lag(last_time) IGNORE NULLS"
    ).over(file_window)
    blocks = blocks.withColumn(
        "out_of_order",
        col("out_of_order") + when(boundary_out_of_order, 1).otherwise(0),
    )

    # Feeds sample at the same offsets within every hour, so count distinct timestamps as distinct hours per offset.
    time_counts = (
        filter_valid_timestamps(readings)
        .withColumns(
            {
                "hour": hour_number(),
                "offset": expr("unix_millis(time) - unix_millis(timestamp)"),
            }
        )
        .groupBy("feed", "symbol", "offset", bitmap_bucket("hour").alias("word"))
        .agg(count_distinct_in_bucket("hour").alias("distinct_times"))
    )
    return (
        union_all(blocks, time_counts)
        .groupBy("feed", "symbol")
        .agg(
            F.sum("line_count").alias("line_count"),
            expr("sum(row_count - line_count)").alias("repeated_rows"),
            expr("sum(line_count - usable_lines)").alias("unusable_lines"),
            expr("sum(usable_lines) - coalesce(sum(distinct_times), 0)").alias(
                "duplicate_times"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("out_of_order", "missing_values", "negative_values")
            ),
        )
    )


def _aggregate_line_blocks(readings: DataFrame, block_lines: int) -> DataFrame:
    """Compute integrity counts and the times of the first and last valid line for each block of a file."""
    value = coalesce(
        *(name for name in ("volume", *AUXILIARY_COLUMNS) if name in readings.columns)
    )
    line = struct("line_no", "time", (value < 0).alias("is_negative"))
    # Rows with the same line number are duplicates, so collect_set is bounded by block_lines entries.
    blocks = readings.groupBy(
        "feed", "symbol", "path", expr(f"line_no DIV {block_lines} AS block")
    ).agg(count("*").alias("row_count"), sort_array(collect_set(line)).alias("lines"))
    return blocks.withColumn(
        "timed", expr("filter(lines, line -> line.time IS NOT NULL)")
    ).selectExpr(
        "feed",
        "symbol",
        "path",
        "block",
        "row_count",
        "size(lines) AS line_count",
        "size(timed) AS usable_lines",
        "size(filter(timed, (line, n) -> line.time < get(timed, n - 1).time)) AS out_of_order",
        "size(filter(timed, line -> line.is_negative IS NULL)) AS missing_values",
        f"IF(feed = '{FUNDING.name}', 0, size(filter(timed, line -> line.is_negative))) AS negative_values",
        "try_element_at(timed, 1).time AS first_time",
        "try_element_at(timed, -1).time AS last_time",
    )


def estimate_feed_coverage(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count valid rows and estimate distinct symbols and symbol-hours per feed and month.

    Theta sketches are exact up to ``2 ** sketch_bits`` values, have a standard error of 0.8% beyond that at the
    default size, and are unaffected by row order or duplicates. The monthly sketches are merged into a total for each
    feed, with ``*`` as its month.
    """
    monthly_sketches = (
        filter_valid_timestamps(readings)
        .groupBy("feed", utc_month().alias("month"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64("symbol"), sketch_bits).alias("symbols"),
            theta_sketch_agg(xxhash64(*KEY_COLUMNS), sketch_bits).alias("symbol_hours"),
        )
    )
    coverage = monthly_sketches.groupingSets(
        [["feed", "month"], ["feed"]], "feed", "month"
    ).agg(
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(
                f"approx_{name}"
            )
            for name in ("symbols", "symbol_hours")
        ),
    )
    return coverage.withColumn("month", coalesce(month_label("month"), lit("*")))


def find_conflicting_candles(candles: DataFrame) -> DataFrame:
    """Find symbol-hours with conflicting OHLCV values. Exact duplicates are not conflicts."""
    valid_candles = filter_valid_timestamps(candles).select(
        *KEY_COLUMNS, *LINE_ORDER, *OHLCV
    )
    # Conflicts are rare, so prefilter with a cheap min/max aggregation before computing the distinct counts.
    version = struct(*OHLCV)
    conflict_flags = valid_candles.groupBy(*KEY_COLUMNS).agg(
        (F.min(version) != F.max(version)).alias("differs")
    )
    conflicting_keys = materialize(
        conflict_flags.filter("differs").select(*KEY_COLUMNS), "disputed"
    )
    conflict_stats = (
        prefilter_by_keys(valid_candles, conflicting_keys, conflicting_keys.count())
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_distinct(*LINE_ORDER).alias("line_count"),
            count_distinct("path").alias("file_count"),
            count_distinct(version).alias("version_count"),
            F.max("path").alias("winning_path"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
    )
    return conflict_stats.filter("version_count > 1")


def repair_candles(candles: DataFrame) -> DataFrame:
    """Repair flagged candles where possible and label each ``kept``, ``repaired`` or ``quarantined`` with a ``reason``.

    Only an invalid high-low range is safe to repair: high and low are set to the max and min of the four prices.
    """
    reason = (
        when(expr(" OR ".join(f"{name} IS NULL" for name in OHLCV)), "missing_value")
        .when(least(*PRICE_COLUMNS) <= 0, "bad_price")
        .when(col("volume") < 0, "negative_volume")
        .when(col("data_quality") == VIOLATION, "bad_range")
    )
    is_repairable = col("reason") == "bad_range"
    classified = candles.withColumn("reason", reason).withColumns(
        {
            "high": when(is_repairable, greatest(*PRICE_COLUMNS)).otherwise(
                col("high")
            ),
            "low": when(is_repairable, least(*PRICE_COLUMNS)).otherwise(col("low")),
            "action": when(col("reason").isNull(), "kept")
            .when(is_repairable, "repaired")
            .otherwise("quarantined"),
        }
    )
    return classified.select(*KEY_COLUMNS, *OHLCV, "action", "reason")


def zombie_periods(candles: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive zero-volume candles.

    Each run is classified by its position relative to the symbol's first and last trade.
    """
    first_trade, last_trade = trade_bounds()
    with_bounds = candles.withColumns(
        {"first_trade": first_trade, "last_trade": last_trade}
    )
    # Gaps and islands: hour number minus row number is constant within a consecutive run.
    idle = with_bounds.filter("volume = 0").withColumn(
        "run", hour_number() - row_number().over(symbol_window())
    )
    runs = idle.groupBy("symbol", "run", "first_trade", "last_trade").agg(
        F.min("timestamp").alias("run_start"),
        F.max("timestamp").alias("run_end"),
        count("*").alias("idle_hours"),
    )
    kind = (
        when(col("first_trade").isNull(), "never_traded")
        .when(col("first_trade") > col("run_end"), "before_first_trade")
        .when(col("last_trade") < col("run_start"), "after_last_trade")
        .otherwise("halt")
    )
    long_runs = runs.filter(col("idle_hours") >= min_hours)
    return long_runs.select(
        "symbol", "run_start", "run_end", "idle_hours", kind.alias("kind")
    )


def funding_schedule_runs(funding: DataFrame) -> DataFrame:
    """Find runs of consecutive funding payments with the same interval, in hours, since the previous payment."""
    payments = filter_valid_timestamps(funding).select(*KEY_COLUMNS).distinct()
    intervals = payments.withColumn(
        "interval_hours", hour_number() - lag_hours(hour_number())
    )
    intervals = intervals.withColumn(
        "changed", col("interval_hours") != lag_hours("interval_hours")
    )
    with_run_id = drop_null_rows(intervals, "interval_hours").withColumn(
        "run", count_if("changed").over(expanding_frame(symbol_window()))
    )
    runs = with_run_id.groupBy("symbol", "run").agg(
        F.min("timestamp").alias("run_start"),
        F.max("timestamp").alias("run_end"),
        F.min("interval_hours").alias("interval_hours"),
        count("*").alias("payments"),
    )
    return runs.drop("run").withColumn(
        "is_regular", col("interval_hours").isin(*REGULAR_FUNDING_HOURS)
    )


def reconcile_universe(
    readings: DataFrame, universe: DataFrame, grid: Grid
) -> DataFrame:
    """Report the available feeds and build ``outcome`` for every symbol in the universe or the readings.

    The outcome is derived from the symbol's candles within the grid, so no panel is needed.
    """
    has_timestamp = col("timestamp").isNotNull()
    feed_flags = readings.select(
        "symbol",
        *(
            (has_timestamp & (col("feed") == feed.name)).alias(flag)
            for flag, feed in _FEED_FLAGS.items()
        ),
    )
    candles = filter_candle_readings(readings).select(
        "feed", *KEY_COLUMNS, *LINE_ORDER, "open", "volume"
    )
    grid_candles = get_last_hourly_values(
        filter_time(candles, grid.first_hour, grid.last_hour)
    )
    flags = union_all(
        feed_flags,
        universe.selectExpr("symbol", "true AS requested"),
        grid_candles.selectExpr(
            "symbol", "open IS NOT NULL AS has_open", "volume > 0 AS has_trade"
        ),
    )
    symbol_flags = flags.groupBy("symbol").agg(
        *((count_if(flag) > 0).alias(flag) for flag in flags.columns[1:])
    )
    outcome = (
        when(~col("requested"), "not_requested")
        .when(~col("has_candles"), "skipped")
        .when(~col("has_open"), "empty")
        .when(~col("has_trade"), "never_active")
        .otherwise("built")
    )
    return symbol_flags.select("symbol", *_FEED_FLAGS, outcome.alias("outcome"))
