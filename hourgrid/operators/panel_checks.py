"""Data quality checks on a built panel. They only report issues and never reject or modify rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    md5,
    median,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from hourgrid.feeds import FUNDING, MARK_PRICE, OPEN_INTEREST
from hourgrid.functions.hashing import row_hash
from hourgrid.functions.numeric import has_multiple_values
from hourgrid.functions.time import floor_hour, hour_number, month_label, utc_month
from hourgrid.functions.windows import lag_hours, symbol_window, last_known
from hourgrid.grid import Grid
from hourgrid.operators.hourly import has_invalid_high, has_invalid_low
from hourgrid.operators.selection import (
    active_only,
    filter_active_returns,
    drop_null_rows,
)
from hourgrid.schemas import KEY_COLUMNS, PANEL

CHECKS = ("high", "low", "volume", "open_interest", "gap", "order")


def run_panel_checks(panel: DataFrame) -> DataFrame:
    """Return one row per symbol, hour and failed check, with the offending ``value`` and a ``severity``.

    Invalid highs and lows are checked on active rows only; negative volume and open interest on all rows. Each gap
    from :func:`gap_report` is reported at its start hour, with its length as the value.
    """
    checks = [
        ("high", col("is_active") & has_invalid_high(), "warning"),
        ("low", col("is_active") & has_invalid_low(), "warning"),
        ("volume", col("volume") < 0, "logged"),
        ("open_interest", col("open_interest") < 0, "logged"),
    ]
    stack_args = [
        lit(arg)
        for name, failed, severity in checks
        for arg in (name, when(failed, col(name)), severity)
    ]
    invalid_rows = panel.filter(greatest(*(failed for _, failed, _ in checks)))
    results = invalid_rows.select(
        *KEY_COLUMNS,
        stack(lit(len(checks)), *stack_args).alias("check_name", "value", "severity")
    )
    gaps = gap_report(panel).selectExpr(
        "symbol", "gap_start", "'gap'", "double(missing_hours)", "severity"
    )
    return drop_null_rows(results, "value").union(gaps)


def check_row_order(stored_rows: DataFrame) -> DataFrame:
    """Report each symbol's per-file segments whose hours are not unique, ascending and consecutive.

    Requires the ``file`` and ``row_index`` columns. The reported value is the segment's row count.
    """
    segments = stored_rows.groupBy("symbol", "file").agg(
        F.min("timestamp").alias("timestamp"),
        F.max("timestamp").alias("last_hour"),
        count("*").cast("double").alias("value"),
        has_multiple_values(hour_number() - col("row_index")).alias("jumps"),
    )
    invalid = segments.withColumn(
        "overlaps", col("timestamp") <= lag_hours("last_hour")
    ).filter("jumps OR overlaps")
    return invalid.selectExpr(
        *KEY_COLUMNS, "'order' AS check_name", "value", "'warning' AS severity"
    )


def validate_ohlc(panel: DataFrame) -> DataFrame:
    """Count invalid highs and lows on active rows per symbol, with pass/fail flags. Omits never-active symbols."""
    violation_counts = (
        active_only(panel)
        .groupBy("symbol")
        .agg(
            count("*").alias("active_rows"),
            count_if(has_invalid_high()).alias("high_faults"),
            count_if(has_invalid_low()).alias("low_faults"),
        )
    )
    return violation_counts.selectExpr(
        "*", "high_faults = 0 AS high_ok", "low_faults = 0 AS low_ok"
    )


def check_panel_integrity(panel: DataFrame, grid: Grid) -> DataFrame:
    """Count a stored panel's invariant violations and negative volume and open interest values per symbol.

    ``is_sound`` is true if every grid hour has exactly one row, there are no extra rows and the active hours are
    contiguous. Negative values come from the feeds and are intentionally preserved, so they do not affect it.
    """
    flagged = panel.withColumns(
        {
            "on_grid": col("timestamp").between(grid.first_hour, grid.last_hour)
            & (col("timestamp") == floor_hour("timestamp")),
            "repeats": col("timestamp").eqNullSafe(lag_hours("timestamp")),
            "was_active": lag_hours("is_active"),
        }
    )
    counts = flagged.groupBy("symbol").agg(
        (grid.hours - expr("count_if(on_grid AND NOT repeats)")).alias("missing_hours"),
        expr("count_if(on_grid IS NOT TRUE OR repeats)").alias("extra_rows"),
        expr("count_if(is_active AND was_active IS NOT TRUE)").alias("active_spans"),
        expr("count_if(volume < 0)").alias("negative_volumes"),
        expr("count_if(open_interest < 0)").alias("negative_open_interest"),
    )
    return counts.withColumn(
        "is_sound", expr("missing_hours = 0 AND extra_rows = 0 AND active_spans <= 1")
    )


def check_empty_series(panel: DataFrame) -> DataFrame:
    """Count rows and null open prices per symbol, and set ``is_empty`` if every open price is null."""
    counts = panel.groupBy("symbol").agg(
        count("*").alias("row_count"),
        count_if(col("open").isNull()).alias("null_open_count"),
    )
    return counts.selectExpr("*", "row_count = null_open_count AS is_empty")


def gap_report(
    panel: DataFrame, min_hours: int = 4, warning_hours: int = 6
) -> DataFrame:
    """Report candle gaps longer than ``min_hours`` in the active span. Gaps over ``warning_hours`` are warnings."""
    # Only missing hours are shuffled. Gaps and islands: hour number minus row number is constant within a run.
    missing = active_only(panel).filter("data_quality IS NULL")
    runs = missing.withColumn(
        "run", hour_number() - row_number().over(symbol_window())
    ).groupBy("symbol", "run")
    gaps = runs.agg(
        F.min("timestamp").alias("gap_start"),
        F.max("timestamp").alias("gap_end"),
        count("*").alias("missing_hours"),
    ).drop("run")
    severity = when(col("missing_hours") > warning_hours, "warning").otherwise("logged")
    return gaps.filter(col("missing_hours") > min_hours).withColumn(
        "severity", severity
    )


def fill_staleness(unfilled_panel: DataFrame) -> DataFrame:
    """Count observed, forward-filled and unfilled active hours per symbol and auxiliary feed, with max and mean age.

    The panel must have been built without forward-filling any column.
    """
    ages = []
    for feed in (FUNDING, MARK_PRICE, OPEN_INTEREST):
        last_observed_hour = last_known(
            when(col(feed.columns[0]).isNotNull(), hour_number())
        )
        ages.append(
            struct(
                lit(feed.name).alias("feed"),
                (hour_number() - last_observed_hour).alias("age"),
            )
        )
    staleness = active_only(unfilled_panel.withColumn("ages", array(*ages))).select(
        "symbol", inline("ages")
    )
    return staleness.groupBy("symbol", "feed").agg(
        expr("count_if(age = 0)").alias("observed_hours"),
        expr("count_if(age > 0)").alias("carried_hours"),
        expr("count_if(age IS NULL)").alias("unfilled_hours"),
        F.max("age").alias("max_age_hours"),
        avg("age").alias("mean_age_hours"),
    )


def detect_price_spikes(panel: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Find active hours whose return is more than ``threshold`` median absolute deviations from the symbol's median."""
    window = Window.partitionBy("symbol")
    returns = filter_active_returns(panel).select(
        *KEY_COLUMNS, "ret_1h", "data_quality"
    )
    with_median = returns.withColumn("median_ret", median("ret_1h").over(window))
    deviation = col("ret_1h") - col("median_ret")
    with_mad = with_median.withColumn("mad", median(F.abs(deviation)).over(window))
    return with_mad.withColumn("score", try_divide(deviation, "mad")).filter(
        F.abs("score") > threshold
    )


def compute_fingerprints(panel: DataFrame) -> DataFrame:
    """Compute row counts and a checksum of all 16 columns per symbol and month.

    The checksum is the MD5 of the exact sum of the 64-bit row hashes, so it is independent of row order and file
    layout but detects duplicate rows.
    """
    fingerprints = panel.groupBy("symbol", utc_month().alias("month")).agg(
        count("*").alias("row_count"),
        count("data_quality").alias("candle_rows"),
        count_if("is_active").alias("active_rows"),
        md5(F.sum(row_hash(PANEL.names).cast("decimal(20, 0)")).cast("string")).alias(
            "fingerprint"
        ),
    )
    return fingerprints.withColumn("month", month_label("month"))


def compare_fingerprints(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the symbol-months that are ``missing``, ``added`` or ``changed`` in the rebuild."""
    joined = stored.selectExpr("symbol", "month", "fingerprint AS stored").join(
        rebuilt.selectExpr("symbol", "month", "fingerprint AS rebuilt"),
        ["symbol", "month"],
        "full",
    )
    difference = "CASE WHEN rebuilt IS NULL THEN 'missing' WHEN stored IS NULL THEN 'added' ELSE 'changed' END"
    return joined.filter("NOT stored <=> rebuilt").withColumn(
        "difference", expr(difference)
    )
