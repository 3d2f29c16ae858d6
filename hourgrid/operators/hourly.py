"""Deduplicate readings to one row per symbol and hour.

When several lines fall in the same hour, the last in file order is kept in full, including its nulls. File order is by
``path``, then ``line_no``, so a monthly file takes precedence over that month's daily files and the result does not
depend on arrival order. All aggregations here use map-side partial aggregation, so a hot symbol, hour or line does not
cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct, when

from hourgrid.feeds import CANDLES, FEEDS, AUXILIARY_COLUMNS
from hourgrid.functions.bitmaps import count_distinct_in_bucket, bitmap_bucket
from hourgrid.schemas import KEY_COLUMNS, OHLCV

LINE_ORDER = ["path", "line_no"]
VIOLATION = "ohlc_violation"


def has_invalid_high() -> Column:
    """Return whether the high is below any other price of the candle, ignoring null prices."""
    return expr("high < greatest(open, low, close)")


def has_invalid_low() -> Column:
    """Return whether the low is above any other price of the candle, ignoring null prices."""
    return expr("low > least(open, high, close)")


def data_quality() -> Column:
    """Return ``ohlc_violation`` for an invalid high or low or a negative volume, otherwise ``ok``."""
    return when(
        has_invalid_high() | has_invalid_low() | (col("volume") < 0), VIOLATION
    ).otherwise("ok")


def flag_ohlc_violations(candles: DataFrame) -> DataFrame:
    """Add ``data_quality``. Flagged candles keep their values."""
    return candles.withColumn("data_quality", data_quality())


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null timestamp."""
    return readings.filter("timestamp IS NOT NULL")


def get_feed_columns(readings: DataFrame) -> dict[str, list[str]]:
    """Map each feed name to its value columns present in ``readings``, omitting feeds with none."""
    available_columns = readings.columns
    columns_by_feed = {
        feed.name: [name for name in feed.columns if name in available_columns]
        for feed in FEEDS
    }
    return {feed: columns for feed, columns in columns_by_feed.items() if columns}


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last reading in file order per feed, symbol and hour, with its ``path`` and ``line_no``."""
    value_columns = [
        name for columns in get_feed_columns(readings).values() for name in columns
    ]
    deduplicated = (
        filter_valid_timestamps(readings)
        .groupBy(*KEY_COLUMNS, "feed")
        .agg(F.max(struct(*LINE_ORDER, *value_columns)).alias("winner"))
    )
    return deduplicated.select("feed", *KEY_COLUMNS, "winner.*")


def get_last_hourly_values(readings: DataFrame) -> DataFrame:
    """Return a single feed's last values per symbol and hour, without forward filling."""
    return deduplicate_readings(readings).drop("feed", *LINE_ORDER)


def clean_candles(readings: DataFrame) -> DataFrame:
    """Deduplicate candles by symbol and hour, and flag OHLC violations."""
    return flag_ohlc_violations(get_last_hourly_values(readings))


def hourly_feed_values(readings: DataFrame) -> DataFrame:
    """Return the last ``value`` and the distinct ``line_count`` per auxiliary feed, symbol and hour."""
    value = coalesce(*(name for name in AUXILIARY_COLUMNS if name in readings.columns))
    buckets = (
        filter_valid_timestamps(readings)
        .groupBy(*KEY_COLUMNS, "feed", "path", bitmap_bucket("line_no").alias("word"))
        .agg(
            max_by(value, "line_no").alias("value"),
            count_distinct_in_bucket("line_no").alias("lines"),
        )
    )
    hourly = buckets.groupBy(*KEY_COLUMNS, "feed").agg(
        F.max(struct("path", "word", "value")).alias("winner"),
        F.sum("lines").alias("line_count"),
    )
    return hourly.select("feed", *KEY_COLUMNS, "winner.value", "line_count")


def align_feeds(readings: DataFrame) -> DataFrame:
    """Pivot the feeds into one wide row for each symbol and hour in which any feed has a valid timestamp.

    Equivalent to deduplicating each feed and outer-joining the results, but needs only one shuffle.
    ``has_candle`` marks hours with a candle; ``data_quality`` is added if all OHLCV columns are present.
    """
    columns_by_feed = get_feed_columns(readings)
    last_reading_exprs = [
        expr(
            f"max(IF(feed = '{feed}', struct({', '.join(LINE_ORDER + columns)}), NULL)) AS {feed}"
        )
        for feed, columns in columns_by_feed.items()
    ]
    value_columns = [
        f"{feed}.{name}"
        for feed, columns in columns_by_feed.items()
        for name in columns
    ]
    hourly = (
        filter_valid_timestamps(readings).groupBy(*KEY_COLUMNS).agg(*last_reading_exprs)
    )
    aligned = hourly.selectExpr(
        *KEY_COLUMNS, f"{CANDLES.name} IS NOT NULL AS has_candle", *value_columns
    )
    if set(OHLCV) <= set(columns_by_feed[CANDLES.name]):
        aligned = aligned.withColumn(
            "data_quality", when(col("has_candle"), data_quality())
        )
    return aligned
