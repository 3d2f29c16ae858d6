"""Normalise unpacked feed lines into *readings*, the common input schema for all feeds.

A reading has ``feed``, ``symbol``, ``path`` and ``line_no``; its exact ``time`` and the hourly ``timestamp``, both null
if the line has no valid time; and its feed's value columns, with NaN and infinities replaced by null.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from hourgrid.feeds import Feed
from hourgrid.functions.parsing import (
    finite_or_null,
    parse_timestamp_millis,
    to_valid_timestamp,
)
from hourgrid.functions.time import floor_hour
from hourgrid.grid import HOUR


def to_readings(
    lines: DataFrame, feed: Feed, columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert a feed's batch or streaming DataFrame into readings with the given columns. No rows are dropped."""
    millis_column = feed.time_field
    if feed.has_text_time:
        # The generator blocks predicate pushdown, so the timestamp is parsed once instead of again in each filter.
        lines = lines.withColumn(
            "millis", explode(array(parse_timestamp_millis(feed.time_field)))
        )
        millis_column = "millis"
    readings = lines.select(
        lit(feed.name).alias("feed"),
        "symbol",
        "path",
        "line_no",
        "fetched_at",
        to_valid_timestamp(millis_column).alias("time"),
        *(
            finite_or_null(field).alias(name)
            for name, field in feed.fields.items()
            if columns is None or name in columns
        ),
    )
    return readings.withColumn("timestamp", floor_hour("time"))


def filter_lines_by_time(
    lines: DataFrame, feed: Feed, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter lines to an inclusive range of whole UTC hours. Comparing the raw column allows predicate pushdown."""

    def to_feed_time(time: datetime) -> str | int:
        return (
            f"{time:%Y-%m-%d %H:%M:%S}"
            if feed.has_text_time
            else int(time.timestamp() * 1000)
        )

    if start:
        lines = lines.filter(col(feed.time_field) >= to_feed_time(start))
    return (
        lines.filter(col(feed.time_field) < to_feed_time(end + HOUR)) if end else lines
    )
