"""Readers for zipped feed files, given as rows of ``path`` (``feed/symbol/name.zip``) and ``content``.

Candle and mark-price files have no header and are parsed *leniently*, by position: a malformed value becomes null.
Funding and open-interest files are parsed *strictly*, by header name: one malformed value rejects the whole file.
An invalid file never fails a job; it is skipped and reported with the reason.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    least,
    length,
    lit,
    max_by,
    posexplode,
    split,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hourgrid.feeds import CANDLES, FEEDS, Feed
from hourgrid.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_timestamp_millis,
    to_valid_timestamp,
)
from hourgrid.functions.paths import is_feed_file, path_feed, path_symbol
from hourgrid.functions.time import floor_hour
from hourgrid.operators.hourly import get_feed_columns
from hourgrid.sources import unzip
from hourgrid.storage.scratch import materialize

# The leading columns of a headerless file.
_CANDLE_COLUMNS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
]
_STRICT_FEEDS = [feed for feed in FEEDS if feed.has_header]


def scan_archives(
    archives: DataFrame, block_bytes: int = unzip.BLOCK_BYTES
) -> DataFrame:
    """Return the non-empty lines of each readable archive's first member: ``feed, symbol, path, line_no, line``."""
    return _explode_lines(_extract_blocks(archives, FEEDS, block_bytes)).where(
        col("line") != ""
    )


def decode_archives(
    archives: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    block_bytes: int = unzip.BLOCK_BYTES,
) -> DataFrame:
    """Unzip and parse the files of all given feeds in one pass, without a shuffle.

    Every line becomes a reading with two extra columns, ``error`` and ``detail``, describing any problem that
    invalidates its file. Every file has at least one row. Apply :func:`deduplicate_within_files` before storing or
    joining the result.
    """
    # Feed-specific logic is resolved per block. The generated per-line code must stay small, or the JVM will not
    # JIT-compile it, which makes decoding three times slower.
    blocks = _add_csv_layout(_extract_blocks(archives, feeds, block_bytes), feeds)
    lines = _explode_lines(
        blocks,
        "fetched_micros",
        "time_position",
        "value_position",
        "checked_after",
        "error",
        "detail",
    )
    cells = lines.withColumn("cells", split("line", ",")).selectExpr(
        "*",
        "get(cells, time_position) AS time_cell",
        "get(cells, value_position) AS value_cell",
    )
    has_text_time = col("feed").isin(
        [feed.name for feed in feeds if feed.has_text_time]
    )
    millis = when(has_text_time, parse_timestamp_millis("time_cell")).otherwise(
        parse_integer("time_cell")
    )
    parsed = cells.withColumns({"millis": millis, "value": parse_decimal("value_cell")})

    is_malformed = "line_no > checked_after AND (time_cell != '' AND millis IS NULL OR value_cell != '' AND value IS NULL)"
    validated = parsed.withColumns(
        {"is_malformed": expr(is_malformed), "time": to_valid_timestamp("millis")}
    )
    return validated.select(
        "feed",
        "symbol",
        "path",
        "line_no",
        timestamp_micros("fetched_micros").alias("fetched_at"),
        "time",
        floor_hour("time").alias("timestamp"),
        *(_parse_feed_column(feed, name) for feed in feeds for name in feed.columns),
        expr("coalesce(error, IF(is_malformed, 'bad_value', NULL)) AS error"),
        expr(
            "coalesce(detail, IF(is_malformed, concat('line ', line_no, ' is malformed: ', line), NULL)) AS detail"
        ),
    )


def deduplicate_within_files(decoded: DataFrame) -> DataFrame:
    """Keep the last line per file and hour. Invalid lines collapse to one null-timestamp row with the first error.

    Partial aggregation runs before the shuffle, and rows per file are bounded by the number of hours in the calendar.
    """
    value_columns = [
        name for columns in get_feed_columns(decoded).values() for name in columns
    ]
    # Negate the line number of error rows so that max_by picks the first error.
    has_error = col("error").isNotNull()
    precedence = struct(
        has_error, when(has_error, -col("line_no")).otherwise(col("line_no"))
    )
    selected_line = max_by(
        struct("line_no", *value_columns, "error", "detail"), precedence
    ).alias("line")
    hourly_df = decoded.groupBy(
        "path", when(~has_error, col("timestamp")).alias("timestamp"), "fetched_at"
    ).agg(selected_line)
    source_columns = [
        path_feed().alias("feed"),
        path_symbol().alias("symbol"),
        "path",
        "fetched_at",
    ]
    return hourly_df.select(*source_columns, "timestamp", "line.*")


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per file: ``path, feed, symbol`` and its first ``error`` and ``detail``, null if it is valid."""
    first_error = F.min(
        when(col("error").isNotNull(), struct("line_no", "error", "detail"))
    )
    files = decoded.groupBy("path", "feed", "symbol").agg(first_error.alias("fault"))
    return files.select("path", "feed", "symbol", "fault.error", "fault.detail")


def get_failed_files(decoded: DataFrame) -> DataFrame:
    """Return the files to skip. ``error`` is ``unreadable``, ``missing_column`` or ``bad_value``."""
    return get_file_statuses(decoded.where(col("error").isNotNull()))


def exclude_failed_files(hours: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Remove the files listed by :func:`get_failed_files` from the stored output of :func:`deduplicate_within_files`.

    A lenient file fails only if it is unreadable, and then has no hourly rows, so only strict files need the anti join.
    """
    readings = hours.where("timestamp IS NOT NULL").drop("error", "detail")
    is_strict = col("feed").isin([feed.name for feed in _STRICT_FEEDS])
    return readings.where(~is_strict).unionByName(
        readings.where(is_strict).join(failed_files, "path", "left_anti")
    )


def load_archive_readings(archives: DataFrame, feed: Feed) -> DataFrame:
    """Load a feed's accepted readings. Strict files are eagerly validated and deduplicated per file and hour."""
    decoded = decode_archives(archives, [feed])
    if not feed.has_header:
        return decoded.where("error IS NULL").drop("error", "detail")
    hourly_df = materialize(deduplicate_within_files(decoded), "file-hours")
    return exclude_failed_files(hourly_df, get_failed_files(hourly_df))


def read_accepted_lines(archives: DataFrame) -> DataFrame:
    """Read all lines of accepted files, for line-count reports. Rejected files are dropped before being exploded."""
    valid_archives = archives.join(
        get_failed_files(decode_archives(archives, _STRICT_FEEDS)), "path", "left_anti"
    )
    return (
        decode_archives(valid_archives).where("error IS NULL").drop("error", "detail")
    )


def _extract_blocks(
    archives: DataFrame, feeds: Sequence[Feed], block_bytes: int
) -> DataFrame:
    files = archives.where(is_feed_file(feeds) & (length("content") > 0))
    if len(feeds) == 1:
        # Unlike the pattern match, a prefix filter is pushed down to Parquet, which can skip the other feeds' data.
        files = files.where(col("path").startswith(f"{feeds[0].name}/"))
    files = files.selectExpr(
        "path", "unix_micros(fetched_at) AS fetched_micros", "content"
    )
    blocks = files.mapInArrow(
        partial(unzip.unzip_batches, block_bytes=block_bytes),
        from_arrow_schema(unzip.BLOCK_SCHEMA),
    )
    return blocks.withColumns({"feed": path_feed(), "symbol": path_symbol()})


def _explode_lines(blocks: DataFrame, *extra_columns: str) -> DataFrame:
    source_columns = ["feed", "symbol", "path"]
    lines = blocks.select(
        *source_columns,
        *extra_columns,
        "first_line_no",
        posexplode(split("text", "\n")).alias("offset", "line"),
    )
    return lines.select(
        *source_columns,
        (col("first_line_no") + col("offset")).alias("line_no"),
        "line",
        *extra_columns,
    )


def _add_csv_layout(blocks: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the time and auxiliary value column positions, the line after which to validate, and any file-level error."""

    def get_position(feed: Feed, field: str) -> Column:
        index = (
            f"array_position(split(header, ','), '{field}') - 1"
            if feed.has_header
            else _CANDLE_COLUMNS.index(field)
        )
        return expr(f"IF(feed = '{feed.name}', int({index}), NULL)")

    value_positions = [
        get_position(feed, field)
        for feed in feeds
        if feed is not CANDLES
        for field in feed.fields.values()
    ]
    is_strict = col("feed").isin([feed.name for feed in feeds if feed.has_header])
    blocks_with_layout = blocks.withColumns(
        {
            "time_position": coalesce(
                *(get_position(feed, feed.time_field) for feed in feeds)
            ),
            "value_position": coalesce(*value_positions, lit(None).cast("int")),
            "checked_after": when(is_strict, col("header_line_no")),
        }
    )
    is_unreadable = col("failure").isNotNull()
    has_missing_column = least("time_position", "value_position") < 0
    error_message = concat(
        lit("the time or the value is missing from the header: "), "header"
    )
    return blocks_with_layout.withColumns(
        {
            "error": when(is_unreadable, "unreadable").when(
                has_missing_column, "missing_column"
            ),
            "detail": when(is_unreadable, col("failure")).when(
                has_missing_column, error_message
            ),
        }
    )


def _parse_feed_column(feed: Feed, name: str) -> Column:
    value = (
        parse_decimal(f"get(cells, {_CANDLE_COLUMNS.index(name)})")
        if feed is CANDLES
        else col("value")
    )
    return when(col("feed") == feed.name, value).alias(name)
