"""Strict parsers for raw fields. Invalid input yields null and never raises an error.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Feed timestamps are valid only in the years 2020 to 2029. This rejects epochs in seconds or microseconds,
# and caps every hourly series, and any table keyed only by hour, at 87,672 rows.
_MIN_VALID_EPOCH_MS = 1_577_836_800_000
_MAX_VALID_EPOCH_MS = 1_893_455_999_999

# A cast alone would also accept padding, "NaN", hexadecimal numbers, suffixes such as "1d" and partial timestamps.
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def finite_or_null(value: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return expr(_finite_or_null_sql(value))


def to_valid_timestamp(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 2020 to 2029."""
    in_range = (
        f"{millis} >= {_MIN_VALID_EPOCH_MS} AND {millis} <= {_MAX_VALID_EPOCH_MS}"
    )
    return expr(f"IF({in_range}, timestamp_millis({millis}), NULL)")


def parse_integer(text: str) -> Column:
    """Parse a signed 64-bit integer written in plain digits."""
    return _parse_if_matches(_INTEGER_PATTERN, text, f"try_cast({text} AS BIGINT)")


def parse_decimal(text: str) -> Column:
    """Parse a finite decimal number with optional sign and exponent as a double."""
    return _parse_if_matches(
        _DECIMAL_PATTERN, text, _finite_or_null_sql(f"try_cast({text} AS DOUBLE)")
    )


def parse_timestamp_millis(text: str) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` to epoch milliseconds."""
    since_epoch = (
        f"try_cast({text} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return _parse_if_matches(
        _TIMESTAMP_PATTERN, text, f"1000 * CAST({since_epoch} AS BIGINT)"
    )


def _finite_or_null_sql(value: str) -> str:
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def _parse_if_matches(pattern: str, text: str, value: str) -> Column:
    return expr(rf"IF({text} RLIKE r'\A{pattern}\z', {value}, NULL)")
