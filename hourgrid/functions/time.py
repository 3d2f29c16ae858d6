"""UTC date and time expressions. They use epoch arithmetic, so they are independent of the session time zone.

A ``timestamp`` argument is the name of a timestamp column, or any SQL expression that evaluates to a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, trunc

from hourgrid.functions import ColumnOrName

HOURS_PER_YEAR = 8760


def hour_number(timestamp: str = "timestamp") -> Column:
    """Return the number of whole hours since the epoch."""
    return expr(_hour_number_sql(timestamp))


def hour_start(epoch_hour: str) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return expr(f"timestamp_seconds(3600L * ({epoch_hour}))")


def floor_hour(timestamp: str) -> Column:
    return hour_start(_hour_number_sql(timestamp))


def ceil_hour(timestamp: str) -> Column:
    """Round a millisecond-precision timestamp up to the hour."""
    return hour_start(f"ceil(unix_millis({timestamp}) / 3600000)")


def add_hours(timestamp: str, hours: int) -> Column:
    """Truncate the timestamp to the hour and add ``hours``."""
    return hour_start(f"{_hour_number_sql(timestamp)} + {hours}")


def hours_between(start: str, end: str) -> Column:
    return expr(f"{_hour_number_sql(end)} - {_hour_number_sql(start)}")


def utc_day(timestamp: str = "timestamp") -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_month(timestamp: str = "timestamp") -> Column:
    """Return the first day of the month. Group by this, then apply :func:`month_label` to the few aggregated rows."""
    return trunc(utc_day(timestamp), "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def _hour_number_sql(timestamp: str) -> str:
    return f"floor(unix_seconds({timestamp}) / 3600)"
