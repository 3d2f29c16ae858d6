"""Window specs and window functions for an hourly panel.

Windows are applied only to hourly rows, never to raw records, so a symbol's partition holds at most ten years of
hours. On the dense grid, partitioning by either symbol or hour gives equal-sized partitions, so there is no skew.
Frames are row-based, and rows correspond to hours only on the dense grid, so apply them before filtering.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, count, lag, last, lead, rank, when

from hourgrid.functions import ColumnOrName, as_column


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by timestamp."""
    return Window.partitionBy("symbol").orderBy("timestamp")


def market_window(*partition_cols: str) -> WindowSpec:
    """Return a window over a market-wide series, ordered by timestamp.

    Intended for series with one row per hour, where the date range bounds the partition size.
    """
    return Window.partitionBy(*partition_cols).orderBy("timestamp")


def expanding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of the entire partition.

    The ordering is preserved so that Spark can evaluate this frame in the same pass as the ordered frames.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_window(hours: int) -> WindowSpec:
    """Return a rolling window of the symbol's last ``hours`` rows, including the current row."""
    return symbol_window().rowsBetween(1 - hours, Window.currentRow)


def lag_hours(value: ColumnOrName, hours: int = 1) -> Column:
    """Return the symbol's value ``hours`` rows earlier. A negative offset looks ahead."""
    return lag(value, hours).over(symbol_window())


def lead_hours(value: ColumnOrName, hours: int = 1) -> Column:
    return lead(value, hours).over(symbol_window())


def last_known(value: ColumnOrName) -> Column:
    """Forward-fill the symbol's latest non-null value, with no lookback limit."""
    return last(value, ignorenulls=True).over(expanding_frame(symbol_window()))


def cross_section_window(value: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by hour and ordered by ascending value, nulls last.

    With the default frame, aggregates include all rows tied with the current row.
    """
    return Window.partitionBy("timestamp").orderBy(asc_nulls_last(value))


def cross_section_rank(value: ColumnOrName, count_nulls: bool = True) -> Column:
    """Return the percentile rank within each hour: the 1-based rank, averaged over ties, divided by the symbol count.

    Null values get a null rank. If ``count_nulls`` is false, they are also excluded from the symbol count.
    """
    window = cross_section_window(value)
    average_rank = (rank().over(window) + count(value).over(window)) / 2
    symbol_count = count("*" if count_nulls else value).over(unbounded_frame(window))
    return when(as_column(value).isNotNull(), average_rank / symbol_count)
