"""Rolling statistics over long trailing windows.

Spark recomputes a sliding frame for every row, so a one-week window costs 168 updates per row and aggregate. The usual
optimisation, subtracting cumulative sums, loses precision after a price spike. This module splits each window into
about ``sqrt(n)`` adjacent segments of about ``sqrt(n)`` rows, which is several times cheaper and avoids that
subtraction.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, last, struct, var_pop, when

from hourgrid.functions import ColumnOrName
from hourgrid.functions.windows import symbol_window, trailing_window


class WindowSegment(NamedTuple):
    """A segment of a trailing window: the column holding its partial aggregate, and its row count."""

    column: str
    hours: int


def add_rolling_statistics(
    panel: DataFrame,
    window_sizes: Mapping[str, int],
    partial_aggregate: Callable[[int], Column],
    merge: Callable[[list[WindowSegment]], str],
    skip: int = 0,
) -> DataFrame:
    """Add one per-symbol rolling statistic for each entry in ``window_sizes``, reusing segments across windows.

    Args:
        window_sizes: maps each output column name to its window size in rows.
        partial_aggregate: returns the window expression that aggregates the given number of trailing rows.
        merge: returns the SQL expression that merges the partial aggregates of a window's segments.
        skip: end the windows this many rows before the current row.
    """
    if min(window_sizes.values()) < 1:
        raise ValueError(f"A window needs at least one hour, got {dict(window_sizes)}")
    segment_size = math.isqrt(max(window_sizes.values()))
    layouts = {
        name: [
            (min(segment_size, hours - start), start + skip)
            for start in range(0, hours, segment_size)
        ]
        for name, hours in window_sizes.items()
    }
    segments = sorted({segment for layout in layouts.values() for segment in layout})
    partials = {
        f"_last_{hours}": partial_aggregate(hours)
        for hours in sorted({hours for hours, _ in segments})
    }
    window = symbol_window()
    lagged = {
        f"_last_{hours}_before_{lag}": F.lag(f"_last_{hours}", lag).over(window)
        for hours, lag in segments
    }
    merged = {
        name: expr(
            merge(
                [
                    WindowSegment(f"_last_{hours}_before_{lag}", hours)
                    for hours, lag in layout
                ]
            )
        )
        for name, layout in layouts.items()
    }
    return (
        panel.withColumns(partials)
        .withColumns(lagged)
        .withColumns(merged)
        .drop(*partials, *lagged)
    )


def aggregate_full_window(
    aggregate: Callable[[ColumnOrName], Column], value: ColumnOrName, hours: int
) -> Column:
    """Aggregate the symbol's last ``hours`` rows, returning null if the window is incomplete or contains a null."""
    frame = trailing_window(hours)
    return when(count(value).over(frame) == hours, aggregate(value).over(frame))


def add_moving_averages(
    panel: DataFrame, window_sizes: Mapping[str, int], value: ColumnOrName = "close"
) -> DataFrame:
    """Add moving averages named by the keys of ``window_sizes``. A window with any missing value yields null."""

    def merge_mean(segments: list[WindowSegment]) -> str:
        return f"({' + '.join(segment.column for segment in segments)}) / {sum(segment.hours for segment in segments)}"

    return add_rolling_statistics(
        panel,
        window_sizes,
        lambda hours: aggregate_full_window(F.sum, value, hours),
        merge_mean,
    )


def add_moving_stddevs(
    panel: DataFrame, window_sizes: Mapping[str, int], value: ColumnOrName = "ret_1h"
) -> DataFrame:
    """Add rolling sample standard deviations over complete windows. A window of equal values yields exactly 0."""

    def partial_moments(hours: int) -> Column:
        frame = trailing_window(hours)
        sum_squares = var_pop(value).over(frame) * hours
        # If all values are equal, use that value as the mean to avoid rounding error from summing and dividing.
        mean = when(sum_squares == 0, last(value).over(frame)).otherwise(
            avg(value).over(frame)
        )
        return when(
            count(value).over(frame) == hours,
            struct(mean.alias("mean"), sum_squares.alias("squares")),
        )

    def merge_stddev(segments: list[WindowSegment]) -> str:
        # Add the within- and between-segment sums of squares, with means taken relative to the first segment's mean.
        hours = sum(segment.hours for segment in segments)
        offsets = [
            (segment.hours, f"({segment.column}.mean - {segments[0].column}.mean)")
            for segment in segments
        ]
        within_squares = " + ".join(f"{segment.column}.squares" for segment in segments)
        first_moment = " + ".join(f"{weight} * {offset}" for weight, offset in offsets)
        second_moment = " + ".join(
            f"{weight} * pow({offset}, 2)" for weight, offset in offsets
        )
        return f"sqrt(try_divide({within_squares} + {second_moment} - pow({first_moment}, 2) / {hours}, {hours - 1}))"

    return add_rolling_statistics(panel, window_sizes, partial_moments, merge_stddev)
