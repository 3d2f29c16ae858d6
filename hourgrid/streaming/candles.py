"""Streaming jobs for candle readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    max_by,
    struct,
    when,
)

from hourgrid.feeds import CANDLES
from hourgrid.functions.parsing import to_valid_timestamp
from hourgrid.functions.time import hour_number, hour_start
from hourgrid.functions.windows import symbol_window, expanding_frame, unbounded_frame
from hourgrid.operators.hourly import (
    LINE_ORDER,
    flag_ohlc_violations,
    filter_valid_timestamps,
    deduplicate_readings,
)
from hourgrid.operators.selection import union_all
from hourgrid.operators.trend import FAST_HOURS, SLOW_HOURS, add_crossover_position
from hourgrid.operators.universe import get_distinct_symbols
from hourgrid.schemas import KEY_COLUMNS
from hourgrid.session import run_concurrently
from hourgrid.sources.lines import to_readings
from hourgrid.sources.market_data import MarketData
from hourgrid.streaming.job import StreamJob, upsert_newer_lines


class CandleUpsert(StreamJob):
    """Upserts one quality-flagged candle per symbol and hour, and quarantines lines with invalid timestamps."""

    def __init__(self, source: MarketData, folder: str):
        super().__init__(source.stream_lines(CANDLES), folder)
        self.candles = self.table("candles", KEY_COLUMNS)
        self.unusable_lines = self.table("unusable_lines", LINE_ORDER)

    def apply(self, batch_df: DataFrame) -> None:
        deduped_df = flag_ohlc_violations(
            deduplicate_readings(to_readings(batch_df, CANDLES))
        )
        invalid_df = batch_df.filter(to_valid_timestamp(CANDLES.time_field).isNull())
        run_concurrently(
            self.spark,
            lambda: upsert_newer_lines(
                self.candles,
                deduped_df.select(
                    *KEY_COLUMNS, *CANDLES.columns, "data_quality", *LINE_ORDER
                ),
            ),
            lambda: self.unusable_lines.upsert(invalid_df.distinct()),
        )

    def result(self) -> DataFrame:
        return self.candles.read()


class CandleSessions(StreamJob):
    """Sessionizes each symbol's candles, splitting where more than ``max_gap_hours`` consecutive hours are missing.

    A session stores runs of consecutive hours rather than individual hours, so the state stays small, a duplicate
    hour counts once, and a late-arriving line that fills a gap merges the adjacent runs.
    """

    def __init__(self, source: MarketData, folder: str, max_gap_hours: int = 4):
        super().__init__(source.stream_readings("close"), folder)
        self.max_gap_hours = max_gap_hours
        self.sessions = self.table("sessions", ["symbol"])

    def apply(self, batch_df: DataFrame) -> None:
        hours = (
            filter_valid_timestamps(batch_df)
            .select("symbol", hour_number().alias("first"))
            .distinct()
        )
        intervals = hours.withColumn("last", col("first"))
        if self.sessions.exists():
            existing_df = self.sessions.matching(
                get_distinct_symbols(filter_valid_timestamps(batch_df))
            )
            intervals = intervals.unionByName(
                existing_df.select("symbol", inline("runs"))
            )
        self.sessions.upsert(self._join_up(intervals))

    def result(self) -> DataFrame:
        return self.sessions.read().drop("runs")

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge overlapping or adjacent hour intervals into runs, then group the runs into sessions."""
        window = Window.partitionBy("symbol").orderBy("first", "last")
        prev_max_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered_df = intervals.withColumn(
            "hole", col("first") - prev_max_end - 1
        ).withColumns(
            {
                "run": count_if(col("hole") > 0).over(expanding_frame(window)),
                "session": count_if(col("hole") > self.max_gap_hours).over(
                    expanding_frame(window)
                ),
            }
        )
        runs = numbered_df.groupBy("symbol", "session", "run").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        sessions = runs.groupBy("symbol", "session").agg(
            hour_start("min(first)").alias("session_start"),
            hour_start("max(last)").alias("session_end"),
            expr("sum(last - first + 1)").alias("covered_hours"),
            expr("max(last) - min(first) + 1 - sum(last - first + 1)").alias(
                "missing_hours"
            ),
            collect_list(struct("first", "last")).alias("runs"),
        )
        return sessions.drop("session")


class TrendSignal(StreamJob):
    """Maintains each symbol's moving averages and target position as of its latest candle.

    A symbol's latest hour never decreases, so the state only needs the deduplicated lines of its last ``slow`` hours.
    """

    def __init__(
        self,
        source: MarketData,
        folder: str,
        fast: int = FAST_HOURS,
        slow: int = SLOW_HOURS,
    ):
        super().__init__(source.stream_readings("close"), folder)
        self.fast, self.slow = fast, slow
        self.signals = self.table("signals", ["symbol"])

    def apply(self, batch_df: DataFrame) -> None:
        lines = batch_df
        if self.signals.exists():
            existing_df = self.signals.matching(
                get_distinct_symbols(filter_valid_timestamps(batch_df))
            )
            lines = union_all(
                batch_df, existing_df.select("symbol", inline("recent_lines"))
            )
        age_hours = (
            F.max(hour_number()).over(unbounded_frame(symbol_window())) - hour_number()
        )
        recent_df = (
            deduplicate_readings(lines)
            .withColumn("age", age_hours)
            .filter(col("age") < max(self.fast, self.slow))
        )
        moving_averages = recent_df.groupBy("symbol").agg(
            F.max("timestamp").alias("timestamp"),
            max_by("close", "timestamp").alias("close"),
            _full_window_mean(self.fast).alias("sma_fast"),
            _full_window_mean(self.slow).alias("sma_slow"),
            collect_list(struct("feed", "timestamp", *LINE_ORDER, "close")).alias(
                "recent_lines"
            ),
        )
        self.signals.upsert(add_crossover_position(moving_averages))

    def result(self) -> DataFrame:
        return self.signals.read().drop("recent_lines")


def _full_window_mean(hours: int) -> Column:
    close = when(col("age") < hours, col("close"))
    return when(count(close) == hours, avg(close))
