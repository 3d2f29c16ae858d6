"""Streaming jobs for the open-interest and mark-price feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct

from hourgrid.functions.numeric import positive_or_null, relative_change
from hourgrid.operators.hourly import (
    LINE_ORDER,
    filter_valid_timestamps,
    deduplicate_readings,
)
from hourgrid.operators.selection import drop_null_rows
from hourgrid.schemas import KEY_COLUMNS
from hourgrid.sources.market_data import MarketData
from hourgrid.streaming.job import LINE_KEY, StreamJob, upsert_newer_lines


class OpenInterestBars(StreamJob):
    """Aggregates open-interest readings into hourly bars by event time, ignoring null and negative values.

    Distinct samples are also stored because they are needed to deduplicate across batches. Each batch recomputes
    the bars for the affected hours. The work is partitioned by hour, so a densely sampled symbol does not cause skew.
    """

    def __init__(self, source: MarketData, folder: str):
        super().__init__(source.stream_readings("open_interest"), folder)
        self.samples = self.table("samples", [*KEY_COLUMNS, *LINE_ORDER])
        self.bars = self.table("bars", KEY_COLUMNS)

    def apply(self, batch_df: DataFrame) -> None:
        is_first_batch = not self.samples.exists()
        batch_samples = (
            filter_valid_timestamps(batch_df)
            .filter("open_interest >= 0")
            .select(*self.samples.keys, "time", "open_interest")
        )
        batch_samples = self.samples.upsert(batch_samples.distinct())
        samples = (
            batch_samples
            if is_first_batch
            else self.samples.matching(batch_samples.select(*KEY_COLUMNS).distinct())
        )
        sort_key = struct("time", *LINE_ORDER, "open_interest")
        self.bars.upsert(
            samples.groupBy(*KEY_COLUMNS).agg(
                count("*").alias("samples"),
                F.min(sort_key)["open_interest"].alias("oi_open"),
                F.max("open_interest").alias("oi_high"),
                F.min("open_interest").alias("oi_low"),
                F.max(sort_key)["open_interest"].alias("oi_close"),
                avg("open_interest").alias("oi_mean"),
            )
        )

    def result(self) -> DataFrame:
        return self.bars.read()


class MarkBasis(StreamJob):
    """Matches candle and mark-price readings by symbol and hour, and alerts when the absolute basis exceeds a threshold.

    The latest line from each feed is stored, so either side may arrive weeks after the other. Unless both latest
    prices are positive, the hour is stored with a null ``basis``, which retracts any earlier match.
    """

    def __init__(self, source: MarketData, folder: str, alert_above: float = 0.01):
        super().__init__(source.stream_readings("close", "mark_price"), folder)
        self.alert_above = alert_above
        self.lines = self.table("lines", LINE_KEY)
        self.matches = self.table("matches", KEY_COLUMNS)

    def apply(self, batch_df: DataFrame) -> None:
        is_first_batch = not self.lines.exists()
        upsert_newer_lines(self.lines, deduplicate_readings(batch_df))
        lines = (
            self.lines.read()
            if is_first_batch
            else self.lines.matching(
                filter_valid_timestamps(batch_df).select(*KEY_COLUMNS).distinct()
            )
        )
        pairs = lines.groupBy(*KEY_COLUMNS).agg(
            F.max("close").alias("close"), F.max("mark_price").alias("mark_price")
        )
        pairs = pairs.withColumn(
            "basis",
            relative_change(positive_or_null("close"), positive_or_null("mark_price")),
        )
        self.matches.upsert(
            pairs.withColumn("is_alert", F.abs("basis") > self.alert_above)
        )

    def result(self) -> DataFrame:
        return drop_null_rows(self.matches.read(), "basis")
