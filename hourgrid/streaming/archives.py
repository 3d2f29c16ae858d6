"""Streaming ingestion of zipped feed files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from hourgrid.feeds import CANDLES, FEEDS, Feed
from hourgrid.operators.hourly import (
    LINE_ORDER,
    flag_ohlc_violations,
    deduplicate_readings,
)
from hourgrid.operators.selection import union_all
from hourgrid.schemas import KEY_COLUMNS
from hourgrid.session import run_concurrently
from hourgrid.sources.archives import (
    exclude_failed_files,
    decode_archives,
    deduplicate_within_files,
    get_file_statuses,
)
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import staged
from hourgrid.streaming.job import StreamJob, upsert_newer_lines


class ArchiveIngest(StreamJob):
    """Maintains one hourly table per feed, plus a status table listing every file seen and its error, if any.

    Stored rows record their source file and line, so a late-arriving daily file never overwrites its monthly file's rows.
    """

    def __init__(self, source: MarketData, folder: str):
        super().__init__(source.stream_archives(), folder)
        self.files = self.table("files", ["path"])
        self.hourly = {feed: self.table(feed.table, KEY_COLUMNS) for feed in FEEDS}

    def apply(self, batch_df: DataFrame) -> None:
        with staged(
            deduplicate_within_files(decode_archives(batch_df)), "file-hours"
        ) as decoded_df:
            file_statuses = self.files.upsert(get_file_statuses(decoded_df))
            readings = exclude_failed_files(
                decoded_df, file_statuses.filter("error IS NOT NULL")
            )
            run_concurrently(
                self.spark, *(partial(self._merge, readings, feed) for feed in FEEDS)
            )

    def result(self) -> DataFrame:
        """Return total and failed file counts, stored hours and the latest value for each feed and symbol."""
        grouped_files = self.files.read().groupBy("feed", "symbol")
        file_counts = grouped_files.agg(
            count("*").alias("files"), count("error").alias("failed_files")
        )
        values = union_all(
            *(
                table.read().select(
                    lit(feed.name).alias("feed"),
                    *KEY_COLUMNS,
                    col(_get_primary_value_column(feed)).alias("value")
                )
                for feed, table in self.hourly.items()
            )
        )
        coverage_stats = values.groupBy("feed", "symbol").agg(
            count("*").alias("hours"),
            F.min("timestamp").alias("first_hour"),
            F.max("timestamp").alias("last_hour"),
            max_by("value", "timestamp").alias("last_value"),
        )
        return file_counts.join(coverage_stats, ["feed", "symbol"], "left").fillna(
            {"hours": 0}
        )

    def _merge(self, readings: DataFrame, feed: Feed) -> None:
        feed_readings = readings.filter(col("feed") == feed.name).select(
            "feed", *KEY_COLUMNS, *LINE_ORDER, *feed.columns
        )
        deduped_df = deduplicate_readings(feed_readings).drop("feed")
        upsert_newer_lines(
            self.hourly[feed],
            flag_ohlc_violations(deduped_df) if feed is CANDLES else deduped_df,
        )


def _get_primary_value_column(feed: Feed) -> str:
    return "close" if feed is CANDLES else feed.columns[0]
