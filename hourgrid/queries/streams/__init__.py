"""Streaming jobs, each run until it has processed all available input in the folder."""

from pyspark.sql import DataFrame, SparkSession

from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import new_scratch_path
from hourgrid.streaming.archives import ArchiveIngest
from hourgrid.streaming.candles import CandleSessions, CandleUpsert, TrendSignal
from hourgrid.streaming.panel import PanelUpkeep
from hourgrid.streaming.side_feeds import MarkBasis, OpenInterestBars


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest zipped feed files into four hourly tables, and summarise them per feed and symbol."""
    return ArchiveIngest(
        MarketData(spark, folder), new_scratch_path(spark, "stream")
    ).drain()


def stream_candle_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream with duplicates, corrections and late data into a deduplicated, quality-flagged candle table."""
    return CandleUpsert(
        MarketData(spark, folder), new_scratch_path(spark, "stream")
    ).drain()


def stream_candle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each symbol's candles into sessions separated by gaps of more than four hours."""
    return CandleSessions(
        MarketData(spark, folder), new_scratch_path(spark, "stream")
    ).drain()


def stream_trend_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's latest moving averages and target position."""
    return TrendSignal(
        MarketData(spark, folder), new_scratch_path(spark, "stream")
    ).drain()


def stream_open_interest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate open-interest samples into hourly bars by event time."""
    return OpenInterestBars(
        MarketData(spark, folder), new_scratch_path(spark, "stream")
    ).drain()


def stream_mark_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare traded and mark prices per symbol and hour, and flag differences of more than 1%."""
    return MarkBasis(
        MarketData(spark, folder), new_scratch_path(spark, "stream")
    ).drain()


def stream_panel_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the full hourly panel from the four feed streams."""
    return PanelUpkeep(
        MarketData(spark, folder), new_scratch_path(spark, "stream")
    ).drain()
