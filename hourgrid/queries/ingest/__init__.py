"""Ingestion queries that reduce raw records and zip archives to one value per symbol and hour."""

from pyspark.sql import DataFrame, SparkSession

from hourgrid.feeds import (
    CANDLES,
    FUNDING,
    MARK_PRICE,
    OPEN_INTEREST,
    AUXILIARY_COLUMNS,
)
from hourgrid.operators import hourly, inventory
from hourgrid.operators.panel import resolve_grid
from hourgrid.operators.universe import add_symbol_index
from hourgrid.plans.candles import get_candle_table, upsert_candle_archives
from hourgrid.plans.publish import record_failed_files
from hourgrid.sources.archives import (
    load_archive_readings,
    decode_archives,
    scan_archives,
)
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import new_scratch_path


def read_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct symbols from the symbol lists, indexed in the order used to apply a symbol limit."""
    return add_symbol_index(MarketData(spark, folder).universe())


def clean_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate candles by symbol and hour, and flag those with invalid prices or volume."""
    return hourly.clean_candles(MarketData(spark, folder).readings(*CANDLES.columns))


def hourly_feed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last funding rate, mark price and open interest per symbol and hour."""
    return hourly.hourly_feed_values(
        MarketData(spark, folder).readings(*AUXILIARY_COLUMNS)
    )


def scan_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text lines of every readable feed file, with line numbers."""
    return scan_archives(MarketData(spark, folder).archives())


def ingest_kline_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load one quality-flagged candle per symbol and hour from the candle archives. Malformed values become null."""
    return hourly.clean_candles(
        load_archive_readings(MarketData(spark, folder).archives(), CANDLES)
    )


def ingest_mark_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load the last mark price per symbol and hour from the mark-price archives. Malformed values become null."""
    return hourly.get_last_hourly_values(
        load_archive_readings(MarketData(spark, folder).archives(), MARK_PRICE)
    )


def ingest_funding_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load one rate per symbol and payment hour from the funding archives, rejecting files with malformed values."""
    return hourly.get_last_hourly_values(
        load_archive_readings(MarketData(spark, folder).archives(), FUNDING)
    )


def ingest_open_interest_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load the last open interest per symbol and hour from metrics archives, rejecting files with malformed values."""
    return hourly.get_last_hourly_values(
        load_archive_readings(MarketData(spark, folder).archives(), OPEN_INTEREST)
    )


def archive_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the list of feed files that a build must skip, with the reason for each."""
    return record_failed_files(
        decode_archives(MarketData(spark, folder).archives()),
        new_scratch_path(spark, "errors"),
    )


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly or daily archive covering each requested symbol, feed and day, up to the latest candle."""
    source = MarketData(spark, folder)
    grid = resolve_grid(source.readings("close"))
    return inventory.archive_coverage(
        source.listing(), source.universe(), grid.start_date, grid.end_date
    )


def archive_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the monthly and daily archives still needed to cover every requested symbol, feed and day."""
    source = MarketData(spark, folder)
    grid = resolve_grid(source.readings("close"))
    return inventory.archive_fetch_plan(
        source.listing(), source.universe(), grid.start_date, grid.end_date
    )


def merge_archive_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned candles to a table, upsert the candle archives into it, and return each row with its action."""
    output = new_scratch_path(spark, "delivery")
    get_candle_table(spark, output).replace(clean_candles(spark, folder))
    return upsert_candle_archives(MarketData(spark, folder).archives(), output)
