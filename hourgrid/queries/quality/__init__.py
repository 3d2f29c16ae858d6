"""Data quality reports for the raw feeds and the panel."""

from pyspark.sql import DataFrame, SparkSession

from hourgrid.feeds import PANEL_INPUTS, AUXILIARY_COLUMNS
from hourgrid.grid import Grid
from hourgrid.operators import distributions, feed_checks, inventory, panel_checks
from hourgrid.operators.hourly import clean_candles, get_last_hourly_values
from hourgrid.operators.panel import resolve_grid, latest_candle_day
from hourgrid.operators.selection import active_only
from hourgrid.plans.build import build_from_tables
from hourgrid.plans.candles import repair_and_quarantine
from hourgrid.plans.verify import get_or_create_fingerprints, verify_snapshot
from hourgrid.schemas import OHLCV, PANEL, PANEL_NUMERIC_COLUMNS, empty
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import materialize, new_scratch_path
from hourgrid.storage.snapshots import BUILD_VERSION


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, invalid, duplicate-timestamp, out-of-order, missing and negative lines per feed and symbol."""
    return feed_checks.integrity_report(
        MarketData(spark, folder).readings("volume", *AUXILIARY_COLUMNS)
    )


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbols and symbol-hours per feed and month, as a quick check before a build."""
    return feed_checks.estimate_feed_coverage(MarketData(spark, folder).readings())


def archive_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours with conflicting candles across monthly files, daily files or duplicate lines."""
    return feed_checks.find_conflicting_candles(
        MarketData(spark, folder).readings(*OHLCV)
    )


def repair_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Repair invalid candles where it is safe, quarantine the rest, and return the action taken for each."""
    candles = clean_candles(MarketData(spark, folder).readings(*OHLCV))
    return repair_and_quarantine(candles, new_scratch_path(spark, "repair"))


def zombie_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a halted or delisted contract kept producing zero-volume candles."""
    return feed_checks.zombie_periods(
        get_last_hourly_values(MarketData(spark, folder).readings("volume"))
    )


def funding_schedule_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each symbol's funding interval, and changes to it, from the payment times."""
    return feed_checks.funding_schedule_runs(
        MarketData(spark, folder).readings("funding_rate")
    )


def universe_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the available feeds and build outcome for every requested or delivered symbol."""
    data = MarketData(spark, folder)
    readings = data.readings()
    return feed_checks.reconcile_universe(
        readings, data.universe(), resolve_grid(readings)
    )


def cache_rebuild_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Report which symbols' cached results the next build can reuse, and why the others must be rebuilt."""
    data = MarketData(spark, folder)
    end_date = latest_candle_day(data.readings("close"))
    return inventory.cache_rebuild_plan(
        data.cache_entries(), data.listing(), data.universe(), end_date, BUILD_VERSION
    )


def validate_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Check per symbol that highs and lows are consistent on all active rows."""
    return panel_checks.validate_ohlc(MarketData(spark, folder).panel(*OHLCV))


def panel_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel and audit its files per symbol: grid hours, active span and negative amounts."""
    snapshot = build_from_tables(
        MarketData(spark, folder), new_scratch_path(spark, "panel")
    )
    panel, grid = (
        (snapshot.read(), snapshot.recipe.grid)
        if snapshot
        else (empty(spark, PANEL), Grid.empty())
    )
    return panel_checks.check_panel_integrity(panel, grid)


def empty_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count null open prices per panel symbol and flag symbols whose open prices are all null."""
    return panel_checks.check_empty_series(MarketData(spark, folder).panel("open"))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps of more than four consecutive missing candles within each symbol's active span."""
    return panel_checks.gap_report(MarketData(spark, folder).panel(*OHLCV))


def fill_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each symbol's funding, mark price and open interest is forward-filled, and its staleness."""
    return panel_checks.fill_staleness(
        MarketData(spark, folder).panel(*AUXILIARY_COLUMNS, carried=())
    )


def price_spike_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers in each symbol's hourly returns, which may be bad prices that the candle checks miss."""
    return panel_checks.detect_price_spikes(MarketData(spark, folder).panel(*OHLCV))


def panel_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every numeric panel column with exact counts, mean, standard deviation, min, max and quartiles."""
    numeric_df = materialize(
        MarketData(spark, folder).panel(*PANEL_INPUTS).select(*PANEL_NUMERIC_COLUMNS),
        "numbers",
    )
    return distributions.describe(numeric_df, PANEL_NUMERIC_COLUMNS)


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly percentiles of returns, dollar volume, funding and open interest over active rows."""
    active_panel = active_only(
        MarketData(spark, folder).panel("funding_rate", "open_interest")
    )
    return distributions.estimate_monthly_quantiles(
        active_panel, ["ret_1h", "dollar_volume", "funding_rate", "open_interest"]
    )


def snapshot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel, store its fingerprints by symbol and month, verify a rebuild against them and return them."""
    data = MarketData(spark, folder)
    snapshot = build_from_tables(data, new_scratch_path(spark, "panel"))
    if snapshot is None:
        return panel_checks.compute_fingerprints(empty(spark, PANEL))
    verify_snapshot(snapshot, data)
    return get_or_create_fingerprints(snapshot)
