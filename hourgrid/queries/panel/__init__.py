"""Queries that build, publish, update, load and export the hourly panel and its variants."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourgrid import schemas
from hourgrid.feeds import PANEL_INPUTS, AUXILIARY_COLUMNS
from hourgrid.grid import as_instant
from hourgrid.operators import variants
from hourgrid.operators.panel import resolve_grid, hourly_return
from hourgrid.operators.panel_checks import run_panel_checks
from hourgrid.operators.selection import filter_symbols, filter_time, preview_panel
from hourgrid.plans.analysis import analyse_slice, factors_and_strategies
from hourgrid.plans.build import build_from_archives, build_from_tables
from hourgrid.plans.publish import rebuild_symbol_table, try_rebuild_symbol_table
from hourgrid.plans.update import extend_panel, refresh_panel, update_dataset
from hourgrid.schemas import KEY_COLUMNS, OHLCV, PANEL
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.csv_export import export_csv, read_csv_export
from hourgrid.storage.scratch import new_scratch_path
from hourgrid.storage.snapshots import Snapshot, load_metadata, load_panel

log = logging.getLogger(__name__)

MAJOR_SYMBOLS = ("ZORVAQUSDT", "QUELMIXUSDT")


def build_hourly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel from the unpacked feed tables, publish it and return the published rows."""
    return _read_snapshot_or_empty(
        spark,
        build_from_tables(MarketData(spark, folder), new_scratch_path(spark, "panel")),
    )


def build_panel_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full dataset from the zipped feed files, publish it and return the published panel."""
    return _read_snapshot_or_empty(
        spark,
        build_from_archives(
            MarketData(spark, folder), new_scratch_path(spark, "panel")
        ),
    )


def trial_build(
    spark: SparkSession,
    folder: str,
    end_date: str | date = "2022-01-05",
    max_symbols: int = 2,
) -> DataFrame:
    """Build the panel with a symbol limit and an early end date, to smoke-test a setup before a full run."""
    snapshot = build_from_tables(
        MarketData(spark, folder),
        new_scratch_path(spark, "panel"),
        end_date,
        max_symbols,
    )
    return _read_snapshot_or_empty(spark, snapshot)


def publish_snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel and return its manifest, or an empty DataFrame if there is nothing to publish."""
    snapshot = build_from_tables(
        MarketData(spark, folder), new_scratch_path(spark, "panel")
    )
    return snapshot.manifest() if snapshot else schemas.empty(spark, schemas.MANIFEST)


def publish_validated_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel and return its stored validation findings: invalid prices, negative amounts and gaps."""
    snapshot = build_from_tables(
        MarketData(spark, folder), new_scratch_path(spark, "panel")
    )
    return (
        snapshot.companion("findings").read()
        if snapshot
        else run_panel_checks(schemas.empty(spark, PANEL))
    )


def extend_panel_end_date(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Publish a panel that ends ``days`` days early, extend it to the latest candle, and return the changed rows."""
    data = MarketData(spark, folder)
    output_path = new_scratch_path(spark, "panel")
    end_date = resolve_grid(data.readings("close")).end_date
    build_from_tables(data, output_path, end_date - timedelta(days=days))
    return extend_panel(data, output_path, end_date)


def refresh_late_files(spark: SparkSession, folder: str, days: int = 2) -> DataFrame:
    """Publish the panel as of ``days`` days after its end date, then refresh it with late-arriving files."""
    data = MarketData(spark, folder)
    output_path = new_scratch_path(spark, "panel")
    end_date = resolve_grid(data.readings("close")).end_date
    arrival_cutoff = as_instant(end_date + timedelta(days=days))
    build_from_tables(data.as_of(arrival_cutoff), output_path, end_date)
    return refresh_panel(data, output_path, arrival_cutoff, end_date)


def update_published_dataset(
    spark: SparkSession, folder: str, days: int = 3
) -> DataFrame:
    """Publish the dataset as of ``days`` days before the end date, update it with all input, and report per symbol."""
    data = MarketData(spark, folder)
    output_path = new_scratch_path(spark, "panel")
    initial_data = data.as_of(
        as_instant(resolve_grid(data.readings("close")).end_date - timedelta(days=days))
    )
    if build_from_tables(initial_data, output_path):
        try_rebuild_symbol_table(initial_data, output_path)
    return update_dataset(data, output_path)


def analyse_snapshot_slice(
    spark: SparkSession,
    folder: str,
    start_date: str = "2022-01-03",
    listed_before: str = "2022-06-01",
) -> DataFrame:
    """Publish the panel and symbol table, then run factors and strategies on a slice by time range and listing date."""
    data = MarketData(spark, folder)
    output_path = new_scratch_path(spark, "panel")
    if (snapshot := build_from_tables(data, output_path)) is None:
        return factors_and_strategies(schemas.empty(spark, PANEL))
    rebuild_symbol_table(spark, output_path, data.specs(), data.universe())
    return analyse_slice(
        spark,
        output_path,
        start_date,
        snapshot.recipe.grid.end_date,
        listed_before=listed_before,
    )


def load_panel_slice(
    spark: SparkSession,
    folder: str,
    start_date: str | None = "2022-01-03",
    end_date: str | None = "2022-02-01",
    symbols: tuple[str, ...] = MAJOR_SYMBOLS,
) -> DataFrame:
    """Publish the panel and load a slice of it by time range and symbols."""
    output_path = new_scratch_path(spark, "panel")
    if build_from_tables(MarketData(spark, folder), output_path) is None:
        return schemas.empty(spark, PANEL)
    return load_panel(spark, output_path, start_date, end_date, symbols)


def panel_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Publish and reload the panel and symbol table, and return the panel's first and last rows with symbol status."""
    data = MarketData(spark, folder)
    output_path = new_scratch_path(spark, "panel")
    if build_from_tables(data, output_path):
        rebuild_symbol_table(spark, output_path, data.specs(), data.universe())
        panel = load_panel(spark, output_path)
        symbol_table = load_metadata(spark, output_path)
    else:
        panel = schemas.empty(spark, PANEL)
        symbol_table = schemas.empty(spark, schemas.SYMBOL_TABLE)
    log.info("Panel schema: %s", panel.schema.simpleString())
    head = preview_panel(panel, rows).withColumn("side", lit("head"))
    tail = preview_panel(panel, rows, tail=True).withColumn("side", lit("tail"))
    preview = head.unionByName(tail).join(symbol_table, "symbol")
    return preview.select("side", "place", *PANEL.names, "status", "listing_time")


def export_panel_csv(
    spark: SparkSession,
    folder: str,
    start_date: str | None = None,
    end_date: str | None = None,
    symbols: tuple[str, ...] = (),
) -> DataFrame:
    """Export the panel, or a slice of it, as CSV and read it back. The round trip is lossless."""
    panel = MarketData(spark, folder).panel(*PANEL_INPUTS)
    export_path = new_scratch_path(spark, "panel-csv")
    export_csv(
        schemas.conform_to_schema(
            filter_symbols(filter_time(panel, start_date, end_date), symbols), PANEL
        ),
        export_path,
    )
    return read_csv_export(spark, export_path, PANEL, line_breaks=False)


def sparse_funding_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel with funding rates only in payment hours (no forward fill), plus the next payment time."""
    panel = variants.add_next_payment_time(
        MarketData(spark, folder).panel("funding_rate", carried=())
    )
    return panel.select(
        *KEY_COLUMNS,
        "close",
        "is_active",
        "funding_rate",
        "next_funding_rate",
        "next_payment_time",
    )


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing candles in each active span with the last close and zero volume, and flag the filled rows."""
    return variants.fill_gaps(MarketData(spark, folder).panel(*OHLCV)).select(
        *KEY_COLUMNS, *OHLCV, "is_active", "is_filled"
    )


def log_and_bridged_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly simple returns, log returns and returns bridged across missing candles."""
    panel = variants.add_log_return(MarketData(spark, folder).panel())
    panel = hourly_return(panel, bridge_gaps=True, name="bridged_ret_1h")
    return panel.select(*KEY_COLUMNS, "ret_1h", "log_ret_1h", "bridged_ret_1h")


def point_in_time_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funding rate, mark price and open interest known as of the start of each panel hour."""
    data = MarketData(spark, folder)
    readings = data.readings("close", *AUXILIARY_COLUMNS)
    return variants.point_in_time_values(
        readings, data.universe(), resolve_grid(readings)
    )


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample active candles into four-hour, daily and weekly bars."""
    return variants.resample_bars(MarketData(spark, folder).panel(*OHLCV))


def _read_snapshot_or_empty(
    spark: SparkSession, snapshot: Snapshot | None
) -> DataFrame:
    return snapshot.read() if snapshot else schemas.empty(spark, PANEL)
