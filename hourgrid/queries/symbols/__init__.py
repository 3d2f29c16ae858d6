"""Contract specifications, the symbol table, and universes selected by listing date or liquidity."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hourgrid.grid import HISTORY_START, Grid, Instant
from hourgrid.operators import studies, symbols
from hourgrid.operators.hourly import align_feeds, get_last_hourly_values
from hourgrid.operators.panel import build_panel, resolve_grid
from hourgrid.operators.selection import filter_time, prefilter_by_keys
from hourgrid.plans.build import build_from_tables
from hourgrid.plans.publish import rebuild_symbol_table
from hourgrid.schemas import PANEL, SYMBOL_TABLE, conform_to_schema, empty
from hourgrid.sources.market_data import MarketData
from hourgrid.sources.specs import get_latest_specs, parse_spec_entries
from hourgrid.storage.csv_export import export_csv, read_csv_export
from hourgrid.storage.scratch import materialize, new_scratch_path
from hourgrid.storage.snapshots import load_metadata, write_metadata
from hourgrid.storage.table import Table

log = logging.getLogger(__name__)


def contract_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's latest specification as one typed row."""
    return MarketData(spark, folder).specs()


def contract_spec_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the version history of each contract's status and sizes, with validity intervals."""
    return Table(spark, new_scratch_path(spark, "spec-history")).replace(
        _build_spec_history(MarketData(spark, folder))
    )


def panel_with_contract_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Join the panel with each contract's status, tick size and lot size as of the start of each hour."""
    data = MarketData(spark, folder)
    grid = resolve_grid(data.readings("close"))
    panel = conform_to_schema(
        build_panel(data.readings(), data.universe(), grid), PANEL
    )
    return symbols.join_contract_terms(panel, _build_spec_history(data), grid)


def symbol_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first trade, last trade and first funding times per panel symbol, including those that never traded."""
    return symbols.compute_symbol_activity(
        MarketData(spark, folder).panel("funding_rate")
    )


def build_symbol_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the symbol table for the whole universe; symbols without a specification count as delisted."""
    return write_metadata(
        _build_symbol_table(MarketData(spark, folder)),
        new_scratch_path(spark, "symbols"),
    )


def rebuild_symbol_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel, then rebuild the symbol table from that snapshot alone: one row per ever-active symbol."""
    data = MarketData(spark, folder)
    output_path = new_scratch_path(spark, "panel")
    if build_from_tables(data, output_path) is None:
        return empty(spark, SYMBOL_TABLE)
    return rebuild_symbol_table(spark, output_path, data.specs())


def export_metadata_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored symbol table as CSV and read it back. The round trip is lossless."""
    output_path = new_scratch_path(spark, "symbols")
    write_metadata(_build_symbol_table(MarketData(spark, folder)), output_path)
    export_csv(load_metadata(spark, output_path), f"{output_path}/symbol_table_csv")
    return read_csv_export(spark, f"{output_path}/symbol_table_csv", SYMBOL_TABLE)


def listed_before_panel(
    spark: SparkSession, folder: str, cutoff: Instant = "2022-06-01"
) -> DataFrame:
    """Build the panel for symbols listed before the cutoff, according to the symbol table."""
    data = MarketData(spark, folder)
    grid = resolve_grid(data.readings("close"))
    selected = materialize(
        symbols.filter_listed_before(_build_symbol_table(data, grid), cutoff), "symbols"
    )
    symbol_count = selected.count()
    log.info("Selected %d symbols listed before %s", symbol_count, cutoff)
    return conform_to_schema(
        build_panel(
            prefilter_by_keys(data.readings(), selected, symbol_count), selected, grid
        ),
        PANEL,
    )


def liquidity_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Select each day's 100 most liquid symbols by trailing volume only, to avoid survivorship bias."""
    readings = filter_time(
        MarketData(spark, folder).readings("close", "volume"), start=HISTORY_START
    )
    return studies.liquidity_universe(get_last_hourly_values(readings))


def _build_spec_history(data: MarketData) -> DataFrame:
    return symbols.build_spec_history(
        get_latest_specs(parse_spec_entries(data.spec_answers()), "fetched_at")
    )


def _build_symbol_table(data: MarketData, grid: Grid | None = None) -> DataFrame:
    # An active span begins and ends with a trade, so the sparse hourly rows give the same result as the dense panel.
    readings = data.readings("volume", "funding_rate")
    grid = grid or resolve_grid(readings)
    hourly_df = filter_time(align_feeds(readings), grid.first_hour, grid.last_hour)
    activity_df = hourly_df.selectExpr("*", "volume > 0 AS is_active")
    return symbols.build_symbol_metadata(activity_df, data.specs(), data.universe())
