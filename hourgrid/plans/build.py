"""Full build job: read raw feeds and publish a snapshot, symbol table, manifest and failed-file list."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hourgrid.feeds import CANDLES
from hourgrid.grid import HOUR, Grid, as_date
from hourgrid.operators.panel import (
    build_panel,
    resolve_grid,
    latest_candle_day,
    get_panel_symbols,
)
from hourgrid.operators.selection import filter_time, prefilter_by_keys, union_all
from hourgrid.operators.signatures import compute_input_signatures
from hourgrid.operators.universe import limit_symbols
from hourgrid.plans.publish import (
    NOTHING_TO_PUBLISH,
    record_failed_files,
    record_findings,
    try_rebuild_symbol_table,
)
from hourgrid.session import run_concurrently
from hourgrid.sources.archives import (
    exclude_failed_files,
    load_archive_readings,
    decode_archives,
    deduplicate_within_files,
)
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import staged
from hourgrid.storage.snapshots import BuildConfig, Snapshot, publish_panel

log = logging.getLogger(__name__)

# Returns the rows between a start and an end hour, inclusive. Both bounds are optional.
Reader = Callable[..., DataFrame]

# Maximum number of symbols to push down as a scan filter. With a larger limit, rows are filtered right after the scan.
_MAX_PUSHDOWN_SYMBOLS = 1000


def build_from_tables(
    source: MarketData,
    output: str,
    end_date: str | date | None = None,
    max_symbols: int | None = None,
    log_limit: int | None = None,
    **grid_options,
) -> Snapshot | None:
    """Build and publish the panel from the extracted feed tables. Nothing is written if no symbol has candles.

    Falls back to the zip archives if the source has no extracted candles.

    Args:
        output: directory to publish to.
        end_date: last day of the panel. Defaults to the date of the latest candle.
        max_symbols: build only the first N symbols of the universe. Symbols without candles count toward the limit.
        log_limit: maximum number of symbols or files to list in warnings. All findings are still counted and stored.
        grid_options: additional :class:`~hourgrid.grid.Grid` fields.
    """
    if not source.has_tables():
        return build_from_archives(
            source, output, end_date, max_symbols, log_limit, **grid_options
        )
    source = source.current()
    universe = limit_symbols(source.universe(), max_symbols)
    limited_source = push_down_symbol_limit(source, max_symbols)
    symbols = get_panel_symbols(limited_source.readings("close"), universe)
    grid, no_symbols = run_concurrently(
        source.spark,
        lambda: resolve_grid(source.readings("close"), end_date, **grid_options),
        symbols.isEmpty,
    )
    readings = (
        limited_source.readings()
        if end_date is None
        else read_through_grid_end(limited_source, symbols, grid)
    )
    config = BuildConfig(grid, source.fetched_before or datetime.now(UTC), max_symbols)
    return build_snapshot(
        readings, None if no_symbols else universe, output, config, log_limit
    )


def build_from_archives(
    source: MarketData,
    output: str,
    end_date: str | date | None = None,
    max_symbols: int | None = None,
    log_limit: int | None = None,
    **grid_options,
) -> Snapshot | None:
    """Build and publish the panel and symbol table from zip archives, and record the files that failed.

    Takes the same arguments as :func:`build_from_tables`. With ``max_symbols`` set, the candle files of excluded
    symbols are read only if the end date has to be inferred.
    """
    source = source.current()
    if end_date is not None:
        end_date = as_date(end_date)
    elif max_symbols is not None:
        end_date = latest_candle_day(load_archive_readings(source.archives(), CANDLES))
    universe = limit_symbols(source.universe(), max_symbols)
    started_at = datetime.now(UTC)
    with panel_input(
        push_down_symbol_limit(source, max_symbols), output, True, log_limit
    ) as read:
        grid, no_symbols = run_concurrently(
            source.spark,
            lambda: resolve_grid(read(), end_date, **grid_options),
            get_panel_symbols(read(), universe).isEmpty,
        )
        config = BuildConfig(
            grid, source.fetched_before or started_at, max_symbols, from_archives=True
        )
        snapshot = build_snapshot(
            read(), None if no_symbols else universe, output, config, log_limit
        )
    if snapshot:
        try_rebuild_symbol_table(source, output, max_symbols)
    return snapshot


def build_snapshot(
    readings: DataFrame,
    universe: DataFrame | None,
    output: str,
    config: BuildConfig,
    log_limit: int | None = None,
) -> Snapshot | None:
    """Build, publish and validate the panel. Nothing is written if ``universe`` is None or the grid is empty."""
    if universe is None or not config.grid.hours:
        log.error(NOTHING_TO_PUBLISH)
        return None
    if (config.max_symbols or 0) > _MAX_PUSHDOWN_SYMBOLS:
        readings = prefilter_by_keys(readings, universe, config.max_symbols)
    panel = build_panel(readings, universe, config.grid, in_symbol_ranges=True)
    signatures = compute_input_signatures(readings, universe, config.grid)
    return record_findings(
        publish_panel(
            panel, output, universe, config, signatures, in_symbol_ranges=True
        ),
        log_limit,
    )


def push_down_symbol_limit(source: MarketData, max_symbols: int | None) -> MarketData:
    """Return the source with the symbol limit pushed down to its scans, if the limit is small enough."""
    if not max_symbols or max_symbols > _MAX_PUSHDOWN_SYMBOLS:
        return source
    return source.only(
        [row.symbol for row in limit_symbols(source.universe(), max_symbols).collect()]
    )


def read_through_grid_end(
    source: MarketData, symbols: DataFrame, grid: Grid
) -> DataFrame:
    """Return the readings through the end of the grid, plus one null candle per symbol in place of all later ones."""
    placeholders = symbols.withColumns(
        {"feed": lit(CANDLES.name), "timestamp": lit(grid.last_hour + HOUR)}
    )
    return union_all(source.readings(through=grid.last_hour), placeholders)


@contextmanager
def panel_input(
    source: MarketData, output: str, from_archives: bool, log_limit: int | None = None
) -> Iterator[Reader]:
    """Yield a reusable input reader. Archives are decoded only once, and failed files are recorded in ``output``."""
    if not from_archives and source.has_tables():
        yield lambda start=None, end=None: source.readings(since=start, through=end)
        return
    with staged(
        deduplicate_within_files(
            decode_archives(source.archives()).drop("quote_volume")
        ),
        "unzipped",
    ) as decoded:
        yield partial(
            filter_time,
            exclude_failed_files(
                decoded, record_failed_files(decoded, output, log_limit)
            ),
        )
