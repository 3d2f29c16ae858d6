"""Incremental updates to a published dataset.

An update compares the current input signatures with those stored with the snapshot, so it detects new, late-arriving,
revised and deleted records regardless of event or arrival time. This takes one scan of the feeds and shuffles one row
per symbol and day. Only changed data is then aligned and restated, and only files containing changed rows are
rewritten. The new snapshot shares all other files with the previous one, which remains readable.

Every update preserves the snapshot's options and symbol limit, and rewrites the symbol table.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, least, lit, when

from hourgrid.feeds import PANEL_INPUTS
from hourgrid.functions.time import add_hours, utc_day
from hourgrid.grid import EPOCH, HOUR, Grid, Instant, as_date, as_instant
from hourgrid.operators.hourly import LINE_ORDER, align_feeds
from hourgrid.operators.panel import latest_candle_day, get_panel_symbols
from hourgrid.operators.restatement import RECENT_HOURS, classify_changes, restate_panel
from hourgrid.operators.selection import filter_time, prefilter_by_keys, union_all
from hourgrid.operators.signatures import (
    find_earliest_changes,
    compute_input_signatures,
)
from hourgrid.operators.symbols import compute_symbol_activity
from hourgrid.operators.universe import limit_symbols, universe_checksum
from hourgrid.plans.build import Reader, panel_input
from hourgrid.plans.publish import (
    NOTHING_TO_PUBLISH,
    record_findings,
    try_rebuild_symbol_table,
)
from hourgrid.schemas import KEY_COLUMNS, PANEL, SYMBOL_TABLE, empty
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import Workspace, materialize
from hourgrid.storage.snapshots import (
    BUILD_VERSION,
    BuildConfig,
    Snapshot,
    find_snapshot,
    load_metadata,
    publish_panel,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _UpdateResult:
    """The updated ``grid``, each symbol's ``action``, and the panel rows that were inserted or updated."""

    grid: Grid
    symbols: DataFrame
    changes: DataFrame

    def changed_rows(self) -> DataFrame:
        return self.changes.groupBy("symbol").agg(F.count("*").alias("changed_rows"))


def update_dataset(
    source: MarketData, output: str, end_date: str | date | None = None
) -> DataFrame:
    """Run the same update as :func:`extend_panel` and return a per-symbol report.

    Returns:
        The stored symbol table with a ``metadata_changed`` flag and each symbol's count of panel ``changed_rows``.
    """
    old_metadata = _load_symbol_table_or_empty(source.spark, output)
    result = _run_update(source, output, partial(_extend_grid, end_date))
    metadata_diff = classify_changes(
        _load_symbol_table_or_empty(source.spark, output), old_metadata, ["symbol"]
    )
    report = metadata_diff.selectExpr(
        *SYMBOL_TABLE.names, "change != 'unchanged' AS metadata_changed"
    )
    return report.join(result.changed_rows(), "symbol", "left").fillna(
        {"changed_rows": 0}
    )


def extend_panel(
    source: MarketData, output: str, end_date: str | date | None = None
) -> DataFrame:
    """Apply all input changes and extend the panel to ``end_date``, which defaults to the latest candle date.

    Returns:
        The changed rows, with ``change`` set to ``inserted`` or ``updated``. Existing rows change even without late
        data: the previous last hour gets its look-ahead columns populated, and a new trade marks the idle hours before
        it as active. Nothing is published if there are no changes.
    """
    return _run_update(source, output, partial(_extend_grid, end_date)).changes


def refresh_panel(
    source: MarketData,
    output: str,
    late_from: Instant | None = None,
    end_date: str | date | None = None,
) -> DataFrame:
    """Rebuild the full history of each symbol whose input has changed, keeping the current end date.

    Args:
        late_from: also rebuild symbols with any record fetched at or after this time.
        end_date: only needed if there is no snapshot yet; otherwise it must match the snapshot's end date.

    Returns:
        One row per symbol in the refreshed panel, with ``action`` (``added``, ``rebuilt`` or ``reused``),
        ``late_lines`` (the count of distinct records fetched since ``late_from``, or by default since the snapshot was
        built), ``row_count`` and ``changed_rows``. Nothing is published if there are no changes.
    """

    def resolve_refresh_grid(grid: Grid, readings: DataFrame) -> Grid:
        if grid.hours and end_date and as_date(end_date) != grid.end_date:
            raise ValueError(
                f"The panel ends on {grid.end_date}; extend it to change that"
            )
        return grid if grid.hours else _extend_grid(end_date, grid, readings)

    def mark_for_full_rebuild(
        symbols: DataFrame, readings: DataFrame, config: BuildConfig
    ) -> DataFrame:
        late_readings = readings.filter(
            col("fetched_at") >= as_instant(late_from or config.fetched_before)
        )
        late_counts = late_readings.groupBy("symbol").agg(
            count_distinct("feed", *LINE_ORDER).alias("late_lines")
        )
        is_stale = col("changed_from").isNotNull() | lit(late_from is not None) & (
            col("late_lines") > 0
        )
        return symbols.join(late_counts, "symbol", "left").withColumn(
            "changed_from", when(is_stale, lit(EPOCH))
        )

    result = _run_update(source, output, resolve_refresh_grid, mark_for_full_rebuild)
    report = result.symbols.filter("action != 'dropped'").join(
        result.changed_rows(), "symbol", "left"
    )
    row_count = lit(result.grid.hours).cast("long").alias("row_count")
    return report.select(
        "symbol", "action", "late_lines", row_count, "changed_rows"
    ).fillna(0)


def _run_update(
    source: MarketData,
    output: str,
    choose_grid: Callable[[Grid, DataFrame], Grid],
    mark_stale: Callable[[DataFrame, DataFrame, BuildConfig], DataFrame] | None = None,
) -> _UpdateResult:
    """Run an incremental update. The optional ``mark_stale`` hook can override each symbol's ``changed_from`` time."""
    source, old_snapshot, started_at = (
        source.current(),
        find_snapshot(source.spark, output),
        datetime.now(UTC),
    )
    old_config = (
        old_snapshot.recipe
        if old_snapshot
        else BuildConfig(Grid.empty(), fetched_before=EPOCH)
    )
    if old_config.build_version != BUILD_VERSION:
        raise ValueError(
            f"Rows built by version {old_config.build_version} cannot be reused; run a full build"
        )
    read_panel = (
        old_snapshot.read
        if old_snapshot
        else partial(filter_time, empty(source.spark, PANEL))
    )
    universe = limit_symbols(source.universe(), old_config.max_symbols)

    with panel_input(source, output, old_config.from_archives) as read, Workspace(
        source.spark, "update"
    ) as workspace:
        grid = choose_grid(old_config.grid, read())
        signatures = workspace.store(compute_input_signatures(read(), universe, grid))
        requested = (
            get_panel_symbols(read(), universe)
            .filter(lit(grid.hours > 0))
            .withColumn("is_wanted", lit(True))
        )
        symbols = requested.join(
            compute_symbol_activity(read_panel()).withColumn("is_stored", lit(True)),
            "symbol",
            "full",
        )
        if old_snapshot and old_snapshot.companion("inputs").exists():
            symbols = symbols.join(
                find_earliest_changes(
                    old_snapshot.companion("inputs").read(), signatures
                ),
                "symbol",
                "left",
            )
        else:
            symbols = symbols.withColumn("changed_from", lit(EPOCH))
        symbols = _assign_update_actions(
            mark_stale(symbols, read(), old_config) if mark_stale else symbols,
            old_config.grid,
            grid,
        )
        symbols = materialize(symbols, "update-plan")

        cutoff = old_config.grid.last_hour - RECENT_HOURS * HOUR
        result = _UpdateResult(
            grid,
            symbols,
            materialize(
                _compute_changed_rows(
                    symbols, read, read_panel, cutoff, grid, workspace
                ),
                "changes",
            ),
        )
        config = replace(
            old_config, grid=grid, fetched_before=source.fetched_before or started_at
        )
        snapshot = _publish_changes(
            result, old_snapshot, output, universe, config, signatures, workspace
        )
    if snapshot:
        try_rebuild_symbol_table(source, output, config.max_symbols)
    return result


def _extend_grid(end_date: str | date | None, grid: Grid, readings: DataFrame) -> Grid:
    if end_date is None:
        return replace(
            grid,
            end_date=max(grid.end_date, latest_candle_day(readings) or grid.end_date),
        )
    if grid.hours and as_date(end_date) < grid.end_date:
        raise ValueError(f"The panel already ends on {grid.end_date}, after {end_date}")
    return replace(grid, end_date=as_date(end_date))


def _assign_update_actions(symbols: DataFrame, old_grid: Grid, grid: Grid) -> DataFrame:
    """Add each symbol's ``action`` and ``first_news``, the earliest hour at which its stored rows may be stale."""
    action = (
        when(col("is_wanted").isNull(), "dropped")
        .when(col("is_stored").isNull(), "added")
        .when(col("changed_from") <= old_grid.last_hour, "rebuilt")
        .otherwise("reused")
    )
    first_stale_hour = (
        when(action == "added", lit(grid.first_hour))
        .when(action == "rebuilt", greatest("changed_from", lit(grid.first_hour)))
        .when(
            (action == "reused") & lit(grid.hours > old_grid.hours),
            lit(old_grid.last_hour + HOUR),
        )
    )
    return symbols.withColumns({"action": action, "first_news": first_stale_hour})


def _compute_changed_rows(
    symbols: DataFrame,
    read_input: Reader,
    read_panel: Reader,
    cutoff: datetime,
    grid: Grid,
    workspace: Workspace,
) -> DataFrame:
    """Return the rows that differ from the stored panel. Before a symbol's ``first_news``, stored rows act as input."""
    stale_symbols = symbols.filter("first_news IS NOT NULL")
    start_times = stale_symbols.select("symbol", "first_news")
    new_input = (
        align_feeds(_read_rows_since(read_input, start_times, cutoff, grid))
        .join(start_times, "symbol")
        .filter("timestamp >= first_news")
    )
    new_input = workspace.store(new_input.drop("first_news"))

    traded_symbols = (
        new_input.filter("volume > 0")
        .select("symbol", lit(True).alias("trades"))
        .distinct()
    )
    earliest_change = least(
        # The previous hour's look-ahead columns depend on the changed hour.
        add_hours("first_news", -1),
        # A trade marks earlier idle hours as active. If the last trade is retracted, the active range can end anywhere.
        expr(
            "CASE WHEN trades THEN last_trade_time WHEN last_trade_time >= first_news THEN first_trade_time END"
        ),
    )
    restate_from = greatest(earliest_change, lit(grid.first_hour)).alias("restate_from")
    plan = workspace.store(
        stale_symbols.join(traded_symbols, "symbol", "left").select(
            "symbol", "first_news", restate_from
        )
    )

    stored_rows = _read_rows_since(
        read_panel, plan.select("symbol", add_hours("restate_from", -1)), cutoff, grid
    )
    unchanged_input = (
        stored_rows.join(plan, "symbol")
        .filter("timestamp < first_news")
        .select(*KEY_COLUMNS, *PANEL_INPUTS, "data_quality")
    )
    return classify_changes(
        restate_panel(plan, stored_rows, union_all(new_input, unchanged_input), grid),
        stored_rows,
    ).filter("change != 'unchanged'")


def _read_rows_since(
    read: Reader, start_times: DataFrame, cutoff: datetime, grid: Grid
) -> DataFrame:
    """Read at least the rows since each symbol's start: all rows from ``cutoff`` on, and older ones where needed."""
    backfill_symbols = start_times.toDF("symbol", "start").filter(col("start") < cutoff)
    count, first_day = backfill_symbols.agg(F.count("*"), utc_day("min(start)")).first()
    df = read(cutoff, grid.last_hour)
    if count:
        df = df.unionByName(
            prefilter_by_keys(
                read(as_instant(first_day), cutoff - HOUR),
                backfill_symbols.select("symbol"),
                count,
            )
        )
    return df


def _publish_changes(
    result: _UpdateResult,
    old_snapshot: Snapshot | None,
    output: str,
    universe: DataFrame,
    config: BuildConfig,
    signatures: DataFrame,
    workspace: Workspace,
) -> Snapshot | None:
    """Publish the changes, if any, and return the current snapshot."""
    action_counts = dict(result.symbols.groupBy("action").count().collect())
    changes = result.changes
    log.info("Symbols by action: %s", action_counts)
    if not action_counts.keys() - {"dropped"}:
        log.error(NOTHING_TO_PUBLISH)
        return old_snapshot
    if old_snapshot is None:
        return record_findings(
            publish_panel(changes, output, universe, config, signatures)
        )
    if (
        changes.isEmpty()
        and "dropped" not in action_counts
        and universe_checksum(universe) == old_snapshot.universe_checksum
    ):
        if "rebuilt" in action_counts:
            old_snapshot.companion("inputs").replace(signatures)
        return old_snapshot

    dropped_symbols = result.symbols.filter("action = 'dropped'").select("symbol")
    stale_files = old_snapshot.files_holding(changes, dropped_symbols)
    # Few rows are updated. Materializing their keys lets the anti join avoid another shuffle of the existing rows.
    updated_keys = workspace.store(
        changes.filter("change = 'updated'").select(*KEY_COLUMNS)
    )
    unchanged_rows = (
        old_snapshot.read_files(stale_files)
        .join(dropped_symbols, "symbol", "left_anti")
        .join(updated_keys, KEY_COLUMNS, "left_anti")
    )
    rows_to_write = unchanged_rows.unionByName(changes.drop("change"))
    expected_rows = (
        sum(action_counts.values()) - action_counts.get("dropped", 0)
    ) * config.grid.hours
    options = {
        "previous": old_snapshot,
        "inherited": sorted(set(old_snapshot.files()) - set(stale_files)),
        "expected_rows": expected_rows,
    }
    return record_findings(
        publish_panel(rows_to_write, output, universe, config, signatures, **options)
    )


def _load_symbol_table_or_empty(spark: SparkSession, output: str) -> DataFrame:
    try:
        return load_metadata(spark, output)
    except FileNotFoundError:
        return empty(spark, SYMBOL_TABLE)
