"""Incremental updates to the panel from the four feed streams."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from hourgrid.functions.time import utc_day
from hourgrid.grid import HOUR, Grid, as_instant
from hourgrid.operators.hourly import align_feeds, deduplicate_readings
from hourgrid.operators.panel import build_panel, latest_candle_day, get_panel_symbols
from hourgrid.operators.restatement import (
    RECENT_HOURS,
    classify_changes,
    restate_panel,
    plan_restatement,
    get_seed_keys,
)
from hourgrid.operators.selection import union_all
from hourgrid.operators.symbols import compute_symbol_activity
from hourgrid.schemas import KEY_COLUMNS, PANEL, conform_to_schema
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import Workspace
from hourgrid.streaming.job import (
    LINE_KEY,
    StreamJob,
    upsert_newer_lines,
    filter_newer_lines,
)


class PanelUpkeep(StreamJob):
    """Incrementally maintains a stored panel that matches a full rebuild from all readings received.

    Only lines that are new or supersede the stored line for their hour are applied, so redelivery is a no-op. Three
    tables are committed in order: ``panel``, which receives all changed rows in one commit; ``spans``, each symbol's
    active range along with the current grid; and the deduplicated ``lines``. Because ``lines`` is committed last, a
    replayed batch detects the same updates.
    """

    def __init__(self, source: MarketData, folder: str):
        super().__init__(source.stream_readings(), folder)
        self.universe = source.universe()
        self.lines = self.table("lines", LINE_KEY)
        self.panel = self.table("panel", KEY_COLUMNS)
        self.spans = self.table("spans", ["symbol"])

    def apply(self, batch_df: DataFrame) -> None:
        if not self.spans.exists():
            self._begin(batch_df)
            return
        with Workspace(self.spark, "upkeep") as workspace:
            new_lines = workspace.store(
                filter_newer_lines(
                    self.lines, workspace.store(deduplicate_readings(batch_df))
                )
            )
            if not new_lines.isEmpty():
                self._restate(new_lines, workspace)
                self.lines.upsert(new_lines)

    def result(self) -> DataFrame:
        return self.panel.read()

    def _begin(self, batch_df: DataFrame) -> None:
        """Run the initial load from the first batch. A replay repeats it in full until ``spans`` is committed."""
        upsert_newer_lines(self.lines, deduplicate_readings(batch_df))
        lines = self.lines.read()
        grid = _extend_grid_to_latest_candle(Grid.empty(), lines)
        panel_df = self.panel.upsert(
            conform_to_schema(build_panel(lines, self.universe, grid), PANEL)
        )
        self._commit_spans(
            get_panel_symbols(lines, self.universe).join(
                compute_symbol_activity(panel_df), "symbol", "left"
            ),
            grid,
        )

    def _restate(self, new_lines: DataFrame, workspace: Workspace) -> None:
        stored_spans = self.spans.read()
        stored_grid = Grid.from_json(self.spans.current().notes["grid"])
        grid = _extend_grid_to_latest_candle(stored_grid, new_lines)
        batch_symbols = get_panel_symbols(new_lines, self.universe)
        symbols = union_all(
            stored_spans,
            batch_symbols.join(stored_spans, "symbol", "left_anti").withColumn(
                "is_new", lit(True)
            ),
        )
        updates = new_lines
        if grid != stored_grid:
            # The grid has grown, so include previously received lines that were beyond its old end.
            updates = union_all(
                new_lines,
                self.lines.matching(
                    stored_spans.select("symbol"), since=stored_grid.last_hour + HOUR
                ),
            )

        plan = workspace.store(
            plan_restatement(symbols, align_feeds(updates), stored_grid, grid)
        )
        aligned_df = align_feeds(
            union_all(new_lines, self._lines_to_restate(plan, stored_grid))
        )
        restated_df = workspace.store(
            restate_panel(
                plan, self.panel.matching(get_seed_keys(plan)), aligned_df, grid
            )
        )
        changes = classify_changes(
            restated_df, self.panel.matching(restated_df.select(*KEY_COLUMNS))
        )
        self.panel.upsert(changes.filter("change != 'unchanged'").drop("change"))

        # Trades before the restated range remain valid; the restated rows cover all later ones.
        trade_bounds = plan.withColumn(
            "timestamp", explode(array("first_trade_time", "last_trade_time"))
        )
        trade_bounds = trade_bounds.selectExpr(
            "symbol", "timestamp", "timestamp < restate_from AS is_active"
        )
        self._commit_spans(
            compute_symbol_activity(union_all(trade_bounds, restated_df)), grid
        )

    def _lines_to_restate(self, plan: DataFrame, stored_grid: Grid) -> DataFrame:
        """Read recent lines for all planned symbols, and older lines only for the few whose restatement starts earlier."""
        cutoff = stored_grid.last_hour - RECENT_HOURS * HOUR
        lines = self.lines.matching(plan.select("symbol"), since=cutoff)
        backfill_plan = plan.filter(col("restate_from") < cutoff)
        if first_day := backfill_plan.agg(utc_day("min(restate_from)")).first()[0]:
            older_lines = self.lines.matching(
                backfill_plan.select("symbol"), since=as_instant(first_day)
            )
            lines = lines.unionByName(older_lines.filter(col("timestamp") < cutoff))
        return lines

    def _commit_spans(self, spans: DataFrame, grid: Grid) -> None:
        self.spans.upsert(
            spans.select("symbol", "first_trade_time", "last_trade_time"),
            {"grid": grid.to_json()},
        )


def _extend_grid_to_latest_candle(grid: Grid, lines: DataFrame) -> Grid:
    """Return the grid extended to the date of the latest candle in ``lines``."""
    return replace(
        grid, end_date=max(grid.end_date, latest_candle_day(lines) or grid.end_date)
    )
