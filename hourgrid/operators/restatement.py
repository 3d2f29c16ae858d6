"""Incremental updates to a stored panel.

New feed records only affect a symbol from a certain hour onward. That hour is determined first, and the symbol is then
recomputed starting from the preceding stored row. The periodic update and the streaming job share these steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, when

from hourgrid.feeds import AUXILIARY_COLUMNS
from hourgrid.functions.time import add_hours
from hourgrid.grid import Grid
from hourgrid.operators.panel import derive_columns, densify_to_grid
from hourgrid.operators.selection import filter_time, union_all
from hourgrid.schemas import KEY_COLUMNS, PANEL, conform_to_schema

# Records that arrive on time restate at most the last two days.
RECENT_HOURS = 48


def plan_restatement(
    symbols: DataFrame, updates: DataFrame, stored_grid: Grid, grid: Grid
) -> DataFrame:
    """Return the symbols whose rows may change, with the earliest affected hour as ``restate_from``.

    Args:
        symbols: one row per symbol in the updated panel, with ``is_new`` and, for existing symbols, the stored
            ``first_trade_time`` and ``last_trade_time``.
        updates: ``symbol``, ``timestamp``, ``has_candle`` and ``volume`` of all data not yet in the stored panel.
    """
    idle_hour = expr("IF(has_candle AND (volume > 0) IS NOT TRUE, timestamp, NULL)")
    update_bounds = (
        filter_time(updates, grid.first_hour, grid.last_hour)
        .groupBy("symbol")
        .agg(
            F.min("timestamp").alias("first_news"),
            expr("max(timestamp) FILTER (WHERE volume > 0)").alias("last_new_trade"),
            F.min(idle_hour).alias("first_new_idle"),
            F.max(idle_hour).alias("last_new_idle"),
        )
    )
    last_trade = col("last_trade_time")
    earliest_change = least(
        when(col("is_new"), grid.first_hour),
        # Include the hour before a change, since its forward-looking values depend on the changed row.
        add_hours("first_news", -1),
        lit(stored_grid.last_hour if grid.last_hour > stored_grid.last_hour else None),
        # A later trade makes the idle hours since the stored last trade active.
        when(col("last_new_trade") > last_trade, last_trade),
        # If a correction removes the last trade, the active range may end at any earlier hour.
        when(
            last_trade.between(col("first_new_idle"), col("last_new_idle")),
            col("first_trade_time"),
        ),
    )
    plan = symbols.join(update_bounds, "symbol", "left").select(
        *symbols.columns, earliest_change.alias("restate_from")
    )
    return plan.filter("restate_from IS NOT NULL").withColumn(
        "restate_from", greatest("restate_from", lit(grid.first_hour))
    )


def get_seed_keys(plan: DataFrame) -> DataFrame:
    """Return the key of the last unchanged row for each symbol in the plan."""
    return plan.select("symbol", add_hours("restate_from", -1).alias("timestamp"))


def restate_panel(
    plan: DataFrame, stored_panel: DataFrame, observations: DataFrame, grid: Grid
) -> DataFrame:
    """Recompute each planned symbol's panel rows from ``restate_from`` onward, matching a full build exactly.

    Args:
        stored_panel: stored panel rows, covering at least the keys from :func:`get_seed_keys`.
        observations: aligned hourly values, covering at least the hours to restate.
    """
    start_hours = plan.select("symbol", "restate_from")
    # A seed row replaces all earlier history: it holds the forward-filled values and counts as a trade if active.
    seeds = get_seed_keys(plan).join(stored_panel, KEY_COLUMNS, "left")
    seeds = seeds.selectExpr(
        *KEY_COLUMNS,
        "close",
        "IF(is_active, 1D, NULL) AS volume",
        *AUXILIARY_COLUMNS,
        "true AS is_seed",
    )
    recent = (
        observations.join(start_hours, "symbol")
        .filter("timestamp >= restate_from")
        .drop("restate_from")
    )
    panel = derive_columns(
        densify_to_grid(union_all(recent, seeds), grid, from_first_row=True),
        grid.carried,
    )
    return conform_to_schema(panel.filter("is_seed IS NULL"), PANEL)


def classify_changes(
    new: DataFrame, old: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)
) -> DataFrame:
    """Add ``change`` to the new rows: ``inserted``, ``updated`` or ``unchanged``. The comparison is null-safe."""
    value_columns = [name for name in new.columns if name not in keys]
    joined = new.join(
        old.select(*keys, struct(*value_columns).alias("_old")), list(keys), "left"
    )
    is_unchanged = " AND ".join(f"`{name}` <=> _old.`{name}`" for name in value_columns)
    change_type = f"CASE WHEN _old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    return joined.select(*new.columns, expr(change_type).alias("change"))
