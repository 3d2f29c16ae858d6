"""Symbol metadata and contract specification history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    replace,
    struct,
    when,
)

from hourgrid import schemas
from hourgrid.functions.time import hour_start, utc_day
from hourgrid.functions.windows import last_known, expanding_frame
from hourgrid.grid import Grid, Instant, as_instant

TRADING_TERMS = ["status", "tick_size", "lot_size", "min_qty", "min_notional"]

# Defaults for symbols that no longer have a specification from the exchange.
_DELISTED_STATUS = "DELISTED"
_DELISTED_QUOTE_ASSET = "USDT"
_DELISTED_CONTRACT_TYPE = "PERPETUAL"


def compute_symbol_activity(panel: DataFrame) -> DataFrame:
    """Compute each symbol's first and last active hour, and its first hour with a funding rate (active or not)."""
    return panel.groupBy("symbol").agg(
        expr("min(timestamp) FILTER (WHERE is_active)").alias("first_trade_time"),
        expr("max(timestamp) FILTER (WHERE is_active)").alias("last_trade_time"),
        expr("min(timestamp) FILTER (WHERE funding_rate IS NOT NULL)").alias(
            "first_funding_time"
        ),
    )


def compute_active_symbol_stats(panel: DataFrame) -> DataFrame:
    """Return :func:`compute_symbol_activity` for the symbols with at least one active hour."""
    return compute_symbol_activity(panel).filter("first_trade_time IS NOT NULL")


def join_specs(
    stats: DataFrame, specs: DataFrame, universe: DataFrame | None = None
) -> DataFrame:
    """Left join statistics and specifications onto the universe, or onto the symbols in ``stats`` if none is given.

    ``has_spec`` is null for symbols without a specification. Symbols that appear only in ``specs`` are excluded.
    """
    symbols = stats if universe is None else universe.join(stats, "symbol", "left")
    return symbols.join(specs.withColumn("has_spec", lit(True)), "symbol", "left")


def infer_delisted(symbols: DataFrame) -> DataFrame:
    """Mark symbols without a specification as delisted perpetuals, listed from their first trade to their last."""
    quote_asset = lit(_DELISTED_QUOTE_ASSET)
    defaults = {
        "status": lit(_DELISTED_STATUS),
        "base_asset": replace("symbol", quote_asset),
        "quote_asset": quote_asset,
        "margin_asset": quote_asset,
        "contract_type": lit(_DELISTED_CONTRACT_TYPE),
        "listing_time": col("first_trade_time"),
        "delivery_time": col("last_trade_time"),
    }
    return symbols.withColumns(
        {
            name: when(col("has_spec"), col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


def build_symbol_metadata(
    panel: DataFrame, specs: DataFrame | None = None, universe: DataFrame | None = None
) -> DataFrame:
    """Build the 15-column symbol table. If no specifications are given, every symbol is treated as delisted."""
    if specs is None:
        specs = schemas.empty(panel.sparkSession, schemas.CONTRACT_SPECS)
    return schemas.conform_to_schema(
        infer_delisted(join_specs(compute_active_symbol_stats(panel), specs, universe)),
        schemas.SYMBOL_TABLE,
    )


def filter_listed_before(symbol_table: DataFrame, cutoff: Instant) -> DataFrame:
    """Return the symbols listed strictly before the cutoff, excluding those with a null listing time."""
    return symbol_table.filter(col("listing_time") < as_instant(cutoff)).select(
        "symbol"
    )


def listed_before(
    panel: DataFrame, symbol_table: DataFrame, cutoff: Instant
) -> DataFrame:
    """Filter the panel to the symbols from :func:`filter_listed_before`. The result is empty if none qualify."""
    return panel.join(
        filter_listed_before(symbol_table, cutoff), "symbol", "left_semi"
    ).select(*panel.columns)


def join_contract_terms(panel: DataFrame, versions: DataFrame, grid: Grid) -> DataFrame:
    """Add the ``spec_version`` and main terms from :func:`build_spec_history` as of the start of each hour.

    All four columns are null before a symbol's first version. Versions are first deduplicated to the latest one taking
    effect in each hour, so a symbol has no more versions than rows.
    """
    effective_hour = greatest(
        hour_start("(unix_micros(valid_from) + 3599999999) div 3600000000"),
        lit(grid.first_hour),
    )
    terms = struct(
        col("version").alias("spec_version"), "status", "tick_size", "lot_size"
    )
    changes = versions.groupBy("symbol", effective_hour.alias("timestamp")).agg(
        F.max(terms).alias("terms")
    )
    forward_filled = panel.join(changes, schemas.KEY_COLUMNS, "left").withColumn(
        "terms", last_known("terms")
    )
    return forward_filled.select(*panel.columns, "terms.*")


def build_spec_history(observations: DataFrame) -> DataFrame:
    """Build a versioned (SCD type 2) history of trading terms from one observation per symbol and ``fetched_at``.

    The number of observations per symbol is unbounded, so they are never sorted in a single task. Each day is first
    collapsed into runs of identical terms. One summary row per day is then used to number the runs and merge them
    across day boundaries.
    """
    intraday_window = Window.partitionBy("symbol", "day").orderBy("fetched_at")
    observed = observations.withColumns(
        {"day": utc_day("fetched_at"), "terms": struct(*TRADING_TERMS)}
    )
    observed = observed.withColumns(
        {
            "changed": col("terms") != lag("terms").over(intraday_window),
            "next_fetch": lead("fetched_at").over(intraday_window),
        }
    )
    runs = (
        observed.withColumn(
            "run", count_if("changed").over(expanding_frame(intraday_window))
        )
        .groupBy("symbol", "day", "run")
        .agg(
            F.min("terms").alias("terms"),
            F.min("fetched_at").alias("start"),
            max_by("next_fetch", "fetched_at").alias("end"),
            count("*").alias("observations"),
        )
    )

    daily_window = Window.partitionBy("symbol").orderBy("day")
    daily = runs.groupBy("symbol", "day").agg(
        min_by("terms", "run").alias("first_terms"),
        max_by("terms", "run").alias("last_terms"),
        F.max("run").alias("changes"),
        F.min("start").alias("start"),
    )
    is_continuation = col("first_terms").eqNullSafe(
        lag("last_terms").over(daily_window)
    )
    daily = daily.withColumn(
        "new_versions", col("changes") + (~is_continuation).cast("long")
    ).select(
        "symbol",
        "day",
        (
            F.sum("new_versions").over(expanding_frame(daily_window)) - col("changes")
        ).alias("first_version"),
        lead("start").over(daily_window).alias("next_day_start"),
    )

    versions = (
        runs.join(daily, ["symbol", "day"])
        .groupBy("symbol", expr("first_version + run").alias("version"))
        .agg(
            F.min("start").alias("valid_from"),
            max_by(coalesce("end", "next_day_start"), "start").alias("valid_to"),
            F.min("terms").alias("terms"),
            F.sum("observations").alias("observations"),
        )
    )
    return versions.select(
        "symbol", "version", "valid_from", "valid_to", "terms.*", "observations"
    )
