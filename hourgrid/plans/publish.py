"""Publishing steps shared by all jobs: validate the snapshot, report problems and rebuild the symbol table."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if

from hourgrid.operators.panel_checks import CHECKS, check_row_order, run_panel_checks
from hourgrid.operators.symbols import build_symbol_metadata
from hourgrid.operators.universe import limit_symbols
from hourgrid.sources.archives import get_failed_files
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.snapshots import Snapshot, load_panel, write_metadata
from hourgrid.storage.table import Table

log = logging.getLogger(__name__)

NOTHING_TO_PUBLISH = "No requested symbol has candles, or the panel would end before it starts; nothing was published"


def record_findings(snapshot: Snapshot, log_limit: int | None = None) -> Snapshot:
    """Run data quality checks on a snapshot's stored files and write its ``findings`` table. No rows are rejected.

    Logs the exact count per check, and a warning for each symbol with invalid highs or lows or out-of-order hours,
    up to ``log_limit`` symbols if set.
    """
    table = snapshot.companion("findings")
    findings = table.replace(
        run_panel_checks(snapshot.read()).unionByName(
            check_row_order(snapshot.located())
        )
    )
    counts = dict(findings.groupBy("check_name").count().collect())
    summary = ", ".join(f"{counts.get(check, 0)} {check}" for check in CHECKS)
    log.log(
        logging.WARNING if counts else logging.INFO,
        "Findings: %s; all are stored in %s",
        summary,
        table.path,
    )

    severe_checks = ("high", "low", "order")
    if counts.keys() & severe_checks:
        by_symbol = findings.filter(col("check_name").isin(*severe_checks)).groupBy(
            "symbol"
        )
        for row in _iter_rows_to_log(
            by_symbol.agg(
                *(count_if(col("check_name") == check) for check in severe_checks)
            ),
            log_limit,
        ):
            log.warning(
                "%s: %d high and %d low violations on active rows, %d stretches of hours out of order",
                *row,
            )
    return snapshot


def record_failed_files(
    decoded: DataFrame, output: str, log_limit: int | None = None
) -> DataFrame:
    """Write and return the list of skipped files. Logs a warning for each, up to ``log_limit`` files if set."""
    table = Table(decoded.sparkSession, f"{output}/failed_files")
    failed_files = table.replace(get_failed_files(decoded))
    if count := failed_files.count():
        log.warning("Skipped %d files; all are listed in %s", count, table.path)
        for row in _iter_rows_to_log(
            failed_files.select("path", "error", "detail"), log_limit
        ):
            log.warning("Skipped %s: %s (%s)", *row)
    return failed_files


def rebuild_symbol_table(
    spark: SparkSession,
    root: str,
    specs: DataFrame | None = None,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the symbol table in ``root`` from the latest snapshot, reading only four of its columns.

    Without a universe, the table lists every symbol that was ever active. A missing or unreadable snapshot raises an
    error and leaves the existing table unchanged.
    """
    return write_metadata(
        build_symbol_metadata(load_panel(spark, root), specs, universe), root
    )


def try_rebuild_symbol_table(
    source: MarketData, output: str, max_symbols: int | None = None
) -> None:
    """Rebuild the symbol table after a build or update. Errors are only logged, as the panel is already published."""
    try:
        rebuild_symbol_table(
            source.spark,
            output,
            source.specs(),
            limit_symbols(source.universe(), max_symbols),
        )
    except Exception:
        log.exception(
            "The symbol table could not be built; the previous one, if any, stays"
        )


def _iter_rows_to_log(df: DataFrame, limit: int | None) -> Iterator[Row]:
    """Yield the rows to log as warnings, sorted by the first column and fetched one partition at a time."""
    if log.isEnabledFor(logging.WARNING):
        ordered = df.orderBy(df.columns[0])
        yield from (
            ordered if limit is None else ordered.limit(limit)
        ).toLocalIterator()
