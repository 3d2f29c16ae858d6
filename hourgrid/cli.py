"""The command line: ``python -m hourgrid <command>``, or ``spark-submit hourgrid/__main__.py <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hourgrid.feeds import CANDLES, AUXILIARY_COLUMNS
from hourgrid.grid import as_date, as_instant
from hourgrid.operators.hourly import clean_candles
from hourgrid.plans.analysis import ANALYSES, analyse_slice
from hourgrid.plans.build import build_from_archives, build_from_tables
from hourgrid.plans.candles import (
    get_candle_table,
    upsert_candle_archives,
    repair_and_quarantine,
)
from hourgrid.plans.publish import rebuild_symbol_table, try_rebuild_symbol_table
from hourgrid.plans.resume import ResumableBuild
from hourgrid.plans.update import extend_panel, refresh_panel, update_dataset
from hourgrid.plans.verify import verify_snapshot
from hourgrid.queries.definitions import get_all_queries
from hourgrid.session import get_session
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.csv_export import export_csv
from hourgrid.storage.files import write_parquet
from hourgrid.storage.snapshots import get_latest_snapshot, load_metadata, load_panel
from hourgrid.streaming.archives import ArchiveIngest
from hourgrid.streaming.candles import CandleSessions, CandleUpsert, TrendSignal
from hourgrid.streaming.job import StreamJob
from hourgrid.streaming.panel import PanelUpkeep
from hourgrid.streaming.side_feeds import MarkBasis, OpenInterestBars

log = logging.getLogger(__name__)

_STREAM_JOBS: dict[str, type[StreamJob]] = {
    "archives": ArchiveIngest,
    "candles": CandleUpsert,
    "sessions": CandleSessions,
    "trend": TrendSignal,
    "open-interest": OpenInterestBars,
    "basis": MarkBasis,
    "panel": PanelUpkeep,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return 0 if it succeeded."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hourgrid").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session(options.local)
    try:
        return 0 if options.run(spark, options) else 1
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
    except (Py4JJavaError, PySparkException) as error:
        log.error(
            "The job failed, and what it had not yet committed stays as it was: %s",
            error,
        )
    return 1


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build and publish the panel, its manifest and the symbol table."""
    source = MarketData(spark, options.input)
    carried = tuple(
        name
        for name in AUXILIARY_COLUMNS
        if not (options.sparse_funding and name == "funding_rate")
    )
    settings = {
        "end_date": options.end_date,
        "max_symbols": options.max_symbols,
        "include_last_hour": options.include_last_hour,
        "carried": carried,
    }
    if options.archives:
        return (
            build_from_archives(
                source, options.data, log_limit=options.log_limit, **settings
            )
            is not None
        )
    if options.waves:
        snapshot = ResumableBuild(
            source, options.data, waves=options.waves, **settings
        ).run(options.log_limit)
    else:
        snapshot = build_from_tables(
            source, options.data, log_limit=options.log_limit, **settings
        )
    if snapshot:
        try_rebuild_symbol_table(source, options.data, options.max_symbols)
    return snapshot is not None


def _update(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Take in all new and changed input, and show the symbols that have changed."""
    report = update_dataset(
        MarketData(spark, options.input), options.data, options.end_date
    )
    report.filter("metadata_changed OR changed_rows > 0").select(
        "symbol", "metadata_changed", "changed_rows"
    ).show()
    return True


def _extend(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Do the same as update, and count the inserted and updated rows."""
    extend_panel(
        MarketData(spark, options.input), options.data, options.end_date
    ).groupBy("change").count().show()
    return True


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild the symbols whose input has changed, and keep the end date."""
    refresh_panel(MarketData(spark, options.input), options.data).groupBy(
        "action"
    ).count().show()
    return True


def _symbols(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild the symbol table from the latest snapshot."""
    rebuild_symbol_table(
        spark,
        options.data,
        MarketData(spark, options.specs).specs() if options.specs else None,
    )
    return True


def _verify(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check that a rebuild reproduces the latest snapshot."""
    differences = verify_snapshot(
        get_latest_snapshot(spark, options.data), MarketData(spark, options.input)
    )
    differences.show()
    return differences.isEmpty()


def _merge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Upsert zipped candle files into the candle table, which first starts from the unpacked candles."""
    source = MarketData(spark, options.input)
    table = get_candle_table(spark, options.data)
    if not table.exists():
        table.replace(clean_candles(source.readings(*CANDLES.columns)))
    upsert_candle_archives(source.archives(), options.data).groupBy(
        "action"
    ).count().show()
    return True


def _repair(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Split the candle table into repaired and quarantined candles."""
    candles = get_candle_table(spark, options.data).read()
    repair_and_quarantine(candles, options.data).groupBy(
        "action", "reason"
    ).count().show()
    return True


def _export(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Export the panel, a slice of it or the symbol table as CSV, in place of an earlier export."""
    if options.symbol_table:
        rows = load_metadata(spark, options.data)
    else:
        rows = load_panel(
            spark, options.data, options.start, options.end, options.symbols
        )
    export_csv(rows, options.target)
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job, continuing where its last run in the same folder stopped."""
    _STREAM_JOBS[options.job](MarketData(spark, options.input), options.target).run(
        options.every
    )
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a ready-made query, and show its first rows or save them all."""
    return _show_or_save(
        get_all_queries()[options.name](spark, options.input), options.save
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compute factors or strategy returns on a slice of the published panel."""
    selection = options.start, options.end, options.symbols, options.listed_before
    return _show_or_save(
        analyse_slice(spark, options.data, *selection, options.analysis), options.save
    )


def _show_or_save(rows: DataFrame, folder: str | None) -> bool:
    if folder:
        write_parquet(rows, folder)
    else:
        rows.show(truncate=False)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourgrid", description="Hourly market panels on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    positionals = {
        "input": {"help": "the folder of raw market data"},
        "data": {"help": "the folder of published snapshots"},
        "target": {"help": "the folder to write to"},
        "analysis": {"choices": ANALYSES},
        "job": {"choices": _STREAM_JOBS},
        "name": {
            "choices": sorted(get_all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
    }

    def command(
        run: Callable[[SparkSession, argparse.Namespace], bool], *names: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in names:
            added.add_argument(name, **positionals[name])
        return added

    end_date = {
        "type": as_date,
        "metavar": "YYYY-MM-DD",
        "help": "the last day; by default that of the latest candle",
    }
    build = command(_build, "input", "data")
    build.add_argument("--end-date", **end_date)
    build.add_argument(
        "--max-symbols", type=int, help="build only the first symbols of the universe"
    )
    build.add_argument(
        "--sparse-funding",
        action="store_true",
        help="keep funding only in the hours of its payment",
    )
    build.add_argument(
        "--include-last-hour", action="store_true", help="end at 23:00 instead of 22:00"
    )
    build.add_argument(
        "--log-limit", type=int, help="name only so many symbols or files in warnings"
    )
    mode = build.add_mutually_exclusive_group()
    mode.add_argument(
        "--archives",
        action="store_true",
        help="read zipped feed files instead of unpacked tables",
    )
    mode.add_argument(
        "--waves",
        type=int,
        help="store symbols in this many waves, and reuse those already stored",
    )

    command(_update, "input", "data").add_argument("--end-date", **end_date)
    command(_extend, "input", "data").add_argument("--end-date", **end_date)
    command(_refresh, "input", "data")
    command(_verify, "input", "data")
    command(_merge, "input", "data")
    command(_repair, "data")
    command(_symbols, "data").add_argument(
        "--specs", help="the raw folder that holds the contract specifications"
    )

    export = command(_export, "data", "target")
    analyse = command(_analyse, "analysis", "data")
    for sliced in (export, analyse):
        sliced.add_argument("--start", type=as_instant, help="the first hour, in UTC")
        sliced.add_argument("--end", type=as_instant, help="the last hour, in UTC")
        sliced.add_argument("--symbols", nargs="*")
    analyse.add_argument(
        "--listed-before",
        type=as_instant,
        help="keep only the symbols listed before this time",
    )
    export.add_argument(
        "--symbol-table",
        action="store_true",
        help="export the symbol table instead of the panel",
    )

    stream = command(_stream, "job", "input", "target")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep polling, e.g. '5 minutes'; by default stop when done",
    )
    for report in (analyse, command(_query, "name", "input")):
        report.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the result"
        )
    return parser
