"""Publish and load dated panel snapshots, their manifests and the symbol table.

::

    <root>/panel_20240131/data-<id>/year=2022/part-*.parquet
    <root>/panel_20240131/data-<id>.meta.json
    <root>/panel_20240131/data-<id>.inputs/       signatures of the input lines
    <root>/panel_20240131/data-<id>.findings/     validation findings
    <root>/symbol_table/

Each date is a :class:`~hourgrid.storage.table.Table`, so a rerun on the same date replaces that date's snapshot and
preserves earlier dates. An updated snapshot *inherits* unchanged files: its commit references them without copying.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year
from pyspark.sql.types import StructField, StructType

from hourgrid import schemas
from hourgrid.functions.time import utc_day
from hourgrid.grid import Grid, Instant, as_instant
from hourgrid.operators.selection import filter_symbols, filter_time
from hourgrid.operators.universe import universe_checksum, universe_identity
from hourgrid.session import run_concurrently
from hourgrid.storage.files import Location, write_parquet
from hourgrid.storage.table import Table

log = logging.getLogger(__name__)

# Bump the build version whenever the panel logic changes: it invalidates all stored per-symbol results.
BUILD_VERSION = "1.10"
LOADER_VERSION = "1.0.0"

_SNAPSHOT_NAME_PATTERN = re.compile(r"panel_\d{8}")
_FILE_DEPTH = (
    4  # path segments below the root: date, data folder, year partition and file
)
_UPPER_CASE_KEYS = ("build_version", "snapshot_date_time", "data_range")


@dataclass(frozen=True)
class BuildConfig:
    """Build settings, stored with the snapshot so that updates and validation use the same configuration.

    Attributes:
        grid: the hourly grid that the snapshot covers.
        fetched_before: when the input was read. Used only in reports, to count late-arriving lines.
        max_symbols: maximum number of symbols in the universe.
        build_version: the version of the code that built the snapshot.
        from_archives: whether lines were read from zip archives, even if unpacked tables exist.
    """

    grid: Grid
    fetched_before: datetime
    max_symbols: int | None = None
    build_version: str = BUILD_VERSION
    from_archives: bool = False

    def to_json(self) -> dict:
        return vars(self) | {
            "grid": self.grid.to_json(),
            "fetched_before": self.fetched_before.isoformat(),
        }

    @classmethod
    def from_json(cls, data: dict) -> BuildConfig:
        parsed = {
            "grid": Grid.from_json(data["grid"]),
            "fetched_before": as_instant(data["fetched_before"]),
        }
        return cls(**data | parsed)


@dataclass(frozen=True)
class Snapshot:
    """A published panel snapshot. It remains readable after newer snapshots are published.

    Attributes:
        folder: location of the Parquet files written by this snapshot.
        inherited: files shared with earlier snapshots, as paths relative to the root.
    """

    spark: SparkSession
    folder: str
    recipe: BuildConfig
    inherited: tuple[str, ...] = ()
    universe_checksum: int | None = None

    def read(
        self,
        start: Instant | None = None,
        end: Instant | None = None,
        symbols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read rows within the inclusive UTC bounds, pruning non-matching year partitions, row groups and pages."""
        return filter_symbols(
            filter_time(self._scan(schemas.PANEL.names, start, end), start, end),
            symbols,
        )

    def located(self) -> DataFrame:
        """Return each row's key columns with its source ``file``, ``file_size`` and ``row_index`` in that file."""
        file_expr = f"substring_index(_metadata.file_path, '/', {-_FILE_DEPTH}) AS file"
        return self._scan(
            [
                *schemas.KEY_COLUMNS,
                file_expr,
                "_metadata.file_size",
                "_metadata.row_index",
            ]
        )

    def files(self) -> list[str]:
        return [
            "/".join(path.split("/")[-_FILE_DEPTH:])
            for path in self.read().inputFiles()
        ]

    def files_holding(self, rows: DataFrame, symbols: DataFrame) -> list[str]:
        """Return the files that contain any (symbol, year) pair in ``rows`` or any symbol in ``symbols``."""
        file_index = (
            self.located().select("symbol", _year_partition_column(), "file").distinct()
        )
        year_matches = file_index.join(
            rows.select("symbol", _year_partition_column()).distinct(),
            ["symbol", "year"],
            "left_semi",
        )
        files = (
            year_matches.unionByName(file_index.join(symbols, "symbol", "left_semi"))
            .select("file")
            .distinct()
        )
        return [row.file for row in files.collect()]

    def read_files(self, files: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schemas.PANEL).parquet(
            *(f"{self.root}/{file}" for file in files)
        )

    def _scan(
        self,
        columns: Sequence[str],
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        start_year = as_instant(start or datetime.min).year
        end_year = as_instant(end or datetime.max).year
        folder_df = self.spark.read.schema(
            StructType(list(schemas.PANEL)).add("year", "integer")
        ).parquet(self.folder)
        df = folder_df.filter(col("year").between(start_year, end_year)).selectExpr(
            *columns
        )
        inherited_files = [
            file
            for file in self.inherited
            if start_year <= int(dirname(file).rpartition("=")[2]) <= end_year
        ]
        return (
            df.union(self.read_files(inherited_files).selectExpr(*columns))
            if inherited_files
            else df
        )

    @property
    def root(self) -> str:
        return dirname(dirname(self.folder))

    @property
    def manifest_path(self) -> str:
        return f"{self.folder}.meta.json"

    def manifest(self) -> DataFrame:
        """Read the manifest as a single row with lower-case column names."""
        json_schema = StructType(
            [
                StructField(_format_manifest_key(field.name), field.dataType)
                for field in schemas.MANIFEST
            ]
        )
        return (
            self.spark.read.schema(json_schema)
            .json(self.manifest_path, multiLine=True)
            .toDF(*schemas.MANIFEST.names)
        )

    def companion(self, name: str) -> Table:
        """Return the named sidecar metadata table for this snapshot."""
        return Table(self.spark, f"{self.folder}.{name}")


def publish_panel(
    panel: DataFrame,
    root: str,
    universe: DataFrame,
    build_config: BuildConfig,
    input_signatures: DataFrame | None = None,
    *,
    now: datetime | None = None,
    in_symbol_ranges: bool = False,
    expected_rows: int | None = None,
    previous: Snapshot | None = None,
    inherited: Sequence[str] = (),
) -> Snapshot:
    """Write a snapshot named after the run's UTC date, write its manifest, then commit to make it visible.

    Args:
        universe: the requested symbols. The manifest counts and hashes all of them, including those with no rows.
        input_signatures: signatures of the input lines. If omitted, the next update rebuilds every symbol.
        now: the run timestamp.
        in_symbol_ranges: whether the panel is already range-partitioned by symbol, which avoids a shuffle.
        expected_rows: if set, fail without publishing when the row count differs.
        previous: the snapshot being updated.
        inherited: files reused from ``previous`` that contain the rest of the panel.
    """
    spark = panel.sparkSession
    now = as_instant(now or datetime.now(UTC))
    name = f"panel_{now:%Y%m%d}"
    table = Table(spark, f"{root}/{name}")
    snapshot = Snapshot(spark, table.new_folder(), build_config, tuple(inherited))

    partitioned_df = panel if in_symbol_ranges else panel.repartitionByRange("symbol")
    steps = [
        lambda: _fingerprint_universe(universe, previous),
        lambda: _write_panel(partitioned_df, snapshot),
    ]
    if input_signatures is not None:
        steps.append(lambda: snapshot.companion("inputs").replace(input_signatures))
    checksum, *count_and_hash = run_concurrently(spark, *steps)[0]
    manifest = _build_manifest(snapshot, *count_and_hash, now)
    if expected_rows not in (None, manifest["rows"]):
        raise RuntimeError(
            f"Wrote {manifest['rows']} panel rows instead of {expected_rows}; nothing was published"
        )
    Location(spark, snapshot.manifest_path).create_json(manifest)

    # Keep earlier data folders from the same date referenced for as long as files are inherited from them.
    inherited_folders = sorted(
        {file.split("/")[1] for file in inherited if file.startswith(f"{name}/")}
    )
    commit_metadata = build_config.to_json() | {
        "inherited": list(inherited),
        "universe_checksum": checksum,
    }
    table.commit([snapshot.folder, *inherited_folders], schemas.PANEL, commit_metadata)
    log.info(
        "Published %d rows (%s MB) at %s",
        manifest["rows"],
        manifest["size_mb"],
        snapshot.folder,
    )
    return replace(snapshot, universe_checksum=checksum)


def find_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """Return the committed snapshot with the latest date, or ``None`` if there is none."""
    for name in reversed(Location(spark, root).names()):
        table = Table(spark, f"{root}/{name}")
        if _SNAPSHOT_NAME_PATTERN.fullmatch(name) and table.exists():
            version = table.current()
            inherited = version.notes.pop("inherited", ())
            checksum = version.notes.pop("universe_checksum", None)
            return Snapshot(
                spark,
                version.folders[0],
                BuildConfig.from_json(version.notes),
                tuple(inherited),
                checksum,
            )
    return None


def get_latest_snapshot(spark: SparkSession, root: str) -> Snapshot:
    snapshot = find_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(
            f"No panel snapshot has been published in {root}; run a build first"
        )
    if snapshot.recipe.build_version != BUILD_VERSION:
        log.warning(
            "The latest snapshot was built by version %s, not %s",
            snapshot.recipe.build_version,
            BUILD_VERSION,
        )
    return snapshot


def load_panel(
    spark: SparkSession,
    root: str,
    start_date: Instant | None = None,
    end_date: Instant | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Lazily load a slice of the latest snapshot.

    Both bounds are inclusive and in UTC, and a date without a time means midnight. If ``symbols`` is ``None`` or
    empty, all symbols are loaded.
    """
    return get_latest_snapshot(spark, root).read(start_date, end_date, symbols)


def write_metadata(symbol_table: DataFrame, root: str) -> DataFrame:
    """Overwrite the symbol table and return the persisted rows."""
    table = Table(symbol_table.sparkSession, f"{root}/symbol_table")
    return table.replace(schemas.conform_to_schema(symbol_table, schemas.SYMBOL_TABLE))


def load_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored symbol table."""
    table = Table(spark, f"{root}/symbol_table")
    if not table.exists():
        raise FileNotFoundError(
            f"No symbol table has been written in {root}; run a build first"
        )
    return table.read()


def _year_partition_column() -> Column:
    return year(utc_day()).alias("year")


def _fingerprint_universe(
    universe: DataFrame, previous: Snapshot | None
) -> tuple[int, int, str]:
    """Return the universe's checksum, size and hash. Hashing is serial, so an unchanged universe's hash is reused."""
    checksum = universe_checksum(universe)
    if previous and previous.universe_checksum == checksum:
        manifest = Location(previous.spark, previous.manifest_path).read_json()
        return checksum, manifest["symbols"], manifest["universe_hash"]
    return checksum, *universe_identity(universe)


def _write_panel(partitioned_df: DataFrame, snapshot: Snapshot) -> None:
    """Write the panel partitioned by year, with each partition's files and rows sorted by symbol and time."""
    df = schemas.conform_to_schema(partitioned_df, schemas.PANEL).withColumn(
        "year", _year_partition_column()
    )
    write_parquet(
        df.sortWithinPartitions("year", *schemas.KEY_COLUMNS), snapshot.folder, "year"
    )


def _build_manifest(
    snapshot: Snapshot, symbols: int, universe_hash: str, now: datetime
) -> dict:
    """Build the manifest, computing the row count and size from the snapshot's data files."""
    grid = snapshot.recipe.grid
    file_stats = snapshot.located().groupBy("file", "file_size").count()
    row_count, size_bytes = file_stats.agg(F.sum("count"), F.sum("file_size")).first()
    fields = {
        "build_version": snapshot.recipe.build_version,
        "snapshot_date_time": now.isoformat(),
        "data_range": f"{grid.start_date} → {grid.end_date}",
        "cutoff": grid.end_date.isoformat(),
        "symbols": symbols,
        "universe_hash": universe_hash,
        "rows": row_count or 0,
        "size_mb": round((size_bytes or 0) / 2**20, 1),
        "fields": schemas.PANEL.names,
        "loader_version": LOADER_VERSION,
    }
    return {_format_manifest_key(name): value for name, value in fields.items()}


def _format_manifest_key(name: str) -> str:
    return name.upper() if name in _UPPER_CASE_KEYS else name
