"""Batch and streaming readers for a folder of raw market data."""

import copy
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, substr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hourgrid import schemas
from hourgrid.feeds import CANDLES, FEEDS, PANEL_INPUTS, AUXILIARY_COLUMNS, Feed
from hourgrid.functions.paths import path_symbol
from hourgrid.operators.panel import build_panel, resolve_grid, get_panel_symbols
from hourgrid.operators.selection import filter_symbols, filter_time, union_all
from hourgrid.operators.universe import parse_universe
from hourgrid.sources.archives import read_accepted_lines
from hourgrid.sources.lines import filter_lines_by_time, to_readings
from hourgrid.sources.specs import parse_contract_specs
from hourgrid.storage.files import Location
from hourgrid.storage.scratch import materialize

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_ROW_GROUP_BYTES = 128 << 20


class MarketData:
    """Lazy reader for the raw inputs under one folder, using their declared schemas.

    Inputs are Parquet tables named ``<table>.parquet``, either single files or folders of files. If a table is
    missing, the reader falls back to raw files: a ``feed/symbol/*.zip`` tree for ``feed_archives`` and
    ``archive_listing``, ``symbols.txt`` for ``symbol_lists``, and ``exchange_info.json`` for ``exchange_info``.
    Without a table of unpacked candles, all readings come from the zip files.

    A table's file listing is cached on first use, so every pass of a job sees the same input even while new files
    arrive. Call :meth:`current` at the start of a job to refresh the listings.

    Args:
        files_per_batch: maximum number of new files per table in one streaming micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 10_000):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch
        self.symbols: Sequence[str] = ()
        self.fetched_before: datetime | None = None
        self._tables: dict[str, DataFrame] = {}

    def current(self) -> Self:
        """Return a copy with the cached file listings cleared."""
        return self._with(_tables={})

    def only(self, symbols: Sequence[str]) -> Self:
        """Return a copy whose batch scans of feed lines and zip files are filtered to ``symbols``."""
        return self._with(symbols=symbols)

    def as_of(self, time: datetime) -> Self:
        """Return a copy whose batch reads include only feed lines, zip files and specs fetched before ``time``."""
        return self._with(fetched_before=time)

    def universe(self) -> DataFrame:
        """Return the distinct symbols in the symbol lists."""
        if self._has("symbol_lists.parquet"):
            return parse_universe(self._table("symbol_lists", schemas.SYMBOL_LISTS))
        return parse_universe(
            self.spark.read.text(f"{self.folder}/symbols.txt").toDF("body")
        )

    def lines(self, feed: Feed) -> DataFrame:
        """Read a feed's unpacked lines. The candles table is required; any other missing table is read as empty."""
        if feed is CANDLES or self._has(f"{feed.table}.parquet"):
            return filter_symbols(
                self._fetched(self._table(feed.table, feed.schema)), self.symbols
            )
        log.warning(
            "%s has no table %s; the feed's columns stay null", self.folder, feed.table
        )
        return schemas.empty(self.spark, feed.schema)

    def has_tables(self) -> bool:
        """Return whether feed lines are available as unpacked Parquet tables."""
        return self._has(f"{CANDLES.table}.parquet")

    def readings(
        self,
        *columns: str,
        since: datetime | None = None,
        through: datetime | None = None,
    ) -> DataFrame:
        """Return readings for ``columns`` (default: the panel inputs), pruning other feeds, fields and hours."""
        feed_columns = _group_columns_by_feed(columns)
        if not self.has_tables():
            unused_columns = [
                name
                for feed in FEEDS
                for name in feed.columns
                if name not in feed_columns.get(feed, [])
            ]
            unzipped = self._unzipped.filter(
                col("feed").isin([feed.name for feed in feed_columns])
            ).drop(*unused_columns)
            return filter_time(unzipped, since, through)
        lines = {
            feed: filter_lines_by_time(self.lines(feed), feed, since, through)
            for feed in feed_columns
        }
        return union_all(
            *(
                to_readings(lines[feed], feed, names)
                for feed, names in feed_columns.items()
            )
        )

    def panel(
        self, *columns: str, carried: Sequence[str] = AUXILIARY_COLUMNS
    ) -> DataFrame:
        """Build an unpublished panel for the full universe with close, volume, ``columns`` and derived columns."""
        readings = self.readings("close", "volume", *columns)
        return build_panel(
            readings, self.universe(), resolve_grid(readings, carried=tuple(carried))
        )

    def panel_row_count(self) -> int:
        """Compute the row count of :meth:`panel` without building it."""
        readings = self.readings("close")
        return (
            get_panel_symbols(readings, self.universe()).count()
            * resolve_grid(readings).hours
        )

    def archives(self) -> DataFrame:
        """Read the zipped feed files as ``path``, ``fetched_at`` and ``content``."""
        if self._has("feed_archives.parquet"):
            archives = self._fetched(
                self._table("feed_archives", schemas.FEED_ARCHIVES)
            )
            return self._spread(
                archives.filter(path_symbol().isin(*self.symbols))
                if self.symbols
                else archives
            )
        return self._fetched(
            self._tree(self.spark.read, self.symbols).select(
                *schemas.FEED_ARCHIVES.names
            )
        )

    def listing(self) -> DataFrame:
        """List the feed files as ``path``, ``size_bytes`` and ``modified_at``."""
        if self._has("archive_listing.parquet"):
            return self._table("archive_listing", schemas.ARCHIVE_LISTING)
        return self._tree(self.spark.read).selectExpr(
            "path", "length AS size_bytes", "fetched_at AS modified_at"
        )

    def spec_answers(self) -> DataFrame:
        """Read the saved specification API responses, or return an empty DataFrame if there are none."""
        if self._has("exchange_info.parquet"):
            return self._fetched(self._table("exchange_info", schemas.EXCHANGE_INFO))
        if self._has("exchange_info.json"):
            raw_df = self.spark.read.text(
                f"{self.folder}/exchange_info.json", wholetext=True
            )
            return self._fetched(
                raw_df.selectExpr(
                    "0L AS payload_id",
                    "_metadata.file_modification_time AS fetched_at",
                    "value AS body",
                )
            )
        return schemas.empty(self.spark, schemas.EXCHANGE_INFO)

    def specs(self) -> DataFrame:
        return parse_contract_specs(self.spec_answers())

    def cache_entries(self) -> DataFrame:
        return self._table("cache_entries", schemas.CACHE_ENTRIES)

    def stream_lines(self, feed: Feed) -> DataFrame:
        return self._stream(feed.table, feed.schema)

    def stream_readings(self, *columns: str) -> DataFrame:
        """Return :meth:`readings` as a single stream over the unpacked tables of the relevant feeds."""
        feed_columns = _group_columns_by_feed(columns)
        return union_all(
            *(
                to_readings(self.stream_lines(feed), feed, names)
                for feed, names in feed_columns.items()
            )
        )

    def stream_archives(self) -> DataFrame:
        """Return :meth:`archives` as a stream."""
        if self._has("feed_archives.parquet"):
            return self._spread(self._stream("feed_archives", schemas.FEED_ARCHIVES))
        return self._tree(self._stream_reader())

    @cached_property
    def _unzipped(self) -> DataFrame:
        return materialize(read_accepted_lines(self.archives()), "lines")

    def _with(self, **changed) -> Self:
        clone = copy.copy(self)
        vars(clone).pop("_unzipped", None)
        vars(clone).update(changed)
        return clone

    def _fetched(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(col("fetched_at") < self.fetched_before)
            if self.fetched_before
            else rows
        )

    def _spread(self, archives: DataFrame) -> DataFrame:
        """Repartition archives for parallel decoding if the table may have fewer row groups than there are cores."""
        size_bytes = Location(self.spark, f"{self.folder}/feed_archives.parquet").size()
        is_small = (
            size_bytes < _ROW_GROUP_BYTES * self.spark.sparkContext.defaultParallelism
        )
        return archives.repartition("path") if is_small else archives

    def _has(self, name: str) -> bool:
        return Location(self.spark, f"{self.folder}/{name}").exists()

    def _table(self, name: str, schema: StructType) -> DataFrame:
        if name not in self._tables:
            self._tables.setdefault(
                name,
                self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet"),
            )
        return self._tables[name]

    def _stream_reader(self) -> DataStreamReader:
        # By default Spark ignores files a week older than the newest one. Raise maxFileAge to never drop late files.
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        path_pattern = f"{name}.parquet"
        if Location(self.spark, f"{self.folder}/{path_pattern}").is_file():
            # The file stream source needs a directory or a glob, so wrap a single file in a glob that matches only it.
            path_pattern = "{" + path_pattern + "}"
        return (
            self._stream_reader()
            .schema(schema)
            .parquet(f"{self.folder}/{path_pattern}")
        )

    def _tree(
        self, reader: DataFrameReader | DataStreamReader, symbols: Sequence[str] = ()
    ) -> DataFrame:
        """Recursively load the zip files for ``symbols`` (default: all), with paths relative to the folder."""
        reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.options(recursiveFileLookup=True, pathGlobFilter="*.zip").load(
            self.folder
        )
        if symbols:
            # A filter on _metadata.file_path is pushed down to the file listing, so other files are never opened.
            symbol_expr = "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
            files = files.filter(expr(symbol_expr).isin(*symbols))
        prefix = Location(self.spark, self.folder).qualified() + "/"
        with_relative_paths = files.withColumn(
            "path", substr("path", lit(len(prefix) + 1))
        )
        return with_relative_paths.withColumnRenamed("modificationTime", "fetched_at")


def _group_columns_by_feed(columns: Sequence[str]) -> dict[Feed, list[str]]:
    """Group ``columns`` (default: the panel inputs) by the feed that supplies them."""
    columns = columns or PANEL_INPUTS
    if unknown := set(columns).difference(*(feed.columns for feed in FEEDS)):
        raise ValueError(f"No feed supplies {sorted(unknown)}")
    feed_columns = {
        feed: [name for name in feed.columns if name in columns] for feed in FEEDS
    }
    return {feed: names for feed, names in feed_columns.items() if names}
