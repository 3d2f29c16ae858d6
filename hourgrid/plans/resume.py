"""Resumable build that checkpoints completed symbols, so a restart processes only the remaining ones."""

import json
import logging
from datetime import UTC, date, datetime
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from hourgrid import schemas
from hourgrid.functions.hashing import row_hash, sum_of_hashes
from hourgrid.operators.hourly import align_feeds
from hourgrid.operators.panel import (
    build_panel_from_aligned,
    resolve_grid,
    get_panel_symbols,
)
from hourgrid.operators.selection import prefilter_by_keys
from hourgrid.operators.signatures import compute_input_signatures
from hourgrid.operators.universe import limit_symbols
from hourgrid.plans.build import panel_input
from hourgrid.plans.publish import NOTHING_TO_PUBLISH, record_findings
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.files import Location, write_parquet
from hourgrid.storage.scratch import materialize, new_scratch_path
from hourgrid.storage.snapshots import (
    BUILD_VERSION,
    BuildConfig,
    Snapshot,
    publish_panel,
)
from hourgrid.storage.table import Table

log = logging.getLogger(__name__)

_CACHE_SCHEMA = (
    StructType(list(schemas.PANEL))
    .add("signature", "long")
    .add("checksum", "long")
    .add("write_id", "string")
)


class ResumableBuild:
    """Build the panel in batches of symbols (``waves``), committing each to ``<output>/cache`` as it completes.

    A cached symbol is reused if it was built with the same code version, input records and grid, all its rows are
    readable and match their checksums, and it has at least one non-null open price. All other symbols are rebuilt.

    The constructor validates the cache, materializes the ``plan`` and writes the aligned input of the pending symbols
    partitioned by wave, so each wave reads only its own partition. :meth:`run` executes the plan.
    """

    def __init__(
        self,
        source: MarketData,
        output: str,
        end_date: str | date | None = None,
        max_symbols: int | None = None,
        waves: int = 4,
        version: str = BUILD_VERSION,
        **grid_options,
    ):
        if waves < 1:
            raise ValueError(f"A build needs at least one wave, got {waves}")
        source = source.current()
        started_at = datetime.now(UTC)
        self.spark = source.spark
        self.output = output
        self.cache = Table(self.spark, f"{output}/cache")
        self.universe = limit_symbols(source.universe(), max_symbols)
        self._new_folders: list[str] = []
        self._aligned = new_scratch_path(self.spark, "aligned")

        with panel_input(source, output, from_archives=False) as read:
            self.grid = resolve_grid(read(), end_date, **grid_options)
            self.recipe = BuildConfig(self.grid, started_at, max_symbols, version)
            self._inputs = materialize(
                compute_input_signatures(read(), self.universe, self.grid), "inputs"
            )
            self.plan = materialize(
                self._plan(get_panel_symbols(read(), self.universe), waves),
                "build-plan",
            )
            wave_sizes = dict(self.plan.groupBy("wave").count().collect())
            self.symbol_count = sum(wave_sizes.values())
            self.reused_count = wave_sizes.pop(None, 0)
            self.pending_waves = sorted(wave_sizes)
            if wave_sizes:
                pending_symbols = self.plan.filter("wave IS NOT NULL").select(
                    "symbol", "wave"
                )
                pending_readings = prefilter_by_keys(
                    read(), pending_symbols.select("symbol"), sum(wave_sizes.values())
                )
                write_parquet(
                    align_feeds(pending_readings).join(pending_symbols, "symbol"),
                    self._aligned,
                    "wave",
                )

    def run(self, log_limit: int | None = None) -> Snapshot | None:
        """Build and commit all pending waves, then publish the panel. Nothing is written if no symbol has candles."""
        if not self.symbol_count or not self.grid.hours:
            log.error(NOTHING_TO_PUBLISH)
            return None
        log.info("Reusing %d of %d symbols", self.reused_count, self.symbol_count)
        while self.pending_waves:
            self.store_next_wave()
        reused = self.plan.filter("wave IS NULL").select("symbol", "write_id")
        old_folders = [
            folder for folder in self._folders() if folder not in self._new_folders
        ]
        panel = (
            self._read(old_folders)
            .join(reused, reused.columns, "left_semi")
            .unionByName(self._read(self._new_folders))
        )
        expected_rows = self.symbol_count * self.grid.hours
        snapshot = publish_panel(
            panel,
            self.output,
            self.universe,
            self.recipe,
            self._inputs,
            expected_rows=expected_rows,
        )
        return record_findings(snapshot, log_limit)

    def store_next_wave(self) -> str:
        """Build the next pending wave, commit it to the cache and return its folder."""
        wave = self.pending_waves[0]
        folder = self.cache.new_folder()
        panel = build_panel_from_aligned(
            self.spark.read.parquet(f"{self._aligned}/wave={wave}"), self.grid
        )
        panel = panel.join(self.plan.select("symbol", "signature"), "symbol")
        panel = panel.withColumns(
            {
                "checksum": row_hash(schemas.PANEL.names),
                "write_id": lit(basename(folder)),
            }
        )
        write_parquet(schemas.conform_to_schema(panel, _CACHE_SCHEMA), folder)
        self.cache.commit(
            [*self._folders(), folder],
            _CACHE_SCHEMA,
            {"version": self.recipe.build_version},
        )
        self._new_folders.append(folder)
        del self.pending_waves[0]
        if not self.pending_waves:
            Location(self.spark, self._aligned).remove()
        return folder

    def _plan(self, symbols: DataFrame, waves: int) -> DataFrame:
        """Assign each panel symbol either the ``write_id`` of a reusable result or the ``wave`` that will build it."""
        valid_cache_entries = (
            self._read(self._folders())
            .filter(col("checksum") == row_hash(schemas.PANEL.names))
            .groupBy("symbol", "signature", "write_id")
            .agg(
                ((count("*") == self.grid.hours) & (count("open") > 0)).alias(
                    "is_intact"
                )
            )
            .filter("is_intact")
            .groupBy("symbol", "signature")
            .agg(F.max("write_id").alias("write_id"))
        )
        input_hashes = self._inputs.groupBy("symbol").agg(
            sum_of_hashes(col("signature")).alias("lines")
        )
        signature = xxhash64(lit(json.dumps(self.grid.to_json())), "lines").alias(
            "signature"
        )
        symbol_signatures = symbols.join(input_hashes, "symbol", "left").select(
            "symbol", signature
        )
        wave = when(col("write_id").isNull(), pmod(xxhash64("symbol"), lit(waves)))
        return symbol_signatures.join(
            valid_cache_entries, ["symbol", "signature"], "left"
        ).withColumn("wave", wave)

    def _folders(self) -> list[str]:
        """List the cached wave folders. Those from another code version are ignored, and the next commit drops them."""
        if (
            not self.cache.exists()
            or (cache_state := self.cache.current()).notes["version"]
            != self.recipe.build_version
        ):
            return []
        return [
            folder
            for folder in cache_state.folders
            if Location(self.spark, folder).exists()
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        """Read cached rows, skipping corrupt or missing files. Incomplete symbols are detected by their row count."""
        if not folders:
            return schemas.empty(self.spark, _CACHE_SCHEMA)
        reader = self.spark.read.schema(_CACHE_SCHEMA).options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        return reader.parquet(*folders)
