"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from hourgrid import schemas
from hourgrid.operators.hourly import LINE_ORDER
from hourgrid.session import small_tasks
from hourgrid.storage.scratch import staged
from hourgrid.storage.table import KeyedTable

LINE_KEY = [*schemas.KEY_COLUMNS, "feed"]


class StreamJob(ABC):
    """Applies a stream to tables under ``folder``, which also holds the checkpoint used for restarts."""

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as currently stored."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"5 minutes"``; without one, process available data and stop."""
        writer = self.stream.writeStream.foreachBatch(
            lambda batch_df, _: self._apply_in_small_tasks(batch_df)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.folder}/_progress")

    def run(self, trigger_interval: str | None = None) -> None:
        """:meth:`start` the job and await termination. The session uses small input splits while it runs."""
        # A stream's input splits follow the session config in effect when each batch is planned.
        with small_tasks(self.spark):
            self.start(trigger_interval).awaitTermination()

    def drain(self) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.run()
        try:
            return self.result()
        except FileNotFoundError:
            # No files have arrived yet, so Spark has not run a batch. Apply an empty one to create the tables.
            self.apply(schemas.empty(self.spark, self.stream.schema))
            return self.result()

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)

    def _apply_in_small_tasks(self, batch_df: DataFrame) -> None:
        """Apply a batch, scaling task count rather than task size, since it may hold years of backlog."""
        num_partitions = batch_df.rdd.getNumPartitions()
        # Configure both sessions: the batch uses the stream's cloned session, and the tables use the original.
        with small_tasks(batch_df.sparkSession, num_partitions), small_tasks(
            self.spark, num_partitions
        ):
            self.apply(batch_df)


def filter_newer_lines(table: KeyedTable, deduped_df: DataFrame) -> DataFrame:
    """Filter a staged, deduplicated batch to lines that have a new key or follow the stored line in file order."""
    line_order = struct(*LINE_ORDER)
    existing_df = table.matching(deduped_df.select(*table.keys)).select(
        *table.keys, line_order.alias("_stored")
    )
    joined_df = deduped_df.join(existing_df, table.keys, "left")
    return joined_df.filter(
        col("_stored").isNull() | (line_order > col("_stored"))
    ).select(*deduped_df.columns)


def upsert_newer_lines(table: KeyedTable, deduped_df: DataFrame) -> None:
    """Upsert the lines of a deduplicated batch that pass :func:`filter_newer_lines`."""
    if not table.exists():
        table.upsert(deduped_df)
        return
    with staged(deduped_df, "winners") as deduped_df:
        table.upsert(filter_newer_lines(table, deduped_df))
