"""Versioned Parquet tables with atomic commits.

::

    <table>/data-<id>/part-*.parquet     immutable output of one write
    <table>/_commits/00000007.json       commit record listing the folders in version 7

A table supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import operator
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, timestamp_seconds, unix_seconds
from pyspark.sql.types import StructType

from hourgrid.functions.time import utc_day, utc_month
from hourgrid.operators.selection import prefilter_by_keys
from hourgrid.storage.files import Location, write_parquet


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. ``notes`` holds commit metadata for subsequent jobs."""

    number: int
    folders: list[str]
    schema: StructType
    notes: dict


class Table:
    """A versioned table in which each write is a full overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return self._record(1).exists()

    def current(self) -> TableVersion:
        version = self._latest_number()
        if not version:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        record = self._record(version).read_json()
        folders = [f"{self.path}/{name}" for name in record["folders"]]
        return TableVersion(
            version, folders, StructType.fromJson(record["schema"]), record["notes"]
        )

    def read(self) -> DataFrame:
        """Read the current version. The result remains valid and is unaffected by later commits."""
        version = self.current()
        return self.spark.read.schema(version.schema).parquet(*version.folders)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the persisted rows."""
        folder = self.new_folder()
        write_parquet(df, folder)
        self.commit([folder], df.schema)
        return self.read()

    def new_folder(self) -> str:
        return f"{self.path}/data-{uuid.uuid4().hex}"

    def commit(
        self, folders: Sequence[str], schema: StructType, metadata: dict | None = None
    ) -> None:
        """Commit fully written ``folders`` as the next version."""
        record = {
            "folders": list(map(basename, folders)),
            "schema": schema.jsonValue(),
            "notes": metadata or {},
        }
        self._record(self._latest_number() + 1).create_json(record)

    def unused_folders(self) -> list[str]:
        """List folders from old versions and aborted writes, for a retention job to delete while no job is writing."""
        active_folders = (
            tuple(map(basename, self.current().folders)) if self.exists() else ()
        )
        names = Location(self.spark, self.path).names()
        # Sidecars, such as a snapshot's manifest, are prefixed with their data folder's name and are retained with it.
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("data-") and not name.startswith(active_folders)
        ]

    def _record(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:08d}.json")

    def _latest_number(self) -> int:
        # Version numbers are contiguous, so an exponential search avoids listing a long commit log.
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._record(version).exists(),
        )


class KeyedTable(Table):
    """A merge-on-read table that supports upserts: the rows written for a key replace all existing rows for that key.

    An upsert writes only the incoming rows, so its cost scales with the size of the change rather than the table.
    Deltas are applied at read time and compacted once the folder count exceeds ``max_folders``. A table keyed by
    ``timestamp`` is partitioned by month and sorted by time, so lookups of recent hours skip older data.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_folders: int = 8
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_folders = max_folders
        self._by_time = "timestamp" in keys

    def read(self) -> DataFrame:
        version = self.current()
        df = self._scan(version.folders[:1], version.schema)
        if version.folders[1:]:
            # The oldest folder holds most rows; the anti join does not shuffle it as long as the deltas are small.
            delta_df = self._scan(version.folders[1:], version.schema)
            df = self._newest(delta_df).unionByName(
                df.join(delta_df, self.keys, "left_anti")
            )
        return df.drop("_version", "_month")

    def matching(self, keys_df: DataFrame, since: datetime | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df``, which contains some or all of the key columns.

        Time filters are pushed down to the scan and keys are prefiltered right after it, to minimize the shuffle.
        """
        version = self.current()
        df = self._scan(version.folders, version.schema)
        if since:
            df = df.filter(
                (col("_month") >= since.date().replace(day=1))
                & (col("timestamp") >= since)
            )
        key_count, time_filter = (
            _get_count_and_pushdown_filter(keys_df)
            if "timestamp" in keys_df.columns
            else (keys_df.count(), lit(True))
        )
        matched_df = prefilter_by_keys(df.filter(time_filter), keys_df, key_count).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return self._newest(matched_df).drop("_version", "_month")

    def replace(self, df: DataFrame) -> DataFrame:
        return self._add([], df, None)

    def upsert(self, df: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Upsert ``df`` by key in a single commit and return the upserted rows as persisted."""
        return self._add(self.current().folders if self.exists() else [], df, metadata)

    def _add(
        self, folders: list[str], df: DataFrame, metadata: dict | None
    ) -> DataFrame:
        versioned_df = df.withColumn("_version", lit(self._latest_number() + 1))
        new_folder = self._write(versioned_df)
        self.commit(
            self._compacted([*folders, new_folder], versioned_df.schema),
            versioned_df.schema,
            metadata,
        )
        return self._scan([new_folder], versioned_df.schema).select(*df.columns)

    def _compacted(self, folders: list[str], schema: StructType) -> list[str]:
        """Compact the newest folders, including older ones only if similar in size, to rarely rewrite large folders."""
        if len(folders) <= self.max_folders:
            return folders
        sizes = [Location(self.spark, folder).size() for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return [
            *folders[:start],
            self._write(self._newest(self._scan(folders[start:], schema))),
        ]

    def _write(self, df: DataFrame) -> str:
        folder = self.new_folder()
        if self._by_time:
            # Unlike repartitioning, rebalancing splits a skewed day across as many tasks as needed.
            rebalanced_df = df.withColumns(
                {"_day": utc_day(), "_month": utc_month()}
            ).hint("rebalance", "_day")
            write_parquet(
                rebalanced_df.drop("_day").sortWithinPartitions("_month", "timestamp"),
                folder,
                "_month",
            )
        else:
            write_parquet(df, folder)
        return folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if self._by_time:
            schema = StructType(list(schema)).add("_month", "date")
        return reduce(
            DataFrame.unionByName,
            (self.spark.read.schema(schema).parquet(folder) for folder in folders),
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def _get_count_and_pushdown_filter(keys_df: DataFrame) -> tuple[int, Column]:
    """Return the row count of ``keys_df`` and a Parquet pushdown filter covering it with one time range per month."""
    seconds = unix_seconds("timestamp")
    monthly_stats = (
        keys_df.groupBy(utc_month())
        .agg(F.count("*"), F.min(seconds), F.max(seconds))
        .collect()
    )
    range_filters = (
        (col("_month") == month)
        & col("timestamp").between(*(timestamp_seconds(lit(bound)) for bound in bounds))
        for month, _, *bounds in monthly_stats
    )
    return sum(count for _, count, *_ in monthly_stats), reduce(
        operator.or_, range_filters, lit(False)
    )
