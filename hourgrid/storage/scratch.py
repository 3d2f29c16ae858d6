"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hourgrid.session import setting
from hourgrid.storage.files import Location, write_parquet


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="hourgrid-")


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_folder()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path."""
    return f"{_get_shared_folder(spark)}/hourgrid/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so later or repeated reads do not recompute it.

    Like a checkpoint, the table survives executor loss. It also supports column pruning and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    return _materialise(rows, new_scratch_path(rows.sparkSession, label), compression)


class Workspace:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = new_scratch_path(spark, label)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        Location(self._spark, self._root).remove()

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """:func:`materialize` ``rows``, then delete ``replacing`` if it belongs to this workspace."""
        folder = f"{self._root}/{uuid.uuid4().hex}"
        materialized_df = _materialise(rows, folder)
        self._folders[materialized_df] = folder
        if replacing in self._folders:
            Location(self._spark, self._folders.pop(replacing)).remove()
        return materialized_df


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """:func:`materialize` ``rows`` for the duration of a ``with`` block, then delete the scratch folder."""
    with Workspace(rows.sparkSession, label) as workspace:
        yield workspace.store(rows)


def _materialise(
    rows: DataFrame, folder: str, compression: str = "snappy"
) -> DataFrame:
    # Shuffle files are not needed after the write. Without cleanup, they fill the disks until a garbage collection.
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        write_parquet(rows, folder, options={"compression": compression})
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
