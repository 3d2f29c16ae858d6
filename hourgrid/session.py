"""Spark session creation and helpers for configuring and running jobs.

The library works in any session: results depend neither on its time zone nor on ANSI mode.
"""

import re
import sys
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A symbol has at most 87,672 hourly rows, so its window partition never needs the slower spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "100000",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.explainMode": "simple",
    # With Spark's defaults, data small enough for one machine would leave most of its cores idle.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "192k",
}
# In a sort or a hash table, feed lines take about 20x their Parquet size and 5x their shuffle size.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}
_BATCH_BYTES = 1 << 20

_REPLACED_SETTINGS: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)
_SETTINGS_LOCK = threading.Lock()


def get_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster set by ``spark-submit``, or in local mode if ``local_cores`` is given."""
    builder = SparkSession.builder.appName("hourgrid").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If overrides overlap, the last to exit restores the original value."""
    with _SETTINGS_LOCK:
        previous_values = _REPLACED_SETTINGS.setdefault(spark, {}).setdefault(key, [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            spark.conf.set(key, previous_values.pop())


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 1) -> Iterator[None]:
    """Temporarily cap file and shuffle partition sizes, and use at least ``partitions`` shuffle partitions.

    Session settings that already produce smaller tasks are kept.
    """
    overrides = {
        key: min(_parse_byte_size(spark.conf.get(key)), limit)
        for key, limit in _TASK_SIZE_SETTINGS.items()
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), partitions
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.enter_context(setting(spark, key, str(value)))
        yield


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the size of Arrow batches sent to Python workers. A lower session limit is kept."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with setting(
        spark, key, str(min(_parse_byte_size(spark.conf.get(key)), _BATCH_BYTES))
    ):
        yield


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``512k`` or ``64MB``, into a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
