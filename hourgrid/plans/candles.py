"""Jobs that maintain the stored candle tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourgrid.feeds import CANDLES
from hourgrid.operators.feed_checks import repair_candles
from hourgrid.operators.hourly import clean_candles
from hourgrid.operators.restatement import classify_changes
from hourgrid.plans.publish import record_failed_files
from hourgrid.schemas import KEY_COLUMNS
from hourgrid.session import run_concurrently
from hourgrid.sources.archives import (
    exclude_failed_files,
    decode_archives,
    deduplicate_within_files,
)
from hourgrid.storage.scratch import materialize, staged
from hourgrid.storage.table import KeyedTable, Table


def get_candle_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of cleaned candles under ``output``."""
    return KeyedTable(spark, f"{output}/candles", KEY_COLUMNS)


def upsert_candle_archives(archives: DataFrame, output: str) -> DataFrame:
    """Upsert candle archives into the existing table (see :func:`get_candle_table`), and record the files that failed.

    An incoming candle replaces the entire stored row, regardless of their file paths. Only new or changed candles are
    written, in a single commit, so the upsert is atomic and idempotent.

    Returns:
        The merged table with an ``action`` column: ``inserted``, ``updated``, ``unchanged``, or ``kept`` for rows
        absent from the incoming batch.
    """
    table = get_candle_table(archives.sparkSession, output)
    with staged(
        deduplicate_within_files(decode_archives(archives, [CANDLES])), "file-hours"
    ) as decoded:
        incoming = clean_candles(
            exclude_failed_files(decoded, record_failed_files(decoded, output))
        )
        classified = materialize(
            classify_changes(
                incoming, table.matching(decoded.select(*KEY_COLUMNS).distinct())
            ),
            "delivery",
        )
    table.upsert(classified.filter("change != 'unchanged'").drop("change"))
    merged = table.read().join(
        classified.select(*KEY_COLUMNS, col("change").alias("action")),
        KEY_COLUMNS,
        "left",
    )
    return merged.fillna({"action": "kept"})


def repair_and_quarantine(candles: DataFrame, output: str) -> DataFrame:
    """Write valid and repaired candles to one table and quarantined candles to another, and return their union."""
    spark = candles.sparkSession
    is_quarantined = col("action") == "quarantined"
    with staged(repair_candles(candles), "repairs") as classified:
        valid, quarantined = run_concurrently(
            spark,
            lambda: Table(spark, f"{output}/repaired_candles").replace(
                classified.filter(~is_quarantined)
            ),
            lambda: Table(spark, f"{output}/quarantined_candles").replace(
                classified.filter(is_quarantined)
            ),
        )
    return valid.unionByName(quarantined)
