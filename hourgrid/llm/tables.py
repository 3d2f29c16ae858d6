"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_ID_BITS = (
    33  # monotonically_increasing_id() stores the partition ID above these bits
)


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def deduplicate_by_key(rows: DataFrame, key_col: str, content_col: str) -> DataFrame:
    """Return one row for each non-null value of ``key_col``.

    Keeps the row with the greatest ``content_col``, with nulls ranked lowest and the other columns breaking ties.
    In the expected case where keys are already unique, only the keys are shuffled to verify that.
    """
    rows = rows.filter(col(key_col).isNotNull())
    if rows.groupBy(key_col).count().filter("count > 1").isEmpty():
        return rows
    row_structs = rows.select(struct("*").alias("row"))
    precedence = struct(col("row")[content_col], to_json("row"))
    return (
        row_structs.groupBy(col("row")[key_col])
        .agg(max_by("row", precedence).alias("row"))
        .select("row.*")
    )


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def document_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` as bytes, deduplicated by ``doc_id``."""
    return deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text").select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )


def hash_join_on_doc_id(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to narrow ``annotations`` on ``doc_id``, as a shuffle hash join that builds on ``annotations``.

    Without the hint, Spark would sort all the text, or broadcast arrays that are far larger in memory than on disk.
    """
    return docs.join(annotations.hint("shuffle_hash"), "doc_id", how)


def join_with_aggregate(
    rows: DataFrame, aggregated: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to their own aggregate on ``join_keys``, allowing adaptive query execution to split skewed keys.

    Skew join handling applies only when both sides come directly from a shuffle, which the extra join key forces.
    """
    left, right = (
        side.withColumn("_hash", xxhash64(*join_keys)) for side in (rows, aggregated)
    )
    return left.join(right, [*join_keys, "_hash"], how).drop("_hash")


def with_row_order(rows: DataFrame, name: str) -> DataFrame:
    """Add a sort key that follows the row order in the source files, falling back to read order.

    Spark reads large files first, so a sorted table is not read back in the order it was written.
    """
    read_order = monotonically_increasing_id().alias("arrival")
    file_split = input_file_name().alias("file"), input_file_block_start().alias(
        "start"
    )
    try:
        return rows.withColumn(name, struct(*file_split, read_order))
    except (
        AnalysisException
    ):  # a row joined from several tables has no single source file
        return rows.withColumn(name, struct(read_order))


def hash_block(hash_col: Column, rows: int) -> Column:
    """Range-partition a 64-bit hash into about ``sqrt(rows)`` blocks."""
    return shiftright(hash_col, 63 - rows.bit_length() // 2)


def total_before(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    within: Sequence[str] = (),
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add the running total of ``value`` within each group, excluding the current row. Scales to any group size.

    ``block`` must be non-decreasing in ``order``. A task processes one block's rows, or one row per block, but never
    a whole group. The columns in ``within`` must not be null.
    """
    keys = [*within, "_block"]
    rows = rows.withColumn("_block", block)
    block_totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    block_offset = F.sum("_total").over(
        Window.partitionBy(*within).orderBy("_block")
    ) - col("_total")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rows.join(
        block_totals.select(*keys, block_offset.alias("_before")), keys
    )
    return with_offsets.withColumn(
        name, col("_before") + F.sum(value).over(running_window) - value
    ).drop("_block", "_before")


def number_rows(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Range-sort rows and number them from 0. ``materialize`` writes the sorted rows to keep partitions stable."""
    ordered = materialize(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    ordered = ordered.withColumn("_part", shiftright(name, _ROW_ID_BITS))
    partition_counts = ordered.groupBy("_part").count()
    preceding_count = F.sum("count").over(Window.orderBy("_part")) - col("count")
    offsets = partition_counts.select(
        "_part", (preceding_count - shiftleft("_part", _ROW_ID_BITS)).alias("_shift")
    )
    with_offsets = ordered.join(
        broadcast(offsets), "_part"
    )  # safe to broadcast: one row per partition
    return with_offsets.withColumn(name, col(name) + col("_shift")).drop(
        "_part", "_shift"
    )
