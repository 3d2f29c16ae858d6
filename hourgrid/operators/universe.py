"""The universe: the set of symbols requested for a build. Symbols are matched exactly and sorted by code point."""

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    xxhash64,
)

from hourgrid.functions.hashing import sum_of_hashes
from hourgrid.functions.windows import expanding_frame
from hourgrid.storage.scratch import materialize

_SEPARATOR_PATTERN = r"[,\p{IsWhite_Space}]+"
_HASH_DIGITS = 16


def parse_universe(symbol_lists: DataFrame) -> DataFrame:
    """Parse the distinct symbols from comma- or whitespace-separated text in the ``body`` column.

    A leading ``#`` comments out that token only, not the rest of its line.
    """
    tokens = symbol_lists.select(
        explode(split("body", _SEPARATOR_PATTERN)).alias("symbol")
    )
    return get_distinct_symbols(
        tokens.filter("symbol != '' AND NOT startswith(symbol, '#')")
    )


def get_distinct_symbols(rows: DataFrame) -> DataFrame:
    return rows.select("symbol").distinct()


def limit_symbols(universe: DataFrame, max_symbols: int | None) -> DataFrame:
    """Return the first ``max_symbols`` symbols in code-point order, regardless of liquidity. ``None`` keeps all."""
    if max_symbols is None:
        return universe
    if max_symbols < 0:
        raise ValueError(f"The symbol cap cannot be negative, got {max_symbols}")
    return universe.orderBy("symbol").limit(max_symbols)


def add_symbol_index(universe: DataFrame) -> DataFrame:
    """Add ``place``, each symbol's 1-based index in code-point order.

    Range partitions are numbered in parallel and then offset by the row counts of the preceding partitions.
    """
    # Range boundaries come from sampling, so materialize the result to give both passes below the same partitions.
    partitioned = universe.repartitionByRange("symbol").sortWithinPartitions("symbol")
    partitioned = partitioned.withColumns(
        {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    partitioned = materialize(partitioned, "universe")
    sizes = partitioned.groupBy("range").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offset = F.sum("size").over(expanding_frame(Window.orderBy("range"))) - col(
        "last_serial"
    )
    # Safe to broadcast: one row per shuffle partition, regardless of the number of symbols.
    offsets = broadcast(sizes.select("range", offset.alias("shift")))
    return partitioned.join(offsets, "range").selectExpr(
        "symbol", "serial + shift AS place"
    )


def universe_checksum(universe: DataFrame) -> int:
    """Compute a checksum for detecting universe changes. Unlike :func:`universe_identity`, this runs in parallel."""
    return universe.agg(sum_of_hashes(xxhash64("symbol"))).first()[0]


def universe_identity(universe: DataFrame) -> tuple[int, str]:
    """Return the symbol count and the first 16 hex digits of the SHA-256 of the sorted, concatenated symbols.

    SHA-256 cannot be parallelised, so Spark sorts the symbols and the driver hashes them one partition at a time.
    """
    digest, count = hashlib.sha256(), 0
    for row in universe.select("symbol").orderBy("symbol").toLocalIterator():
        digest.update(row.symbol.encode())
        count += 1
    return count, digest.hexdigest()[:_HASH_DIGITS]
