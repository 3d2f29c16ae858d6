"""Bitmap-based exact distinct counts for dense integers, such as line numbers and hours.

Group by :func:`bitmap_bucket`, aggregate with :func:`count_distinct_in_bucket`, then sum. This packs up to 64 values
into each row of the deduplication shuffle, whereas ``count_distinct`` shuffles one row per value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def bitmap_bucket(column: str) -> Column:
    """Return the value's bucket id. Each bucket covers 64 consecutive integers."""
    return expr(f"shiftright({column}, 6)")


def count_distinct_in_bucket(column: str) -> Column:
    """Aggregate: count the distinct values within one :func:`bitmap_bucket`."""
    return expr(f"bit_count(bit_or(shiftleft(1L, int({column} & 63))))")
