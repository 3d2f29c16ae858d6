"""Content hashes of rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftrightunsigned, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of up to 63 columns.

    Spark's hash functions skip nulls, so ``(1, null)`` would collide with ``(null, 1)``. To prevent this, the hash
    includes a bitmask of the null columns.
    """
    null_mask = " + ".join(
        f"IF(`{name}` IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )
    return xxhash64(expr(null_mask), *columns)


def sum_of_hashes(hash_col: Column) -> Column:
    """Aggregate: combine hashes into an order-independent 64-bit digest. Unlike with XOR, duplicates do not cancel out.

    Each hash is split into three bit fields that are summed separately, so no sum overflows below two trillion rows.
    """
    return xxhash64(
        *(
            F.sum(shiftrightunsigned(hash_col, shift).bitwiseAND(2**22 - 1))
            for shift in (0, 22, 44)
        )
    )
