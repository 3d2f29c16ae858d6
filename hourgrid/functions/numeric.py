"""Safe arithmetic: undefined results are null rather than an error, NaN or infinity."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from hourgrid.functions import ColumnOrName, as_column


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = as_column(value)
    return when(value > 0, value)


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``, or null if either is null or ``old`` is zero."""
    return try_divide(new, old) - 1


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero to suppress rounding error."""
    value = as_column(value)
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, columns)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)
