"""Each symbol's returns as one row, the form in which tasks do linear algebra on them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from hourgrid.functions.time import hour_number
from hourgrid.operators.selection import filter_active_returns
from hourgrid.session import register_module_by_value

register_module_by_value(__name__)


def return_vectors(panel: DataFrame, *parts: Column) -> DataFrame:
    """``symbol`` with its active ``returns`` and their ``hour_numbers``, in time order. The grid bounds the arrays.

    With ``parts``, a symbol has one such row for each of their values.
    """
    points = sort_array(
        collect_list(struct(hour_number().cast("int").alias("hour"), "ret_1h"))
    )
    series = (
        filter_active_returns(panel)
        .groupBy("symbol", *parts)
        .agg(points.alias("points"))
    )
    return series.selectExpr(
        "* EXCEPT (points)", "points.hour AS hour_numbers", "points.ret_1h AS returns"
    )


def non_constant_vectors(panel: DataFrame, min_hours: int) -> DataFrame:
    """The :func:`return_vectors` that have at least ``min_hours`` returns, not all of them equal."""
    return return_vectors(panel).filter(
        f"size(returns) >= {min_hours} AND array_min(returns) < array_max(returns)"
    )


def vector_extent(vectors: DataFrame) -> tuple[int, range]:
    """The number of symbols, and the hour numbers that they span."""
    extent = vectors.selectExpr(
        "count(*)", "min(hour_numbers[0])", "max(element_at(hour_numbers, -1))"
    )
    symbols, first, last = extent.first()
    return symbols, range(first, last + 1) if symbols else range(0)


def to_matrix(vectors: pa.Table | pa.RecordBatch, hours: range) -> np.ndarray:
    """Lay vectors out as a matrix of symbols by hours, with NaN where a symbol has no return."""
    matrix = np.full((vectors.num_rows, len(hours)), np.nan)
    for row, numbers, returns in zip(
        matrix, vectors["hour_numbers"], vectors["returns"]
    ):
        row[numbers.values.to_numpy() - hours.start] = returns.values.to_numpy()
    return matrix
