"""First principal component of hourly returns.

Let Z be the hours-by-symbols matrix of standardised returns. The loadings are the top eigenvector of Z'Z, which grows
quadratically with the number of symbols. ZZ' has the same top eigenvalue, and its eigenvectors have one entry per
hour, so their size is bounded by the date range. The top eigenvector of ZZ' is therefore computed instead, by block
Lanczos iteration: in each pass Spark multiplies a small block of vectors by ZZ', with each task computing the partial
product for its symbols. Neither square matrix is materialized.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hourgrid.models.vectors import to_matrix, non_constant_vectors, vector_extent
from hourgrid.session import register_module_by_value
from hourgrid.storage.scratch import materialize, staged

register_module_by_value(__name__)

_SYMBOLS_PER_BATCH = 256
_VECTORS_PER_PASS = 24
_MAX_BASIS = 8 * _VECTORS_PER_PASS
_MAX_ITERATIONS = 500


def market_principal_component(
    panel: DataFrame, min_hours: int = 100, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each symbol's ``loading`` on the first principal component, and the explained variance ratio.

    Returns are standardised per symbol, then missing hours are filled with 0. Symbols need ``min_hours`` active returns
    that are not all equal. Loadings have unit norm and a non-negative sum, and are accurate to about ``tolerance``.
    """
    with staged(non_constant_vectors(panel, min_hours), "vectors") as vectors:
        num_symbols, hours = vector_extent(vectors)
        factor = (
            _top_eigenvector(
                partial(_multiply_gram_matrix, vectors, hours), len(hours), tolerance
            )
            if num_symbols
            else np.empty(0)
        )
        project = partial(_compute_exposures, hours=hours, factor=factor)
        exposures = materialize(
            vectors.mapInArrow(project, "symbol STRING, hours LONG, exposure DOUBLE"),
            "exposures",
        )
    # The squared norm of the exposures is the eigenvalue, and the sum of squares of n standardised returns is n - 1.
    scale, explained_share = exposures.selectExpr(
        "IF(sum(exposure) < 0, -1, 1) / sqrt(sum(exposure * exposure))",
        "sum(exposure * exposure) / sum(hours - 1)",
    ).first()
    return exposures.select(
        "symbol",
        "hours",
        (col("exposure") * scale).alias("loading"),
        lit(explained_share).cast("double").alias("explained_share"),
    )


def _top_eigenvector(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, tolerance: float
) -> np.ndarray:
    """Compute the top eigenvector of a symmetric matrix using only its products with small blocks of vectors."""
    basis = np.empty((size, 0))
    products = np.empty((size, 0))
    directions = np.random.default_rng(0).standard_normal((size, _VECTORS_PER_PASS))
    for _ in range(_MAX_ITERATIONS):
        new_vectors = np.linalg.qr(np.hstack([basis, directions])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1]
        eigenvectors = eigenvectors[:, ::-1]
        residuals = products @ eigenvectors - basis @ eigenvectors * eigenvalues
        # An eigenvector's error is bounded by its residual norm divided by the gap to the next eigenvalue.
        eigengap = eigenvalues[0] - eigenvalues[1:].max(initial=0)
        if np.linalg.norm(residuals[:, 0]) <= max(
            tolerance * eigengap, 1e-12 * eigenvalues[0]
        ):
            return basis @ eigenvectors[:, 0]
        directions = residuals[:, :_VECTORS_PER_PASS]
        if basis.shape[1] >= _MAX_BASIS:
            leading_vectors = eigenvectors[:, : _MAX_BASIS // 2]
            basis = basis @ leading_vectors
            products = products @ leading_vectors
    raise ArithmeticError(
        f"The principal component did not converge in {_MAX_ITERATIONS} passes"
    )


def _multiply_gram_matrix(
    vectors: DataFrame, hours: range, columns: np.ndarray
) -> np.ndarray:
    """Multiply ZZ' by ``columns``, summing the per-partition products in Spark."""
    names = [f"column_{n}" for n in range(columns.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(columns)
        for _, zscores in _iter_standardised_batches(batches, hours):
            product += zscores.T @ (zscores @ columns)
        yield pa.record_batch(
            [np.arange(len(hours)), *product.T], names=["hour", *names]
        )

    partial_products = vectors.mapInArrow(
        multiply_partition,
        ", ".join(["hour BIGINT", *(f"{name} DOUBLE" for name in names)]),
    )
    sums = partial_products.groupBy("hour").sum(*names).toArrow().sort_by("hour")
    return np.column_stack(sums.drop_columns("hour").columns)


def _compute_exposures(
    batches: Iterator[pa.RecordBatch], hours: range, factor: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk, zscores in _iter_standardised_batches(batches, hours):
        counts = chunk["returns"].value_lengths().cast(pa.int64())
        yield pa.record_batch(
            {"symbol": chunk["symbol"], "hours": counts, "exposure": zscores @ factor}
        )


def _iter_standardised_batches(
    batches: Iterator[pa.RecordBatch], hours: range
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of symbols with their standardised returns (the corresponding rows of Z')."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SYMBOLS_PER_BATCH):
            chunk = batch.slice(start, _SYMBOLS_PER_BATCH)
            returns = to_matrix(chunk, hours)
            centred = returns - np.nanmean(returns, axis=1, keepdims=True)
            yield chunk, np.nan_to_num(
                centred / np.nanstd(returns, axis=1, ddof=1, keepdims=True)
            )
