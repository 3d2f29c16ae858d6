"""Volatility models with a recursive variance: EWMA and GARCH.

Window functions cannot express the recursion, so each symbol's returns are processed in a single task. Series length
is bounded by the hourly grid. Gaps are skipped: they cause neither decay nor a reset.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from hourgrid.functions.time import hour_start
from hourgrid.models.vectors import return_vectors
from hourgrid.session import register_module_by_value

register_module_by_value(__name__)

_MODEL_FIELDS = ["drift", "tail_dof", "omega", "alpha", "beta", "log_likelihood"]
_FIT_SCHEMA = pa.schema(
    {"symbol": pa.string(), "as_of": pa.int64(), "hours": pa.int64()}
    | dict.fromkeys(
        ["mean_ret", *_MODEL_FIELDS, "long_run_vol", "next_hour_vol", "next_day_vol"],
        pa.float64(),
    )
    | {"reason": pa.string()}
)

# Candidate degrees of freedom. The last value makes Student's t effectively normal.
_DOF_CANDIDATES = (3, 4, 6, 10, 30, 1e6)

# The search is parameterised by log(1 - beta) and logit(alpha / (1 - beta)). Every point within these bounds gives
# a stationary model, and the likelihood has no narrow ridge in these coordinates.
_SEARCH_BOUNDS = np.array([[-8.0, -10.0], [0.0, 10.0]])
_INITIAL_GRID_POINTS = 25
_REFINEMENT_GRID_POINTS = 7
_SEARCH_PRECISION = 1e-3


def ewma_volatility(panel: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute ``ewma_vol`` for each active return, and ``scaled_ret``, the return divided by the previous ``ewma_vol``.

    The variance is initialised to the first squared return. Returns are not demeaned and volatility is not annualised.
    """

    def add_volatility(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = [
                np.sqrt(_compute_ewma(returns.values.to_numpy() ** 2, decay))
                for returns in batch["returns"]
            ]
            yield batch.append_column("vols", pa.array(series, pa.list_(pa.float64())))

    vectors = return_vectors(panel).mapInArrow(
        add_volatility,
        "symbol STRING, hour_numbers ARRAY<INT>, returns ARRAY<DOUBLE>, vols ARRAY<DOUBLE>",
    )
    return vectors.select("*", posexplode("vols").alias("n", "ewma_vol")).select(
        "symbol",
        hour_start("hour_numbers[n]").alias("timestamp"),
        "ewma_vol",
        expr("try_divide(returns[n], get(vols, n - 1))").alias("scaled_ret"),
    )


def fit_garch_models(panel: DataFrame, min_hours: int = 100) -> DataFrame:
    """Fit GARCH(1, 1) with Student-t shocks to all active returns of each symbol, without preprocessing.

    With ``e = return - drift``, the next variance is ``omega + alpha * e**2 + beta * variance``. The drift, long-run
    variance and degrees of freedom ``tail_dof`` come from a maximum-likelihood Student-t fit to the returns; alpha and
    beta then maximise the GARCH likelihood. Heavy tails make the fit robust to a single outlier, whereas ``mean_ret``
    is the arithmetic mean. ``next_hour_vol`` and ``next_day_vol`` forecast the standard deviation of the return over
    the 1 and 24 hours after ``as_of``.

    Every symbol with a return gets a row. If it has fewer than ``min_hours`` returns or they are constant, the model
    columns are null and ``reason`` is ``too_few_returns`` or ``constant_returns``.
    """
    fits = return_vectors(panel).mapInArrow(
        partial(_fit_batches, min_hours=min_hours), from_arrow_schema(_FIT_SCHEMA)
    )
    return fits.withColumn("as_of", hour_start("as_of"))


def _compute_ewma(values: np.ndarray, decay: float) -> np.ndarray:
    """Compute the EWMA with ``s[0] = values[0]`` and ``s[t] = decay * s[t - 1] + (1 - decay) * values[t]``."""
    return pd.Series(values).ewm(alpha=1 - decay, adjust=False).mean().to_numpy()


def _fit_batches(
    batches: Iterator[pa.RecordBatch], min_hours: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {
                "symbol": symbol.as_py(),
                "as_of": hour_numbers[-1].as_py(),
                **_fit_garch(returns.values.to_numpy(), min_hours),
            }
            for symbol, hour_numbers, returns in zip(
                batch["symbol"], batch["hour_numbers"], batch["returns"]
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, _FIT_SCHEMA)


def _fit_garch(returns: np.ndarray, min_hours: int) -> dict:
    sample_stats = {"hours": len(returns), "mean_ret": returns.mean()}
    if len(returns) < min_hours or returns.min() == returns.max():
        return sample_stats | {
            "reason": (
                "too_few_returns" if len(returns) < min_hours else "constant_returns"
            )
        }
    # Skip low degrees of freedom when many returns are equal, as the fitted variance would collapse to zero.
    mode_share = np.unique(returns, return_counts=True)[1].max() / len(returns)
    _, dof, drift, variance = min(
        _fit_student_t(returns, dof)
        for dof in _DOF_CANDIDATES
        if dof * (1 - mode_share) > 4 * mode_share
    )
    squared_shocks = (returns - drift) ** 2 / variance
    beta, alpha_share, deviance = _grid_search(squared_shocks, dof)
    alpha = alpha_share * (1 - beta)
    forecasts = variance * (
        1
        + alpha_share
        * _compute_excess_variance(squared_shocks, beta)[-1]
        * (alpha + beta) ** np.arange(24)
    )
    return sample_stats | {
        "drift": drift,
        "tail_dof": float(dof),
        "omega": variance * (1 - alpha - beta),
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": -(deviance + len(returns) * np.log(variance)) / 2,
        "long_run_vol": np.sqrt(variance),
        "next_hour_vol": np.sqrt(forecasts[0]),
        "next_day_vol": np.sqrt(forecasts.sum()),
    }


def _fit_student_t(
    returns: np.ndarray, dof: float
) -> tuple[float, float, float, float]:
    """Fit a maximum-likelihood Student's t by iterative reweighting. Return ``(deviance, dof, location, variance)``."""
    location = returns.mean()
    scale = returns.var()
    previous_scale = 0.0
    while abs(scale - previous_scale) > 1e-9 * scale:
        weights = 1 / (dof + (returns - location) ** 2 / scale)
        location = np.average(returns, weights=weights)
        previous_scale = scale
        scale = np.average((returns - location) ** 2, weights=weights)
    variance = scale * dof / (dof - 2)
    return (
        _compute_deviance((returns - location) ** 2, variance, dof),
        dof,
        location,
        variance,
    )


def _grid_search(squared_shocks: np.ndarray, dof: float) -> tuple[float, float, float]:
    """Minimise the deviance by coarse-to-fine grid search. Return ``(beta, alpha / (1 - beta), deviance)``.

    Price spikes give the likelihood multiple local maxima and wide plateaus, where a local optimiser would stall.
    """
    (low, high), num_points = _SEARCH_BOUNDS, _INITIAL_GRID_POINTS
    while True:
        points, spacing = np.linspace(low, high, num_points, retstep=True)
        betas, alpha_shares = 1 - np.exp(points[:, 0]), 1 / (1 + np.exp(-points[:, 1]))
        # Run the variance recursion once per beta and reuse it for every alpha share.
        deviances = np.array(
            [
                _compute_deviance(
                    squared_shocks,
                    1
                    + np.outer(
                        alpha_shares,
                        _compute_excess_variance(squared_shocks, beta)[:-1],
                    ),
                    dof,
                )
                for beta in betas
            ]
        )
        best_index = np.unravel_index(deviances.argmin(), deviances.shape)
        if spacing.max() <= _SEARCH_PRECISION:
            return (
                betas[best_index[0]],
                alpha_shares[best_index[1]],
                deviances[best_index],
            )
        centre = points[best_index, (0, 1)]
        (low, high), num_points = (
            np.clip([centre - 1.5 * spacing, centre + 1.5 * spacing], *_SEARCH_BOUNDS),
            _REFINEMENT_GRID_POINTS,
        )


def _compute_excess_variance(squared_shocks: np.ndarray, beta: float) -> np.ndarray:
    """Compute the EWMA of the standardised squared shocks minus 1, before each hour and after the last."""
    return _compute_ewma(np.concatenate([[0.0], squared_shocks - 1]), beta)


def _compute_deviance(
    squared_shocks: np.ndarray, variances: np.ndarray | float, dof: float
) -> np.ndarray:
    """Compute twice the negative Student-t log-likelihood from squared shocks, for each row of ``variances``."""
    constant = 2 * (math.lgamma(dof / 2) - math.lgamma((dof + 1) / 2)) + math.log(
        math.pi * (dof - 2)
    )
    return (
        constant
        + np.log(variances)
        + (dof + 1) * np.log1p(squared_shocks / variances / (dof - 2))
    ).sum(axis=-1)
