"""Logistic regression that predicts whether the next hour's return is positive."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from hourgrid.functions.numeric import sum_columns
from hourgrid.grid import HOUR, Grid
from hourgrid.models.regression import FORECAST_FEATURES, TARGET, model_samples
from hourgrid.storage.scratch import materialize

_MAX_CONDITION = 1e12
# Newton's method converges quadratically: after a step this small, the remaining error is about its square.
_CONVERGENCE_TOLERANCE = 1e-6
# The separation check ignores margin decreases of up to this fraction of the step size.
_NUMERICAL_TOLERANCE = 1e-9


def return_direction_classifier(
    panel: DataFrame, grid: Grid, train_percent: int = 70
) -> DataFrame:
    """Train on the first ``train_percent`` of the grid's hours and score every later sample.

    One hour between the training and test sets is excluded to avoid leakage, as it contains the last training label.
    ``probability`` is the predicted probability of a positive return, or null if there is no unique finite fit.
    """
    split_time = grid.first_hour + train_percent * grid.hours // 100 * HOUR
    samples = (
        model_samples(panel, FORECAST_FEATURES)
        .withColumn("went_up", col(TARGET) > 0)
        .drop(TARGET)
    )
    samples = materialize(samples, "samples")
    weights = fit_logistic(
        samples.filter(col("timestamp") < split_time), FORECAST_FEATURES, "went_up"
    )
    probability = (
        lit(None)
        if weights is None
        else 1 / (1 + exp(-_log_odds(FORECAST_FEATURES, weights)))
    )
    test_df = samples.filter(col("timestamp") > split_time)
    return test_df.select(
        "symbol",
        "timestamp",
        "went_up",
        probability.cast("double").alias("probability"),
    )


def fit_logistic(
    samples: DataFrame, features: Sequence[str], label: str, max_passes: int = 200
) -> np.ndarray | None:
    """Fit an unregularised logistic regression and return the maximum-likelihood intercept and coefficients.

    Each Newton step is one aggregation over the samples. Newton's method takes about five passes where gradient descent
    takes dozens, and it detects when no finite fit exists instead of returning the last iterate. The samples are
    separable if the weights classify them all correctly (complete separation), or if a step increases some margins and
    decreases none, so that it could be repeated indefinitely (quasi-complete separation).

    Returns ``None`` for collinear or separable samples. Raises ``RuntimeError`` if the fit neither converges nor
    detects one of these cases within ``max_passes``.
    """
    terms = ["1D", *features]
    triu_indices = np.triu_indices(len(terms))
    agg_exprs = [
        "min(margin) AS worst_margin",
        "min(gain) AS least_gain",
        "max(gain) AS greatest_gain",
        "sum(greatest(-margin, 0) + log1p(exp(-abs(margin)))) AS loss",
        f"array({', '.join(f'max(abs({term}))' for term in terms)}) AS reach",
        f"array({', '.join(f'sum(side * miss * {term})' for term in terms)}) AS gradient",
        f"array({', '.join(f'sum(miss * (1 - miss) * {terms[i]} * {terms[j]})' for i, j in zip(*triu_indices))}) AS curvature",
    ]
    signed_df = samples.selectExpr(*features, f"IF({label}, 1D, -1D) AS side")

    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(max_passes):
        margins = signed_df.withColumn(
            "margin", col("side") * _log_odds(features, weights + step)
        )
        margins = margins.withColumn("gain", col("side") * _log_odds(features, step))
        stats = (
            margins.withColumn("miss", expr("1 / (1 + exp(margin))"))
            .selectExpr(*agg_exprs)
            .first()
        )
        if stats.worst_margin is None or stats.worst_margin > 0:
            return None
        if stats.greatest_gain > 0 and stats.least_gain >= -_NUMERICAL_TOLERANCE * min(
            stats.greatest_gain, 1
        ):
            return None
        if stats.loss > best_loss * (1 + 1e-10):
            step /= 2
            continue
        weights, best_loss = weights + step, stats.loss
        hessian = np.zeros((len(terms), len(terms)))
        hessian[triu_indices] = hessian.T[triu_indices] = stats.curvature
        step = _newton_step(hessian, np.array(stats.gradient))
        if step is None:
            return None
        if np.abs(step) @ stats.reach < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise RuntimeError(f"The logistic fit did not converge in {max_passes} passes")


def _newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray | None:
    """Solve for the Newton step, or return ``None`` if the Hessian is singular or ill-conditioned.

    The Hessian is scaled to a unit diagonal so that the condition check does not depend on feature scale.
    """
    scale = np.sqrt(np.diag(hessian))
    if not scale.all():
        return None
    scaled_hessian = hessian / np.outer(scale, scale)
    return (
        np.linalg.solve(scaled_hessian, gradient / scale) / scale
        if np.linalg.cond(scaled_hessian) < _MAX_CONDITION
        else None
    )


def _log_odds(features: Sequence[str], weights: np.ndarray) -> Column:
    intercept, *coefficients = weights.tolist()
    return intercept + sum_columns(
        coef * col(name) for coef, name in zip(coefficients, features)
    )
