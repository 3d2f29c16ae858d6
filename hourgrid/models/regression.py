"""Least-squares fits from sufficient statistics.

A linear fit needs only the means and co-moments of its samples. Spark aggregates these in one pass, and the small
normal equations are solved as column expressions, so any number of fits requires a single aggregation.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, stack, struct

from hourgrid.functions.time import utc_day
from hourgrid.operators.factors import momentum
from hourgrid.operators.selection import active_only, drop_null_rows

TARGET = "fwd_ret_1h"
FORECAST_FEATURES = ["ret_1h", "mom_24h", "funding_rate"]


def model_samples(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``mom_24h`` to the panel, then select active rows whose features and forward return are non-null."""
    samples = drop_null_rows(active_only(momentum(panel)), *features, TARGET)
    return samples.select("symbol", "timestamp", *features, TARGET)


def hourly_factor_premia(panel: DataFrame, min_symbols: int = 5) -> DataFrame:
    """Fit a cross-sectional regression of forward returns on momentum and funding for each hour.

    The coefficients and ``r_squared`` are null if a feature is constant in the hour or the two are nearly collinear.
    """
    features = ["mom_24h", "funding_rate"]
    hourly_moments = (
        model_samples(panel, features)
        .groupBy("timestamp")
        .agg(*_alias_expressions(_moment_expressions([*features, TARGET])))
    )
    fits = _solve_coefficients(
        hourly_moments.filter(col("n") >= min_symbols), features, min_independence=1e-6
    )
    explained_ss = " + ".join(
        f"slope_{name} * {_comoment_name(name, TARGET)}" for name in features
    )
    return fits.selectExpr(
        "timestamp",
        "n AS symbols",
        "intercept",
        "slope_mom_24h AS momentum_premium",
        "slope_funding_rate AS funding_premium",
        f"IF(min_{TARGET} < max_{TARGET}, try_divide({explained_ss}, {_comoment_name(TARGET, TARGET)}), NULL) AS r_squared",
    )


def walk_forward_return_model(panel: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """For each day, fit a linear model of forward returns on all earlier samples and evaluate it on that day.

    ``zero_mse`` is the error of a baseline that always predicts 0. The 23:00 sample's target falls on the next day, so
    it enters the training set one day later. Without a unique solution, the coefficients and ``test_mse`` are null.
    """
    columns = [*FORECAST_FEATURES, TARGET]
    first_train_day = date_add(utc_day("timestamp + INTERVAL 1 HOUR"), 1)
    splits = stack(lit(2), lit(False), first_train_day, lit(True), utc_day()).alias(
        "is_test", "day"
    )
    moments = _moment_expressions(columns)
    samples = model_samples(panel, FORECAST_FEATURES).select(*columns, splits)
    daily_moments = samples.groupBy("is_test", "day").agg(*_alias_expressions(moments))

    # At most two rows per day remain. Each test row keeps its own moments and gets the cumulative training moments.
    split_moments = daily_moments.withColumn("test", struct(*moments)).withColumns(
        {name: expr(f"IF(is_test, NULL, {name})") for name in moments}
    )
    test_days = _accumulate_moments(split_moments, columns, "day").filter(
        col("is_test") & (col("n") >= min_train_rows)
    )
    fits = _solve_coefficients(test_days, FORECAST_FEATURES, min_independence=1e-12)

    weights = {name: f"-slope_{name}" for name in FORECAST_FEATURES} | {TARGET: "1"}
    bias = (
        " + ".join(f"{weights[name]} * test.mean_{name}" for name in columns)
        + " - intercept"
    )
    centred_rss = " + ".join(
        f"{weights[a]} * {weights[b]} * test.{_comoment_name(a, b)}"
        for a in columns
        for b in columns
    )
    return fits.selectExpr(
        "day",
        "n AS train_rows",
        "test.n AS test_rows",
        "intercept",
        "slope_ret_1h AS coef_ret",
        "slope_mom_24h AS coef_momentum",
        "slope_funding_rate AS coef_funding",
        f"abs({centred_rss}) / test.n + pow({bias}, 2) AS test_mse",
        f"test.{_comoment_name(TARGET, TARGET)} / test.n + pow(test.mean_{TARGET}, 2) AS zero_mse",
    )


def _alias_expressions(expressions: dict[str, str]) -> list[Column]:
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def _comoment_name(a: str, b: str) -> str:
    """Return the column name for the co-moment of ``a`` and ``b`` (the sum of products of their centred values)."""
    return "comoment_" + "_".join(sorted([a, b]))


def _moment_expressions(columns: Sequence[str]) -> dict[str, str]:
    """Build the SQL aggregates for a fit's sufficient statistics, keyed by output column name."""
    moments = {"n": "count(*)"}
    for name in columns:
        moments |= {
            f"{stat}_{name}": f"{stat}({name})" for stat in ("mean", "min", "max")
        }
    pairs = combinations_with_replacement(columns, 2)
    return moments | {_comoment_name(a, b): f"regr_sxy({a}, {b})" for a, b in pairs}


def _accumulate_moments(
    group_moments: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Replace per-group moments with cumulative moments. The window is unpartitioned, so the input should be small."""
    window = Window.orderBy(order_by).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Subtract the first group's mean to avoid catastrophic cancellation when means are large and variances small.
    origins = {
        f"origin_{name}": F.first(f"mean_{name}", ignorenulls=True).over(window)
        for name in columns
    }
    offset = {name: f"(mean_{name} - origin_{name})" for name in columns}
    pairs = list(combinations_with_replacement(columns, 2))

    totals = {"n": "sum(n)"}
    for a, b in pairs:
        totals[_comoment_name(a, b)] = (
            f"sum({_comoment_name(a, b)} + n * {offset[a]} * {offset[b]})"
        )
    for name in columns:
        totals |= {
            f"min_{name}": f"min(min_{name})",
            f"max_{name}": f"max(max_{name})",
            f"shift_{name}": f"sum(n * {offset[name]})",
        }
    centred = {f"mean_{name}": f"origin_{name} + shift_{name} / n" for name in columns}
    centred |= {
        _comoment_name(a, b): f"{_comoment_name(a, b)} - shift_{a} * shift_{b} / n"
        for a, b in pairs
    }
    return (
        group_moments.withColumns(origins)
        .withColumns({name: expr(total).over(window) for name, total in totals.items()})
        .withColumns({name: expr(value) for name, value in centred.items()})
    )


def _solve_coefficients(
    moments: DataFrame, features: Sequence[str], min_independence: float
) -> DataFrame:
    """Add ``slope_<feature>`` and ``intercept`` using Cramer's rule.

    They are null if a feature is constant, or the determinant of the feature correlation matrix is below
    ``min_independence``.
    """

    def build_determinant(replaced_feature: str | None = None) -> str:
        return _determinant(
            [
                [
                    _comoment_name(a, TARGET if b == replaced_feature else b)
                    for b in features
                ]
                for a in features
            ]
        )

    diagonal_product = " * ".join(_comoment_name(name, name) for name in features)
    conditions = [f"min_{name} < max_{name}" for name in features]
    conditions.append(
        f"{build_determinant()} >= {min_independence}D * {diagonal_product}"
    )
    with_determinant = moments.withColumn(
        "determinant",
        expr(f"IF({' AND '.join(conditions)}, {build_determinant()}, NULL)"),
    )
    slopes = {
        f"slope_{name}": expr(f"try_divide({build_determinant(name)}, determinant)")
        for name in features
    }
    fitted_mean = " + ".join(f"slope_{name} * mean_{name}" for name in features)
    return with_determinant.withColumns(slopes).withColumn(
        "intercept", expr(f"mean_{TARGET} - ({fitted_mean})")
    )


def _determinant(matrix: list[list[str]]) -> str:
    first, *rest = matrix
    if not rest:
        return first[0]
    minors = (
        _determinant([row[:n] + row[n + 1 :] for row in rest])
        for n in range(len(first))
    )
    return (
        "("
        + " ".join(
            f"{'-' if n % 2 else '+'} {first[n]} * {minor}"
            for n, minor in enumerate(minors)
        )
        + ")"
    )
