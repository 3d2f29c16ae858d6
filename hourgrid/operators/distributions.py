"""Distribution statistics for numeric columns: exact quantiles without a full sort, and approximate quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from hourgrid.functions.time import month_label, utc_month
from hourgrid.functions.windows import expanding_frame, unbounded_frame
from hourgrid.operators.selection import drop_null_rows

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Each pass splits a bracket into this many bins and keeps three. Bin edges are accurate to a quarter of a bin.
_QUANTILE_STEPS = 512
_SKETCH_ACCURACY = 4 * _QUANTILE_STEPS


@dataclass(frozen=True, order=True)
class _QuantileBracket:
    """A closed interval of column values that contains a target quantile."""

    column: str
    low: float = -math.inf
    high: float = math.inf

    def measure(self, step_fractions: Column) -> Column:
        value = col(self.column)
        interior_value = when((value > self.low) & (value < self.high), value)
        return struct(
            count(value).alias("total"),
            count_if(value <= self.low).alias("below"),
            count(interior_value).alias("inside"),
            percentile_approx(interior_value, step_fractions, _SKETCH_ACCURACY).alias(
                "steps"
            ),
        )

    def narrow(self, fraction: float, stats: Row) -> tuple[_QuantileBracket, int]:
        """Return a narrower bracket for the quantile and an upper bound on the number of values strictly inside it."""
        index = math.floor((stats.total - 1) * fraction + 0.5) - stats.below
        if not 0 <= index < stats.inside:
            endpoint = self.low if index < 0 else self.high
            return _QuantileBracket(self.column, endpoint, endpoint), 0
        step = index * _QUANTILE_STEPS // stats.inside
        low = stats.steps[max(step - 1, 0)]
        high = stats.steps[min(step + 2, _QUANTILE_STEPS)]
        return (
            _QuantileBracket(self.column, low, high),
            4 * stats.inside // _QUANTILE_STEPS,
        )


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    max_sorted: int = 200_000,
) -> DataFrame:
    """Compute exact quantiles as ``column_name, fraction, value`` rows.

    Each quantile is the sorted non-null value at index ``(n - 1) * fraction``, with the index rounded half up.

    Spark's exact ``percentile`` collects a whole column in one task. Here each pass of a mergeable sketch narrows a
    bracket around every quantile by a factor of 128, until it contains at most ``max_sorted`` values; only those are
    shuffled and sorted. A trillion rows take four passes, so ``df`` should be materialized.
    """
    step_fractions = lit(np.linspace(0, 1, _QUANTILE_STEPS + 1))
    brackets = {
        (column, fraction): _QuantileBracket(column)
        for column in columns
        for fraction in fractions
    }
    pending = list(brackets)
    while pending:
        unique_brackets = list(dict.fromkeys(brackets[target] for target in pending))
        stats_row = df.agg(
            *(
                bracket.measure(step_fractions).alias(f"_{n}")
                for n, bracket in enumerate(unique_brackets)
            )
        ).first()
        bracket_stats = dict(zip(unique_brackets, stats_row))
        narrowed = {
            target: brackets[target].narrow(target[1], bracket_stats[brackets[target]])
            for target in pending
        }
        brackets |= {target: bracket for target, (bracket, _) in narrowed.items()}
        pending = [
            target
            for target, (_, count_bound) in narrowed.items()
            if count_bound > max_sorted
        ]
    return _select_quantiles_in_brackets(df, sorted(set(brackets.values())), fractions)


def _select_quantiles_in_brackets(
    df: DataFrame, brackets: list[_QuantileBracket], fractions: Sequence[float]
) -> DataFrame:
    """Select quantiles using cumulative value counts. ``brackets`` must be sorted.

    Values outside the brackets are clamped to bracket endpoints, which preserves their order and the target quantiles.
    """
    columns = {
        column: _clamp_to_brackets(list(group))
        for column, group in groupby(brackets, lambda bracket: bracket.column)
    }
    values = drop_null_rows(
        df.withColumns(columns).unpivot([], list(columns), "column_name", "value"),
        "value",
    )
    window = Window.partitionBy("column_name").orderBy("value")
    value_counts = values.groupBy("column_name", "value").count()
    value_counts = value_counts.withColumns(
        {
            "through": F.sum("count").over(expanding_frame(window)),
            "total": F.sum("count").over(unbounded_frame(window)),
        }
    )
    candidates = value_counts.withColumn("fraction", explode(lit(list(fractions))))
    quantiles = candidates.filter(
        "floor((total - 1) * fraction + 0.5D) BETWEEN through - count AND through - 1"
    )
    return quantiles.select("column_name", "fraction", "value")


def _clamp_to_brackets(brackets: list[_QuantileBracket]) -> Column:
    value = f"`{brackets[0].column}`"
    upper_bound = max(bracket.high for bracket in brackets)
    cases = (
        f"WHEN {value} <= double('{b.high}') THEN greatest({value}, double('{b.low}'))"
        for b in brackets
    )
    return expr(
        f"CASE {' '.join(cases)} WHEN {value} IS NOT NULL THEN double('{upper_bound}') END"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, sample standard deviation, minimum, maximum and exact quartiles for each column."""
    stat_exprs = [
        f"""struct('{name}' AS column_name, count(`{name}`) AS value_count, count(*) - count(`{name}`) AS null_count,
                   avg(`{name}`) AS mean, stddev_samp(`{name}`) AS std,
                   min(`{name}`) AS minimum, max(`{name}`) AS maximum)"""
        for name in columns
    ]
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    summary = numeric_df.selectExpr(
        f"array({', '.join(stat_exprs)}) AS moments"
    ).select(inline("moments"))
    quartiles = (
        compute_exact_quantiles(numeric_df, columns, list(QUARTILES.values()))
        .groupBy("column_name")
        .agg(
            *(
                expr(f"max(value) FILTER (WHERE fraction = {q}) AS {name}")
                for name, q in QUARTILES.items()
            )
        )
    )
    return summary.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "null_count",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def estimate_monthly_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Compute approximate percentiles per column and month in one pass. Month ``*`` is the rollup of all months.

    Each ``estimate`` is one of the group's values, with a rank error of at most ``value_count / accuracy``.
    """
    fractions = [percent / 100 for percent in percents]
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, accuracy).alias("estimates"),
        )
        for name in columns
    ]
    by_month = (
        df.withColumn("month", utc_month())
        .rollup("month")
        .agg(array(*summaries).alias("summaries"))
    )
    by_column = by_month.select("month", inline("summaries"))
    estimates = by_column.select("*", posexplode("estimates").alias("n", "estimate"))
    return estimates.select(
        "column_name",
        coalesce(month_label("month"), lit("*")).alias("month"),
        get(lit(list(percents)), col("n")).alias("percent"),
        "value_count",
        "estimate",
    )
