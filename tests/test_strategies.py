"""Tests for factors and strategies, using small examples that can be verified by hand."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pytest import approx

from hourgrid.functions.windows import cross_section_rank, lag_hours
from hourgrid.operators import long_short, trend
from hourgrid.operators.factors import average_funding, momentum, vwap_deviation
from hourgrid.operators.panel import forward_return
from hourgrid.operators.rolling import add_moving_averages, add_moving_stddevs
from hourgrid.sources.market_data import MarketData
from tests.support import timestamp_at, collect_records, values


def make_hourly_series(spark, **columns):
    """Create a single-symbol DataFrame with one row per hour."""
    float_columns = (
        [value if value is None else float(value) for value in column_values]
        for column_values in columns.values()
    )
    schema = "symbol STRING, timestamp TIMESTAMP, " + ", ".join(
        f"{name} DOUBLE" for name in columns
    )
    return spark.createDataFrame(
        [
            ("A", timestamp_at(hour), *row)
            for hour, row in enumerate(zip(*float_columns))
        ],
        schema,
    )


def test_rank_averages_ties_and_counts_nulls_in_denominator(spark):
    cross_section_df = make_hourly_series(
        spark, signal=[1, 2, 2, 3, 4, 5, 6, 7, 8, None]
    ).withColumn("timestamp", lit(timestamp_at(0)))
    ranked_df = cross_section_df.withColumn("rank", cross_section_rank("signal"))
    ranked_df = ranked_df.withColumn("position", long_short.quantile_position("rank"))
    assert values(ranked_df, "rank", "signal") == [
        None,
        0.1,
        0.25,
        0.25,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
    ]
    assert values(ranked_df, "position", "signal") == [0, 1, 0, 0, 0, 0, 0, 0, 0, -1]


def test_net_returns_and_equity_curve_include_costs(spark):
    book = make_hourly_series(
        spark,
        position=[0, 1, 1, 1, -1],
        ret_1h=[None, 0.01, None, 0.02, -0.01],
        funding_rate=[0.0001] * 5,
    )
    book = book.withColumn("held", lag_hours("position"))
    for step in (
        long_short.gross_return,
        long_short.transaction_cost,
        long_short.funding_cost,
        long_short.net_return,
    ):
        book = book.transform(step)
    equity_curve = long_short.add_equity_curve(
        long_short.compute_portfolio_return(book)
    )
    assert values(equity_curve, "net_ret") == approx(
        [None, -0.0005, None, 0.0199, -0.0107]
    )
    assert values(equity_curve, "equity") == approx(
        [None, -0.0005, None, 0.0194, 0.0087]
    )


@pytest.mark.parametrize("active_only", [False, True])
def test_held_equals_previous_hour_position_for_custom_signal(
    spark, odd_data, active_only
):
    panel = MarketData(spark, odd_data).panel("funding_rate")
    book = long_short.build_long_short_book(
        panel, -F.round("ret_1h", 2), low=0.3, high=0.6, active_only=active_only
    )
    checks_df = book.withColumn("previous", lag_hours("position")).selectExpr(
        "bool_and(held <=> previous)",
        "count(DISTINCT position)",
        "bool_or(position != 0 AND NOT is_active)",
    )
    assert tuple(checks_df.first()) == (True, 3, not active_only)


def test_max_drawdown_treats_initial_zero_equity_as_peak(spark):
    returns = make_hourly_series(
        spark, falling=[-0.1, None, -0.2, 0.05], flat=[0.1] * 4, unused=[None] * 4
    ).drop("symbol")
    falling, flat, unused = collect_records(
        long_short.summarise_performance(returns), "strategy"
    )
    assert (falling["hours"], falling["max_drawdown"]) == (3, approx(0.3))
    assert (flat["max_drawdown"], flat["sharpe"]) == (0, None)
    assert set(unused.values()) == {"unused", 0, None}


def test_sma_crossover_compounds_returns_after_warm_up_period(spark):
    returns = trend.sma_crossover_returns(
        forward_return(make_hourly_series(spark, close=[10, 11, 12, 9, 9, 12])),
        fast=2,
        slow=3,
    )
    assert values(returns, "target_position") == [1, -1, -1, 1]
    assert values(returns, "cum_strat_return") == approx([0.75, 0.75, 0.5, None])
    assert collect_records(trend.compute_total_returns(returns)) == [
        {
            "symbol": "A",
            "row_count": 4,
            "as_of": timestamp_at(4),
            "strategy_total": approx(-0.5),
            "buy_hold_total": 0,
        }
    ]


def test_constant_prices_yield_no_position(spark):
    returns = trend.sma_crossover_returns(
        forward_return(make_hourly_series(spark, close=[0.1] * 200))
    )
    assert set(values(returns, "target_position")) == {0}


def test_average_funding_counts_nulls_as_zero(spark):
    assert values(
        average_funding(make_hourly_series(spark, funding_rate=[None, 3, 3, 6])),
        "avg_funding_8h",
    ) == [None, None, 2, 4]


def test_division_by_zero_returns_null(spark):
    df = make_hourly_series(
        spark, close=[0, 2, 3], volume=[1, 0, 2], dollar_volume=[0, 0, 4]
    )
    assert values(momentum(df, 1), "mom_1h") == [None, None, 0.5]
    assert values(vwap_deviation(df), "vwap_deviation") == [None, None, 0.5]


@pytest.mark.parametrize("lengths", [(2,), (7, 23), (5, 30, 53)])
def test_rolling_statistics_are_numerically_stable_after_large_spike(spark, lengths):
    rng = random.Random(3)
    closes = [rng.uniform(1, 2) for _ in range(200)] + [0.1] * 60
    closes[70], closes[130] = 1e15, None
    df = add_moving_averages(
        make_hourly_series(spark, close=closes),
        {f"mean_{hours}": hours for hours in lengths},
    )
    actual = collect_records(
        add_moving_stddevs(df, {f"stdev_{hours}": hours for hours in lengths}, "close"),
        "timestamp",
    )
    for hours in lengths:
        windows = [
            closes[max(0, end - hours) : end] for end in range(1, len(closes) + 1)
        ]
        for statistic in (statistics.mean, statistics.stdev):
            assert [row[f"{statistic.__name__}_{hours}"] for row in actual] == [
                (
                    approx(statistic(window), rel=1e-11, abs=0)
                    if len(window) == hours and None not in window
                    else None
                )
                for window in windows
            ]
