"""Tests for reports and studies using small, hand-verifiable datasets with boundary values."""

import math

import pytest
from pytest import approx

from hourgrid.feeds import FUNDING, MARK_PRICE, OPEN_INTEREST
from hourgrid.queries.definitions import get_all_queries
from tests.market import make_candle, make_line
from tests.support import timestamp_at, collect_records


@pytest.fixture
def query(spark, market):
    """Run a query on the given tables and return its sorted rows. Symbols default to those with candles."""

    def run_query(
        name: str,
        order_by: str = "symbol timestamp",
        symbols: str | None = None,
        **tables,
    ) -> list[dict]:
        source = market(
            symbols or " ".join(row["symbol"] for row in tables.get("klines", [])),
            **tables,
        )
        return collect_records(
            get_all_queries()[name](spark, source.folder), *order_by.split()
        )

    return run_query


def select_columns(rows: list[dict], columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns.split()) for row in rows]


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def make_candles(symbol: str, prices, start: int = 0) -> list[dict]:
    return [
        make_candle(symbol, hour, float(price))
        for hour, price in enumerate(prices, start)
    ]


def make_funding_row(symbol: str, hour: int, value: float | None) -> dict:
    return make_line(FUNDING, symbol, hour, last_funding_rate=value)


def make_open_interest_row(symbol: str, hour: float, value: float, **fields) -> dict:
    return make_line(
        OPEN_INTEREST, symbol, hour, sum_open_interest_value=value, **fields
    )


def make_listing_row(path: str, size: int = 9, hour: int = 0) -> dict:
    return {"path": path, "size_bytes": size, "modified_at": timestamp_at(hour)}


class TestFeeds:
    def test_hourly_value_uses_last_line_in_file_order(self, query):
        oi_rows = [
            make_open_interest_row("A", 0.9, 5.0, line_no=1),
            *[make_open_interest_row("A", 0.1, -3.0, line_no=2)] * 2,
        ]
        oi_rows += [
            make_open_interest_row("A", 1, 7.0),
            make_open_interest_row("A", 1.5, math.nan),
            make_open_interest_row("A", -24 * 800, 1.0),
        ]
        assert select_columns(
            query("hourly_feed_values", oi_metrics=oi_rows), "value line_count"
        ) == [(-3, 2), (None, 2)]

    def test_archive_coverage_prefers_monthly_files_and_ignores_empty_files(
        self, query
    ):
        files = [
            make_listing_row(f"klines/A/A-1h-{period}.zip")
            for period in ("2022-01", "2022-01-01")
        ]
        files += [
            make_listing_row("markPrice/A/A-1h-2022-01-01.zip"),
            make_listing_row("markPrice/A/A-1h-2022-01-02.zip", size=0),
        ]
        files += [make_listing_row("openInterest/A/A-metrics-2022-01.zip")]
        actual = query(
            "archive_coverage",
            "feed day",
            klines=[make_candle("A", 30)],
            archive_listing=files,
        )
        assert [row["source"] for row in actual] == ["missing"] * 2 + [
            "monthly"
        ] * 2 + ["daily"] + ["missing"] * 3

    def test_fetch_plan_uses_monthly_files_for_past_months_and_daily_for_current(
        self, query
    ):
        files = [make_listing_row("klines/A/A-1h-2022-02-01.zip")]
        actual = query(
            "archive_fetch_plan",
            "path",
            klines=[make_candle("A", 24 * 32)],
            archive_listing=files,
        )
        kline_paths = [row["path"] for row in actual if row["feed"] == "klines"]
        assert kline_paths == [
            "klines/A/A-1h-2022-01.zip",
            "klines/A/A-1h-2022-02-02.zip",
        ]
        assert sum(row["feed"] == "openInterest" for row in actual) == 33

    def test_cache_rebuild_plan_reports_first_matching_reason(self, query):
        valid_entry = {
            "written_at": timestamp_at(5),
            "code_version": "1.10",
            "cutoff": timestamp_at(0).date(),
            "row_count": 9,
        }
        overrides_by_reason = {
            "empty": {"null_open_count": 9, "cutoff": None},
            "fresh": {},
            "new_files": {},
            "range": {"cutoff": timestamp_at(24).date()},
            "unreadable": {"row_count": None},
            "version": {"code_version": "1.1", "row_count": None},
        }
        entries = [
            valid_entry
            | {"entry_id": entry_id, "symbol": symbol, "null_open_count": 0}
            | overrides
            for entry_id, (symbol, overrides) in enumerate(
                [
                    ("fresh", overrides_by_reason["version"]),
                    *overrides_by_reason.items(),
                ]
            )
        ]
        files = [
            make_listing_row("klines/fresh/a.zip", hour=5),
            make_listing_row("klines/new_files/a.zip", hour=6),
        ]
        tables = {
            "klines": [make_candle("missing", 0)],
            "cache_entries": entries,
            "archive_listing": files,
        }
        actual = query(
            "cache_rebuild_plan",
            "symbol",
            " ".join([*overrides_by_reason, "missing"]),
            **tables,
        )
        assert select_columns(actual, "reason rebuild") == [
            (reason, reason != "fresh")
            for reason in sorted([*overrides_by_reason, "missing"])
        ]

    def test_overlap_conflicts_report_differing_rows_and_ignore_duplicates(self, query):
        candles = [
            make_candle("A", 0, 1.0),
            make_candle("A", 0, 1.0, path="z"),
            make_candle("A", 1, 1.0),
            make_candle("A", 1, 1.0),
        ]
        candles += [
            make_candle("A", 1, 3.0, path="z"),
            make_candle("A", 1, 3.0, path="z", line_no=7),
        ]
        (actual,) = query("archive_overlap_conflicts", klines=candles)
        assert list(actual.values()) == ["A", timestamp_at(1), 3, 2, 2, "z", 1, 3]

    def test_zero_volume_period_requires_at_least_12_hours(self, query):
        zero_volumes = [0] * 12
        volumes = {
            "A": [1, *zero_volumes[1:], 1, *zero_volumes, 1, *zero_volumes],
            "B": [*zero_volumes, 1],
            "C": [*zero_volumes, None, 0],
        }
        candles = [
            make_candle(s, hour, volume=volume)
            for s in volumes
            for hour, volume in enumerate(volumes[s])
        ]
        assert select_columns(
            query("zombie_periods", "symbol run_start", klines=candles),
            "run_start idle_hours kind",
        ) == [
            (timestamp_at(13), 12, "halt"),
            (timestamp_at(26), 12, "after_last_trade"),
            (timestamp_at(0), 12, "before_first_trade"),
            (timestamp_at(0), 12, "never_traded"),
        ]

    def test_missed_payment_splits_funding_interval_run(self, query):
        rates = [make_funding_row("A", hour, None) for hour in (0, 8, 16, 32, 36, 40)]
        assert [
            list(row.values())[1:]
            for row in query("funding_schedule_runs", "run_start", funding_rates=rates)
        ] == [
            [timestamp_at(8), timestamp_at(16), 8, 2, True],
            [timestamp_at(32), timestamp_at(32), 16, 1, False],
            [timestamp_at(36), timestamp_at(40), 4, 2, True],
        ]

    def test_universe_reconciliation_reports_outcome_per_symbol(self, query):
        candles = [
            make_candle("built", 0),
            make_candle("empty", -1),
            make_candle("never_active", 0, volume=0.0),
        ]
        rates = [
            make_funding_row("not_requested", 0, None),
            make_funding_row("skipped", -5, 0.1),
        ]
        requested_symbols = "built empty never_active skipped"
        actual = query(
            "universe_reconciliation",
            "symbol",
            requested_symbols,
            klines=candles,
            funding_rates=rates,
        )
        assert select_columns(actual, "outcome") == select_columns(actual, "symbol")
        assert [row["has_funding"] for row in actual] == [
            False,
            False,
            False,
            True,
            True,
        ]

    def test_integrity_report_counts_each_violation_once(self, query):
        candles = [
            make_candle("A", hour, line_no=line_no)
            for hour, line_no in [(0, 1), (0, 1), (2, 2), (1, 3)]
        ]
        candles += [
            make_candle("A", 2, volume=-1.0, path="z"),
            make_candle("A", 3, volume=math.inf),
            make_candle("A", 4, open_time=1),
        ]
        (actual,) = query("integrity_report", "symbol", klines=candles)
        assert list(actual.values()) == ["klines", "A", 6, 1, 1, 1, 1, 1, 1]


class TestSeries:
    def test_fill_staleness_is_measured_from_source_hour_even_if_inactive(self, query):
        mark_prices = [make_line(MARK_PRICE, "A", 4, close=1)]
        auxiliary_tables = {
            "funding_rates": [
                make_funding_row("A", 0, 0.1),
                make_funding_row("A", 5, 0.1),
            ],
            "mark_klines": mark_prices,
        }
        actual = query(
            "fill_staleness",
            "feed",
            klines=[make_candle("A", 2), make_candle("A", 6)],
            **auxiliary_tables,
        )
        assert [list(row.values())[2:] for row in actual] == [
            [1, 4, 0, 4, 2],
            [1, 2, 2, 2, 1],
            [0, 0, 5, None, None],
        ]

    def test_price_spike_requires_score_strictly_above_15(self, query):
        returns = [-0.25] * 3 + [0] * 3 + [0.25, 3.75, 4]
        candles = [
            row
            for n, value in enumerate(returns)
            for row in make_candles("A", [1, 1 + value], start=3 * n)
        ]
        assert select_columns(
            query("price_spike_outliers", klines=candles), "ret_1h median_ret mad score"
        ) == [(4, 0, 0.25, 16)]

    def test_bars_align_to_period_boundaries_and_weeks_start_on_monday(self, query):
        candles = [
            make_candle("A", 3, 10.0),
            make_candle("A", 4, 20.0),
            make_candle("A", 7, 15.0, high=1.0),
            make_candle("A", 48, 30.0),
        ]
        actual = query("resample_bars", "period bar_start", klines=candles)
        assert [row["bar_start"] for row in actual] == [
            timestamp_at(hour) for hour in (0, 48, -120, 48, 0, 4, 48)
        ]
        assert list(actual[2].values())[3:] == [10, 20, 10, 15, 3, 45, 3, 1]

    def test_rolling_vwap_covers_exactly_24_hours(self, query):
        candles = [
            make_candle("A", 0, 11.0, 2.0, quote_volume=20.0),
            make_candle("A", 1, 30.0, 2.0, quote_volume=60.0),
        ]
        actual = query(
            "vwap_deviation_factor",
            klines=[*candles, make_candle("A", 25, volume=0.0, quote_volume=5.0)],
        )
        metrics = select_columns(
            actual[:2] + actual[24:26],
            "vwap_1h vwap_deviation vwap_24h vwap_24h_deviation",
        )
        assert metrics == approx_rows(
            (10, 0.1, 10, 0.1), (30, 0, 20, 0.5), (None, None, 30, None), (None,) * 4
        )

    def test_rolling_risk_factors_require_full_window(self, query):
        actual = query(
            "rolling_risk_factors",
            klines=make_candles("A", [2**hour for hour in range(25)]),
        )
        assert select_columns(
            actual[22:], "vol_24h vol_168h range_24h dollar_volume_24h illiquidity_24h"
        ) == approx_rows(
            (None,) * 5,
            (None, None, 2**23 - 1, 2**24 - 1, None),
            (0, None, 2**23 - 1, 2**25 - 2, 24 / (2**25 - 2)),
        )

    def test_rolling_beta_requires_72_hours_of_history(self, query):
        actual = query(
            "rolling_market_beta",
            klines=make_candles("A", [1, 2] * 37) + make_candles("B", [5] * 74),
        )
        assert select_columns(
            actual[71:73], "history_hours market_ret beta residual_ret"
        ) == approx_rows((71, -0.25, None, None), (72, 0.5, 2.0, 0))

    def test_max_drawdown_spans_latest_peak_to_earliest_trough(self, query):
        actual = query(
            "max_drawdowns",
            "symbol",
            klines=make_candles("A", [10, 8, 10, 5, 7, 5, 10])
            + make_candles("B", [1, 2]),
        )
        assert [list(row.values())[1:] for row in actual] == [
            [0.5, timestamp_at(2), timestamp_at(3), timestamp_at(6)],
            [0, None, None, None],
        ]

    def test_funding_carry_only_includes_payments_in_active_hours(self, query):
        rates = [
            make_funding_row("A", 0, 0.5),
            make_funding_row("A", 4, 0.003),
            make_funding_row("A", 8, -0.001),
        ]
        actual = query(
            "funding_carry",
            "symbol",
            klines=[make_candle("A", 1), make_candle("A", 10)],
            funding_rates=rates,
        )
        assert [tuple(row.values()) for row in actual] == approx_rows(
            ("A", "2022-01", 10, 2, 1, 0.002, 1.752)
        )

    def test_high_funding_event_threshold_is_inclusive(self, query):
        rates = [make_funding_row("A", 1, 0.0005), make_funding_row("A", 2, 0.00049)]
        candles = make_candles("A", [100, 110, 99])
        actual = query(
            "funding_event_study",
            "band offset_hours",
            klines=candles,
            funding_rates=rates,
        )
        assert select_columns(actual, "band offset_hours mean_ret") == approx_rows(
            ("high", 0, 0.1),
            ("high", 1, -0.1),
            ("normal", -1, 0.1),
            ("normal", 0, -0.1),
        )

    def test_sma_strategy_stays_long_in_uptrend_once_slow_window_is_full(self, query):
        actual = query(
            "sma_parameter_sweep", "fast_hours", klines=make_candles("A", range(1, 61))
        )
        expected = [
            ("A", fast_hours, 48, 12, 12, 0, 1.25, 1.25) for fast_hours in (6, 12, 24)
        ]
        assert [tuple(row.values()) for row in actual] == approx_rows(*expected)

    def test_log_returns_require_positive_closes_and_bridged_returns_span_gaps(
        self, query
    ):
        candles = make_candles("A", [1, math.e]) + make_candles(
            "A", [2 * math.e, 0], start=3
        )
        actual = query("log_and_bridged_returns", klines=candles)
        assert select_columns(actual[:5], "log_ret_1h bridged_ret_1h") == approx_rows(
            (None, None), (1.0, math.e - 1), (None, 0), (None, 1), (None, -1)
        )

    def test_zero_funding_rate_counts_as_payment_but_null_does_not(self, query):
        rates = [
            make_funding_row("A", 1, None),
            make_funding_row("A", 2, 0.0),
            make_funding_row("A", 23, 0.1),
        ]
        actual = query(
            "sparse_funding_panel", klines=[make_candle("A", 0)], funding_rates=rates
        )
        assert select_columns(actual[:3], "next_funding_rate next_payment_time") == [
            (None, timestamp_at(2)),
            (0, timestamp_at(2)),
            (None, None),
        ]


def make_cross_section_tables(
    momentum_values: list[float],
    rates: list[float],
    forward_returns: list[float] | None = None,
) -> dict:
    """Build tables giving symbols S00, S01, ... the specified momentum, funding rate and forward return at hour 24."""
    tables = {"klines": [], "funding_rates": []}
    for index, (momentum, rate, forward_return) in enumerate(
        zip(momentum_values, rates, forward_returns or momentum_values)
    ):
        symbol, close = f"S{index:02d}", 1 + momentum
        tables["klines"] += [
            make_candle(symbol, 0, 1.0),
            *make_candles(symbol, [close, close * (1 + forward_return)], start=24),
        ]
        tables["funding_rates"].append(make_funding_row(symbol, 24, rate))
    return tables


class TestCrossSections:
    def test_liquidity_universe_keeps_top_100_symbols(self, query):
        candles = [make_candle(f"S{index:03d}", 0, 1.0) for index in range(101)]
        candles += [make_candle("S000", 24, 1.0), make_candle("S100", 24, 5.0)]
        actual = query("liquidity_universe", "day place", klines=candles)
        assert select_columns(actual[:100], "place symbol") == [
            (index + 1, f"S{index:03d}") for index in range(100)
        ]
        assert select_columns(actual[100:], "symbol dollar_volume_30d is_new") == [
            ("S100", 6, True),
            ("S000", 2, False),
        ]

    def test_price_and_open_interest_changes_determine_regime(self, query):
        regimes = ["flat", "longs_closing", "new_longs", "new_shorts", "shorts_closing"]
        end_values = dict(zip(regimes, [(2, 1), (1, 1), (3, 3), (1, 4), (3, 1)]))
        candles = [
            make_candle(s, hour, price)
            for s, (end_price, _) in end_values.items()
            for hour, price in [(0, 2), (24, end_price)]
        ]
        oi_rows = [
            make_open_interest_row(s, hour, oi)
            for s, (_, end_oi) in end_values.items()
            for hour, oi in [(0, 2), (24, end_oi)]
        ]
        actual = query("positioning_factors", klines=candles, oi_metrics=oi_rows)[
            24::25
        ]
        assert select_columns(actual, "regime oi_share") == approx_rows(
            *((regime, oi / 10) for regime, (_, oi) in end_values.items())
        )

    def test_zscores_are_clipped_to_three_standard_deviations(self, query):
        actual = query(
            "factor_zscores",
            **make_cross_section_tables([0] * 15 + [1], [0.001, 0.003] * 8),
        )[24::26]
        funding_zscore = (15 / 16) ** 0.5
        assert select_columns(
            actual[-2:], "z_momentum z_funding composite"
        ) == approx_rows(
            (-0.25, -funding_zscore, (funding_zscore - 0.25) / 2),
            (3, funding_zscore, (3 - funding_zscore) / 2),
        )

    def test_market_index_is_weighted_by_previous_hour_open_interest(self, query):
        oi_rows = [
            make_open_interest_row("A", 0, 3),
            make_open_interest_row("B", 0, 1),
            make_open_interest_row("A", 1, 1),
            make_open_interest_row("B", 1, 9),
        ]
        candles = make_candles("A", [10, 11]) + make_candles("B", [10, 8])
        actual = query("market_index", "timestamp", klines=candles, oi_metrics=oi_rows)
        assert [tuple(row.values())[1:] for row in actual[:3]] == approx_rows(
            (0, None, None, 100, 100),
            (2, -0.05, 0.025, 95.0, 102.5),
            (0, None, None, 95.0, 102.5),
        )

    def test_survivor_returns_exclude_losses_of_delisted_symbols(self, query):
        candles = [
            *make_candles("A", [10, 11]),
            make_candle("A", 24),
            *make_candles("B", [10, 5]),
        ]
        actual = query("survivorship_bias", "day", klines=candles)
        assert [tuple(row.values())[1:] for row in actual] == approx_rows(
            (2, 2, 1, -0.2, 0.1), (1, 0, 0, None, None)
        )

    def test_uneven_split_assigns_extra_symbol_to_first_quintile(self, query):
        actual = query(
            "momentum_quintile_returns",
            "quintile",
            **make_cross_section_tables([5, 4, 3, 2, 1, 0], [0] * 6),
        )
        assert select_columns(actual, "symbols mean_momentum") == [
            (2, 0.5),
            (1, 2),
            (1, 3),
            (1, 4),
            (1, 5),
        ]

    def test_rank_correlation_with_one_swapped_pair(self, query):
        tables = make_cross_section_tables(
            [1, 2, 3, 4, 5], [0.1] * 5, [0.2, 0.1, 0.3, 0.4, 0.5]
        )
        actual = [
            row
            for row in query("factor_rank_correlation", "factor", **tables)
            if row["hours"]
        ]
        assert [tuple(row.values()) for row in actual] == approx_rows(
            ("mom_24h", 1, 1, 0.9, None)
        )

    def test_regression_recovers_factor_premia_from_noiseless_returns(self, query):
        momentum_values = [0.1, 0.2, 0.3, 0.4, 0.5]
        rates = [0.003, 0.001, 0.004, 0.001, 0.005]
        returns = [
            0.01 + 0.5 * momentum - 2 * rate
            for momentum, rate in zip(momentum_values, rates)
        ]
        tables = make_cross_section_tables(momentum_values, rates, returns)
        actual = query("hourly_factor_premia", "timestamp", **tables)
        assert [tuple(row.values()) for row in actual] == approx_rows(
            (timestamp_at(24), 5, 0.01, 0.5, -2.0, 1.0)
        )


class TestLongShort:
    # Six symbols with funding rates from 0.001 to 0.006: long the first, which gains 10%, and short the last two.
    TABLES = {
        "klines": [
            row
            for n in range(1, 7)
            for row in make_candles(f"S{n}", [10, 11 if n == 1 else 10])
        ],
        "funding_rates": [
            *(make_funding_row(f"S{n}", 0, n / 1000) for n in range(1, 7)),
            make_funding_row("S1", 1, 0.001),
        ],
    }

    def test_realistic_portfolio_pays_entry_and_exit_fees_and_funding_only_when_due(
        self, query
    ):
        actual = query("realistic_long_short_returns", "timestamp", **self.TABLES)
        assert select_columns(actual[:4], "longs shorts net_ret equity") == approx_rows(
            (1, 2, -0.0004, -0.0004),
            (1, 2, 0.033, 0.0326),
            (0, 0, -0.0004, 0.0322),
            (0, 0, 0, 0.0322),
        )

    def test_pnl_attribution_sums_to_final_equity_at_each_level(self, query):
        actual = query("pnl_attribution", "level symbol", **self.TABLES)
        assert (
            tuple(actual[-1].values())
            == approx_rows(("total", "*", "*", 6, 0, 0.1 / 6, 0, -0.01 / 6, 0.11 / 6))[
                0
            ]
        )
        equity = query("funding_long_short_returns", "timestamp", **self.TABLES)[1][
            "equity"
        ]
        for level in ("symbol_month", "symbol", "month", "total"):
            assert sum(
                row["net_ret"] for row in actual if row["level"] == level
            ) == approx(equity)

    def test_smaller_tail_percentile_trades_fewer_symbols(self, query):
        actual = query(
            "long_short_cost_sweep", "fee_bps signal tail_pct", **self.TABLES
        )
        # The look-ahead signal is null in the last hour, which closes the positions.
        assert select_columns(actual[:6], "total_ret turnover") == approx_rows(
            (0.001, 0),
            (0.11 / 6, 0),
            (0.11 / 6, 0),
            (0.001, 1),
            (0.11 / 6, 3),
            (0.11 / 6, 3),
        )
