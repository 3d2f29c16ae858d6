"""Tests for factors and strategies computed on a slice of a published snapshot."""

import duckdb
import pytest

from hourgrid import analyse_slice, build_from_tables
from hourgrid.plans.analysis import ANALYSES
from hourgrid.queries import panel
from hourgrid.queries.definitions import build_sql_definition, find_sql_files
from tests.market import make_candle
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_records,
    run_sql_file,
    run_sql_statement,
    values,
)


def test_slice_analysis_matches_sql_on_filtered_panel(spark, any_data):
    symbols_sql = ", ".join(
        f"'{symbol}'"
        for symbol in run_sql_file("listed_before_panel", any_data)["symbol"].unique()
    )
    end_date = run_sql_file("latest_candle_day", any_data)["end_date"][0]
    panel_sql = find_sql_files()["build_hourly_panel"].read_text(encoding="utf-8")
    slice_sql = f"{panel_sql} AND symbol IN ({symbols_sql}) AND timestamp BETWEEN '2022-01-03' AND '{end_date}'"
    with duckdb.connect() as connection:
        for view_name, definition in {
            "book": "funding_rank_positions",
            "portfolio": "funding_long_short_returns",
            "factors": "momentum_funding_factors",
            "trend": "sma_crossover_returns",
            "totals": "sma_total_returns",
        }.items():
            connection.register(
                view_name,
                run_sql_statement(
                    build_sql_definition(definition).replace(panel_sql, slice_sql),
                    any_data,
                ),
            )
        expected = connection.sql(
            """SELECT symbol, timestamp, mom_24h, avg_funding_8h, position, book.net_ret, equity, target_position,
                      cum_bh_return, cum_strat_return, strategy_total, buy_hold_total
               FROM book JOIN portfolio USING (timestamp) LEFT JOIN factors USING (symbol, timestamp)
               LEFT JOIN trend USING (symbol, timestamp) LEFT JOIN totals USING (symbol)"""
        ).to_arrow_table()
    actual_df = panel.analyse_snapshot_slice(spark, any_data)
    assert_same_rows(actual_df, expected, tolerance=1e-9)


def test_slice_boundary_conditions(spark, market, output):
    with pytest.raises(FileNotFoundError, match="run a build first"):
        analyse_slice(spark, output)
    build_from_tables(
        market(
            "A B",
            klines=[
                make_candle(s, hour, 1.0 + hour) for s in "AB" for hour in range(300)
            ],
        ),
        output,
    )
    results = {
        name: analyse_slice(
            spark, output, timestamp_at(50), timestamp_at(250), ["A"], analysis=name
        )
        for name in ANALYSES
    }

    assert values(results["factors"], "mom_24h")[:25] == [None] * 24 + [75 / 51 - 1]
    # The slow SMA starts at hour 217. Hour 250 has a forward return, but totals only include returns through hour 249.
    assert values(results["trend"], "cum_bh_return")[-1] == pytest.approx(252 / 218)
    (totals,) = collect_records(results["trend-totals"])
    assert (totals["as_of"], totals["buy_hold_total"]) == (
        timestamp_at(249),
        pytest.approx(251 / 218 - 1),
    )
    assert values(results["long-short"], "timestamp") == [
        timestamp_at(hour) for hour in range(50, 251)
    ]
    assert all(output in file for df in results.values() for file in df.inputFiles())
