"""Tests for hourly panel construction, using small examples that can be verified by hand."""

from datetime import date

import pytest
from pytest import approx

from hourgrid import Grid, MarketData
from hourgrid.feeds import FUNDING, MARK_PRICE, OPEN_INTEREST, PANEL_INPUTS
from hourgrid.functions.windows import lead_hours
from hourgrid.operators.panel import (
    build_panel,
    resolve_grid,
    hourly_return,
    mark_active,
)
from hourgrid.operators.selection import (
    filter_symbols,
    filter_time,
    preview_panel,
    sort_panel,
)
from hourgrid.operators.variants import fill_gaps, point_in_time_values
from tests.market import make_candle, make_line, write_rows, write_tables
from tests.support import assert_same_rows, timestamp_at, collect_records, values


@pytest.fixture(scope="module")
def six_hours(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("six_hours"),
        "A",
        klines=[
            make_candle("A", 1, 100.0, 10.0),
            make_candle("A", 2, 110.0, 20.0),
            make_candle("A", 4, 99.0, 5.0, open=110.0, high=105.0),
            make_candle("A", 5, 99.0, 0.0),
        ],
        funding_rates=[
            make_line(FUNDING, "A", hour, last_funding_rate=rate)
            for hour, rate in [(1e-6, 1e-4), (4 + 1e-6, -2e-4)]
        ],
        mark_klines=[
            make_line(MARK_PRICE, "A", hour, close=price)
            for hour, price in [(-1, 7.0), (1, 100.1), (2, 110.1), (4, 99.1)]
        ],
        oi_metrics=[
            make_line(OPEN_INTEREST, "A", hour, sum_open_interest_value=value)
            for hour, value in [(1, 1000.0), (1.9, 1100.0), (4.1, 900.0)]
        ],
    )
    return MarketData(spark, data_dir)


def filter_first_hours(panel):
    return filter_time(panel, end=timestamp_at(5))


def test_six_hour_panel_has_expected_column_values(six_hours):
    rows = collect_records(
        filter_first_hours(six_hours.panel(*PANEL_INPUTS)), "timestamp"
    )
    expected = {
        "close": [None, 100, 110, None, 99, 99],
        "data_quality": [None, "ok", "ok", None, "ohlc_violation", "ok"],
        "funding_rate": [1e-4, 1e-4, 1e-4, 1e-4, -2e-4, -2e-4],
        "mark_price": [None, 100.1, 110.1, 110.1, 99.1, 99.1],
        "open_interest": [None, 1100, 1100, 1100, 900, 900],
        "is_active": [False, True, True, True, True, False],
        "dollar_volume": [None, 1000, 2200, None, 495, 0],
        "next_funding_rate": [1e-4, 1e-4, 1e-4, -2e-4, -2e-4, -2e-4],
        "ret_1h": [None, None, approx(0.1), None, None, 0],
        "fwd_ret_1h": [None, approx(0.1), None, None, 0, None],
    }
    assert {name: [row[name] for row in rows] for name in expected} == expected


def test_sparse_funding_is_null_between_payments(six_hours):
    sparse_df = filter_first_hours(six_hours.panel("funding_rate", carried=()))
    assert values(sparse_df, "funding_rate") == [1e-4, None, None, None, -2e-4, None]


def test_bridge_gaps_assigns_full_return_to_first_hour_after_gap(six_hours):
    bridged_df = filter_first_hours(hourly_return(six_hours.panel(), bridge_gaps=True))
    assert values(bridged_df, "ret_1h") == [None, None, approx(0.1), 0, approx(-0.1), 0]


def test_fill_gaps_only_fills_within_active_span(six_hours):
    filled_df = (
        fill_gaps(six_hours.panel(*PANEL_INPUTS))
        .filter("is_filled")
        .select("timestamp", "low", "volume")
    )
    assert collect_records(filled_df) == [
        {"timestamp": timestamp_at(3), "low": 110, "volume": 0}
    ]


def test_point_in_time_values_have_no_lookahead(six_hours):
    readings = six_hours.readings()
    rows = collect_records(
        filter_first_hours(
            point_in_time_values(readings, six_hours.universe(), resolve_grid(readings))
        ),
        "timestamp",
    )
    assert [row["funding_rate"] for row in rows] == [
        None,
        1e-4,
        1e-4,
        1e-4,
        1e-4,
        -2e-4,
    ]
    assert [row["mark_price"] for row in rows] == [7, 7, 100.1, 110.1, 110.1, 99.1]
    assert [row["open_interest"] for row in rows] == [None, 1000, 1100, 1100, 1100, 900]


@pytest.mark.parametrize(
    ("grid", "hours"),
    [
        (Grid(date(2022, 1, 5)), range(119)),
        (Grid(date(2022, 1, 5), include_last_hour=True), range(120)),
        (Grid(date(2022, 1, 3), start_date=date(2022, 1, 3)), range(48, 71)),
        (Grid(date(2021, 12, 31)), range(0)),
    ],
)
def test_panel_has_one_row_per_grid_hour(six_hours, grid, hours):
    panel = build_panel(six_hours.readings(), six_hours.universe(), grid)
    assert values(panel, "timestamp") == [timestamp_at(hour) for hour in hours]
    assert grid.hours == len(hours)
    assert Grid.from_json(grid.to_json()) == grid


@pytest.mark.parametrize(
    ("volumes", "active"),
    [
        ([0.0, 10.0, 20.0, 0.0], [False, True, True, False]),
        ([None, 10.0, 20.0, None], [False, True, True, False]),
        ([1.0, None, 0.0, 1.0], [True, True, True, True]),
        ([0.0, None, -1.0, 0.0], [False, False, False, False]),
    ],
)
def test_symbol_is_active_from_first_to_last_trade(spark, volumes, active):
    rows = [("A", timestamp_at(hour), volume) for hour, volume in enumerate(volumes)]
    panel = spark.createDataFrame(
        rows, "symbol STRING, timestamp TIMESTAMP, volume DOUBLE"
    )
    assert values(mark_active(panel), "is_active") == active


def test_filters_by_inclusive_utc_range_and_symbol(six_hours):
    panel = six_hours.panel()
    assert values(
        filter_time(panel, "2022-01-01 02:00", "2022-01-01T04:00+01:00"), "timestamp"
    ) == [timestamp_at(2), timestamp_at(3)]
    assert values(filter_time(panel, end=date(2022, 1, 1)), "timestamp") == [
        timestamp_at(0)
    ]
    assert [
        filter_symbols(panel, symbols).count()
        for symbols in (None, [], ["A", "A", "B"], ["a"])
    ] == [23, 23, 23, 0]


def test_preview_numbers_rows_from_head_or_tail(six_hours):
    panel = six_hours.panel()
    assert values(preview_panel(panel, 2, tail=True), "timestamp", "place") == [
        timestamp_at(22),
        timestamp_at(21),
    ]
    assert (
        collect_records(preview_panel(panel, 2).drop("place"), "timestamp")
        == collect_records(sort_panel(panel))[:2]
    )


def test_panel_is_unaffected_by_partitioning_duplicates_and_other_symbols(
    spark, odd_data
):
    source = MarketData(spark, odd_data)
    readings = source.readings()
    grid = resolve_grid(source.readings())
    full_panel = build_panel(readings, source.universe(), grid)
    duplicated_df = readings.unionByName(readings).repartition(5)
    subset_panel = build_panel(
        duplicated_df,
        source.universe().filter("symbol > 'C'"),
        grid,
        in_symbol_ranges=True,
    )
    assert_same_rows(subset_panel, full_panel.filter("symbol > 'C'"))


def test_forward_return_equals_next_hour_return(spark, odd_data):
    panel = (
        MarketData(spark, odd_data).panel().withColumn("next_ret", lead_hours("ret_1h"))
    )
    assert panel.filter("NOT fwd_ret_1h <=> next_ret").isEmpty()


def test_missing_feed_table_yields_null_column(spark, tmp_path):
    write_rows(tmp_path / "klines.parquet", "klines", [make_candle("A", 0)])
    (tmp_path / "symbols.txt").write_text("A")
    panel = MarketData(spark, tmp_path).panel(*PANEL_INPUTS)
    assert values(panel, "open_interest") == [None] * 23


def test_unknown_column_raises_value_error(six_hours):
    with pytest.raises(ValueError, match="closing"):
        six_hours.readings("closing")
