"""Tests for contract specifications and symbol metadata."""

import json

import pytest

from hourgrid import Grid, schemas
from hourgrid.operators.symbols import (
    build_symbol_metadata,
    listed_before,
    build_spec_history,
    join_contract_terms,
)
from hourgrid.sources.specs import (
    parse_contract_specs,
    get_latest_specs,
    parse_spec_entries,
)
from tests.support import timestamp_at, epoch_millis_at, collect_records, values

TIMESTAMP_COLUMNS = ["first_trade_time", "last_trade_time", "first_funding_time"]
ROWS_WITH_INACTIVE_SYMBOL = [(1, "AUSDT", True, 0.001), (2, "BUSDT", False, 0.002)]


def make_panel(spark, rows):
    schema = (
        "timestamp TIMESTAMP, symbol STRING, is_active BOOLEAN, funding_rate DOUBLE"
    )
    return spark.createDataFrame(
        [(timestamp_at(hour), *rest) for hour, *rest in rows], schema
    )


def make_exchange_info_df(spark, *bodies, hours=None):
    hours = hours or range(len(bodies))
    rows = [
        (index, timestamp_at(hour), 200, body)
        for index, (hour, body) in enumerate(zip(hours, bodies))
    ]
    return spark.createDataFrame(rows, schemas.EXCHANGE_INFO)


def make_response_body(*entries):
    return json.dumps({"symbols": entries})


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], {}),
        ([(1, "AUSDT", False, 0.1), (2, "BUSDT", None, 0.2)], {}),
        (
            ROWS_WITH_INACTIVE_SYMBOL,
            {"AUSDT": [timestamp_at(1), timestamp_at(1), timestamp_at(1)]},
        ),
        (
            [(2, "AUSDT", True, None), (5, "AUSDT", False, None)],
            {"AUSDT": [timestamp_at(2), timestamp_at(2), None]},
        ),
        (
            [
                (1, "AUSDT", False, 0.1),
                (3, "AUSDT", True, 0.1),
                (4, "AUSDT", True, None),
            ],
            {"AUSDT": [timestamp_at(3), timestamp_at(4), timestamp_at(1)]},
        ),
    ],
)
def test_metadata_marks_traded_symbols_delisted_without_universe_or_specs(
    spark, rows, expected
):
    metadata_df = build_symbol_metadata(make_panel(spark, rows))
    assert metadata_df.columns == schemas.SYMBOL_TABLE.names
    actual = collect_records(metadata_df)
    assert {
        row["symbol"]: [row[name] for name in TIMESTAMP_COLUMNS] for row in actual
    } == expected
    for row in actual:
        assert (row["status"], row["base_asset"], row["tick_size"]) == (
            "DELISTED",
            "A",
            None,
        )
        assert (row["listing_time"], row["delivery_time"]) == (
            row["first_trade_time"],
            row["last_trade_time"],
        )


def test_metadata_has_one_row_per_universe_symbol_and_preserves_spec_nulls(spark):
    universe_df = spark.createDataFrame(
        [("AUSDT",), ("BUSDT",), ("USDTxUSDT",)], "symbol STRING"
    )
    specs_df = parse_contract_specs(
        make_exchange_info_df(
            spark,
            make_response_body(
                {"symbol": "AUSDT", "onboardDate": 0}, {"symbol": "OTHER"}
            ),
        )
    )
    metadata_df = build_symbol_metadata(
        make_panel(spark, ROWS_WITH_INACTIVE_SYMBOL), specs_df, universe_df
    )
    spec_row, inactive_row, unknown_row = collect_records(metadata_df, "symbol")
    assert (
        spec_row["status"],
        spec_row["listing_time"],
        spec_row["first_trade_time"],
    ) == (None, None, timestamp_at(1))
    assert [inactive_row[name] for name in TIMESTAMP_COLUMNS] == [None, None, None]
    assert unknown_row["base_asset"] == "x"


def test_parse_specs_ignores_malformed_json_and_mistyped_values(spark):
    valid_body = make_response_body({"symbol": "GOOD"})
    # Synthetic response bodies, intentionally malformed.
    malformed_bodies = [
        f'{make_response_body({"symbol": "BAD"})}{suffix}'
        for suffix in (',"x":1', ",1", ',"x"]', "]", " {}")
    ]
    mistyped_bodies = [
        json.dumps(make_response_body({"symbol": "BAD"})),
        make_response_body(json.dumps({"symbol": "BAD"}), {"symbol": 5}, 7, None),
    ]
    price_filter_json = json.dumps({"filterType": "PRICE_FILTER", "tickSize": "1"})
    mistyped_fields_body = make_response_body(
        {
            "symbol": "_O\\",
            "status": {"a": 1},
            "baseAsset": '{"a":1}',
            "quoteAsset": 5,
            "filters": [price_filter_json],
        }
    )
    specs_df = parse_contract_specs(
        make_exchange_info_df(
            spark,
            f" {valid_body}\n",
            *malformed_bodies,
            *mistyped_bodies,
            mistyped_fields_body,
        )
    )
    actual = (
        specs_df.select("symbol", "status", "base_asset", "quote_asset", "tick_size")
        .orderBy("symbol")
        .collect()
    )
    assert actual == [
        ("GOOD", None, None, None, None),
        ("_O\\", None, '{"a":1}', None, None),
    ]


def test_contract_terms_apply_from_first_full_hour_and_preserve_nulls(spark):
    status_by_hour = {
        -99: "OLDER",
        -5: "OLD",
        2: "SHARP",
        2.0000001: "BRIEF",
        2.5: None,
        4 + 1e-9: "LAST",
    }
    other_entries = [{"symbol": "B"}]
    bodies = [
        make_response_body(
            {"symbol": "A", "status": status}, *other_entries * (hour > 0)
        )
        for hour, status in status_by_hour.items()
    ]
    history_df = build_spec_history(
        get_latest_specs(
            parse_spec_entries(
                make_exchange_info_df(spark, *bodies, hours=list(status_by_hour))
            ),
            "fetched_at",
        )
    )
    panel_df = make_panel(
        spark, [(hour, symbol, True, None) for symbol in "AB" for hour in range(6)]
    )
    joined_df = join_contract_terms(panel_df, history_df, Grid(timestamp_at(0).date()))
    assert values(joined_df, "status")[:6] == [
        "OLD",
        "OLD",
        "SHARP",
        None,
        None,
        "LAST",
    ]
    assert values(joined_df, "spec_version") == [
        2,
        2,
        3,
        5,
        5,
        6,
        None,
        None,
        1,
        1,
        1,
        1,
    ]


def test_parse_specs_pivots_filters_and_keeps_last_of_each_type(spark):
    def make_entry(symbol, *filters):
        return {
            "symbol": symbol,
            "filters": [
                {"filterType": filter_type, **fields} for filter_type, fields in filters
            ],
        }

    body = make_response_body(
        make_entry(
            "A",
            ("PRICE_FILTER", {"tickSize": "1"}),
            ("PRICE_FILTER", {"tickSize": "1e-8"}),
            ("MIN_NOTIONAL", {}),
        ),
        make_entry(
            "B",
            ("PRICE_FILTER", {"tickSize": "1"}),
            ("PRICE_FILTER", {}),
            ("MIN_NOTIONAL", {"notional": None}),
        ),
        make_entry(
            "C",
            ("PRICE_FILTER", {"tickSize": "NaN"}),
            ("MIN_NOTIONAL", {"notional": 5}),
        ),
        {"symbol": "D", "filters": "none", "status": "TRADING"},
    )
    specs_df = parse_contract_specs(make_exchange_info_df(spark, body))
    assert values(specs_df, "tick_size") == [1e-8, None, None, None]
    assert values(specs_df, "min_notional") == [0, None, 5, None]
    assert values(specs_df, "status") == [None, None, None, "TRADING"]


def test_parse_specs_drops_invalid_bodies_and_entries(spark):
    valid_body = make_response_body({"symbol": "BAD"})
    # Synthetic response bodies, intentionally malformed.
    bodies = [
        None,
        "",
        "null",
        '{"code": 0, "msg": "no"}',
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
    ]
    bodies += [f"[{valid_body}]", '{"symbols": {"symbol": "BAD"}}']
    bodies.append(
        make_response_body(7, None, {}, [{"symbol": "BAD"}], {"symbol": "GOOD"})
    )
    assert values(
        parse_contract_specs(make_exchange_info_df(spark, *bodies)), "symbol"
    ) == ["GOOD"]


def test_parse_specs_converts_delivery_dates_and_nulls_invalid_values(spark):
    dates = [0, None, "soon", 2**62, epoch_millis_at(1), 4102444800000]
    body = make_response_body(
        *(
            {"symbol": str(index), "deliveryDate": date}
            for index, date in enumerate(dates)
        )
    )
    expected = [
        None,
        None,
        None,
        None,
        timestamp_at(1),
        timestamp_at(0).replace(year=2100),
    ]
    assert (
        values(
            parse_contract_specs(make_exchange_info_df(spark, body)), "delivery_time"
        )
        == expected
    )


def test_spec_versions_span_days_and_reverted_values_start_new_version(spark):
    status_by_hour = {0: "A", 1: "A", 30: "A", 31: None, 50: None, 80: "A", 81: "B"}
    bodies = [
        make_response_body({"symbol": "X", "status": status})
        for status in status_by_hour.values()
    ]
    history_df = build_spec_history(
        get_latest_specs(
            parse_spec_entries(
                make_exchange_info_df(spark, *bodies, hours=status_by_hour)
            ),
            "fetched_at",
        )
    )
    versions = collect_records(
        history_df.select("version", "status", "valid_to", "observations"), "version"
    )
    assert [tuple(row.values()) for row in versions] == [
        (1, "A", timestamp_at(31), 3),
        (2, None, timestamp_at(80), 2),
        (3, "A", timestamp_at(81), 1),
        (4, "B", None, 1),
    ]


def test_listing_must_be_strictly_before_cutoff(spark):
    panel_df = make_panel(spark, ROWS_WITH_INACTIVE_SYMBOL)
    metadata_df = build_symbol_metadata(panel_df, universe=panel_df.select("symbol"))
    assert values(listed_before(panel_df, metadata_df, timestamp_at(9)), "symbol") == [
        "AUSDT"
    ]
    assert listed_before(panel_df, metadata_df, timestamp_at(1)).isEmpty()
