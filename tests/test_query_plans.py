"""Tests that physical plans scale: few shuffles, pruned scans, and no unexpected single-partition stages."""

import re

import pytest

from hourgrid import MarketData, build_from_archives, build_from_tables
from hourgrid.feeds import FEEDS
from hourgrid.operators import selection, studies
from hourgrid.plans import build
from hourgrid.queries.definitions import get_all_queries
from hourgrid.sources import market_data
from hourgrid.sources.archives import (
    exclude_failed_files,
    decode_archives,
    get_failed_files,
    deduplicate_within_files,
)
from hourgrid.storage.table import Table
from tests.market import make_zip
from tests.support import (
    assert_same_rows,
    timestamp_at,
    epoch_millis_at,
    run_sql_file,
    setting,
    values,
)

QUERIES = get_all_queries()

# With broadcast joins disabled, a panel needs three shuffles: records by hour, hourly rows by symbol, and the
# universe by symbol. Zip archives need one more to repartition the files before decoding.
EXPECTED_SHUFFLE_COUNTS = {
    "clean_candles": 1,
    "ingest_kline_archives": 2,
    "scan_archive_lines": 1,
    "momentum_funding_factors": 3,
    "sma_crossover_returns": 3,
    "sma_total_returns": 3,
    "sma_parameter_sweep": 3,
    "rolling_risk_factors": 3,
    "vwap_deviation_factor": 3,
    "point_in_time_values": 3,
    "sparse_funding_panel": 3,
    "resample_bars": 3,
    "gap_report": 3,
    "fill_staleness": 3,
    "price_spike_outliers": 3,
    "max_drawdowns": 3,
    "funding_carry": 3,
    "ewma_volatility": 3,
    "volatility_model_fit": 3,
    "bootstrap_return_interval": 3,
    "funding_rank_positions": 4,
    "momentum_quintile_returns": 4,
    "hourly_factor_premia": 4,
    "funding_long_short_returns": 5,
    "realistic_long_short_returns": 5,
    "market_index": 5,
    "strategy_performance": 5,
    "long_short_cost_sweep": 5,
    "factor_rank_correlation": 5,
}
PYTHON_UDF_QUERIES = {
    "ingest_kline_archives",
    "scan_archive_lines",
    "ewma_volatility",
    "volatility_model_fit",
    "bootstrap_return_interval",
}
HOURLY_AGGREGATE_QUERIES = {
    "funding_long_short_returns",
    "realistic_long_short_returns",
    "market_index",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with (
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            setting(spark, "spark.sql.maxMetadataStringLength", "999"),
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_expected_shuffles_and_operators(spark, tiny_data, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny_data))
    assert plan.count("- Exchange ") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|Broadcast|BatchEvalPython", plan)
    assert bool(re.search("Arrow|Pandas", plan)) == (name in PYTHON_UDF_QUERIES)
    assert ("SinglePartition" in plan) == (name in HOURLY_AGGREGATE_QUERIES)


def test_records_are_partially_aggregated_before_first_shuffle(
    spark, tiny_data, plan_of
):
    plan = plan_of(MarketData(spark, tiny_data).panel("open_interest"))
    assert re.search(
        r"Exchange hashpartitioning\(symbol#\d+, timestamp#\d+, \d+\).*\n.*Aggregate.*partial_max",
        plan,
    )


def test_grid_and_derived_columns_use_one_window_operator_each(
    spark, tiny_data, plan_of
):
    assert (
        plan_of(MarketData(spark, tiny_data).panel("mark_price")).count("- Window ")
        == 2
    )


@pytest.mark.parametrize("symbols", [1000, 6000])
def test_ranking_partition_size_stays_bounded_as_panel_grows(spark, plan_of, symbols):
    row_count = symbols * 50_000
    panel = spark.range(row_count).selectExpr(
        f"string(id % {symbols}) AS symbol",
        f"timestamp_seconds(3600 * (id DIV {symbols})) AS timestamp",
        "true AS is_active",
        "double(id) AS close",
        "sin(id) AS factor",
    )
    plan = plan_of(studies.factor_rank_correlation(panel, ["factor"]))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(timestamp#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert row_count / int(num_partitions) <= 250_000


def test_panel_row_count_matches_built_panel(spark, odd_data):
    source = MarketData(spark, odd_data)
    assert source.panel_row_count() == source.panel().count() > 0


def test_archive_decoding_codegen_stays_under_jit_method_size_limit(
    spark, tiny_data, capsys
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        decoded_df = decode_archives(MarketData(spark, tiny_data).archives())
        for df in (decoded_df, get_failed_files(decoded_df)):
            df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scans_prune_unused_feeds_and_columns(spark, tiny_data, plan_of):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(QUERIES["sma_total_returns"](spark, tiny_data)),
    )
    assert [re.sub(r":\w+", "", scan) for scan in scans] == [
        "symbol,path,line_no,open_time,close,volume",
        "body",
    ]


def test_since_filter_is_pushed_down(spark, tiny_data, plan_of):
    plan = plan_of(MarketData(spark, tiny_data).readings(since=timestamp_at(48)))
    assert re.findall(r"GreaterThanOrEqual\((\w+),", plan) == [
        "open_time",
        "calc_time",
        "open_time",
        "create_time",
    ]


def test_snapshot_read_uses_pruning_and_predicate_pushdown(
    spark, tiny_data, tmp_path, plan_of
):
    snapshot = build_from_tables(MarketData(spark, tiny_data), str(tmp_path))
    plan = plan_of(
        snapshot.read("2022-01-03", "2022-01-04", ["A", "B"]).select("close")
    )
    assert re.search(r"PartitionFilters: \[.*year#\d+ >= 2022.*year#\d+ <= 2022", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThanOrEqual\(timestamp.*In\(symbol",
        plan,
    )
    assert "ReadSchema: struct<timestamp:timestamp,close:double,symbol:string>" in plan


def test_build_pushes_down_symbol_limit_and_end_date(
    spark, tiny_data, output, plan_of, monkeypatch
):
    monkeypatch.setattr(build, "build_snapshot", lambda readings, *_: readings)
    plan = plan_of(
        build_from_tables(
            MarketData(spark, tiny_data), output, "2022-01-05", max_symbols=2
        )
    )
    *feed_scans, candle_existence_scan = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(symbol.*)>", plan
    )
    assert len(feed_scans) == len(FEEDS)
    for feed, (pushed_filters, _) in zip(FEEDS, feed_scans):
        assert (
            "In(symbol" in pushed_filters
            and f"LessThan({feed.time_field}" in pushed_filters
        )
    assert (
        "In(symbol" in candle_existence_scan[0]
        and candle_existence_scan[1] == "symbol:string,open_time:bigint"
    )


def test_build_with_max_symbols_skips_archives_of_excluded_symbols(
    spark, tmp_path, output
):
    for symbol in ("A+É", "B"):
        (tmp_path / "klines" / symbol).mkdir(parents=True)
        (tmp_path / "klines" / symbol / "1.zip").write_bytes(
            make_zip(f"{epoch_millis_at(0)},1,1,1,1,1")
        )
    # Write an invalid checksum file so that any attempt to read B's archive fails.
    (tmp_path / "klines" / "B" / ".1.zip.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    (tmp_path / "symbols.txt").write_text("A+É B", encoding="utf-8")
    source = MarketData(spark, tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        source.archives().collect()
    assert set(
        values(
            build_from_archives(source, output, "2022-01-01", max_symbols=1).read(),
            "symbol",
        )
    ) == {"A+É"}
    assert Table(spark, f"{output}/failed_files").read().isEmpty()


def test_archive_records_are_partially_aggregated_before_shuffle(
    spark, tiny_data, plan_of, monkeypatch
):
    monkeypatch.setattr(market_data, "_ROW_GROUP_BYTES", 1)
    hourly_df = deduplicate_within_files(
        decode_archives(MarketData(spark, tiny_data).archives())
    )
    assert plan_of(hourly_df).count("Exchange") == 1
    plan = plan_of(exclude_failed_files(hourly_df, get_failed_files(hourly_df)))
    pre_shuffle_nodes = re.findall(
        r"Exchange.*\n(.*)\n(?:(?!.*Exchange).*\n)*?.*MapInArrow", plan
    )
    assert len(pre_shuffle_nodes) == 3 and all(
        "partial_max" in node for node in pre_shuffle_nodes
    )


def test_exceeding_broadcast_key_limit_changes_plan_but_not_results(
    spark, odd_data, plan_of, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 1)
    df = QUERIES["listed_before_panel"](spark, odd_data)
    assert "Broadcast" not in plan_of(df)
    assert_same_rows(df, run_sql_file("listed_before_panel", odd_data))
    assert_same_rows(
        QUERIES["refresh_late_files"](spark, odd_data),
        run_sql_file("refresh_late_files", odd_data),
    )
