"""Tests for data quality reports with no reference SQL, or with code paths that small datasets do not exercise."""

import bisect
import math
import random

import pytest
from pyspark.sql.functions import col, when

from hourgrid import Grid, MarketData
from hourgrid.feeds import PANEL_INPUTS
from hourgrid.operators.distributions import describe, compute_exact_quantiles
from hourgrid.operators.feed_checks import (
    estimate_feed_coverage,
    integrity_report,
    repair_candles,
)
from hourgrid.operators.hourly import clean_candles, flag_ohlc_violations
from hourgrid.operators.panel_checks import (
    compare_fingerprints,
    compute_fingerprints,
    check_panel_integrity,
)
from hourgrid.queries import quality
from hourgrid.schemas import OHLCV
from hourgrid.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_records,
    run_sql_file,
    setting,
    to_pandas,
)


def test_quartile_index_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (3, None), (4, None), (None, None)], "x INT, y DOUBLE"
    )
    x_stats, y_stats = collect_records(describe(df, ["x", "y"]), "column_name")
    assert [
        x_stats[name] for name in ("value_count", "null_count", "p25", "p50", "p75")
    ] == [4, 1, 2, 3, 3]
    assert list(y_stats.values()) == ["y", 0, 5] + [None] * 7


@pytest.mark.parametrize("max_sorted", [0, 200_000])
def test_quantiles_are_exact_regardless_of_pass_count(spark, max_sorted):
    rng = random.Random(5)
    probabilities = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    columns = {
        "wide": [
            rng.choice([-1, 1]) * rng.lognormvariate(0, 30) for _ in range(40_000)
        ],
        "tied": [
            rng.choice([1e-4, 1e-4, 0.0, rng.gauss(0, 1e-3), None])
            for _ in range(40_000)
        ],
        "rising": [float(i) for i in range(40_000)],
        "single": [7.0] + [None] * 39_999,
    }
    df = spark.createDataFrame(
        list(zip(*columns.values())), ", ".join(f"{name} DOUBLE" for name in columns)
    )
    actual = compute_exact_quantiles(
        materialize(df, "numbers"), list(columns), probabilities, max_sorted
    ).collect()
    expected = []
    for name, column_values in columns.items():
        sorted_values = sorted(value for value in column_values if value is not None)
        expected += [
            (name, q, sorted_values[math.floor((len(sorted_values) - 1) * q + 0.5)])
            for q in probabilities
        ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    active_pdf = to_pandas(run_sql_file("build_hourly_panel", any_data)).query(
        "is_active"
    )
    groups = dict(
        list(active_pdf.groupby(active_pdf.timestamp.dt.strftime("%Y-%m")))
    ) | {"*": active_pdf}
    actual = collect_records(quality.approx_column_quantiles(spark, any_data))
    assert len(actual) == 4 * 5 * len(groups)
    for row in actual:
        sorted_values = sorted(groups[row["month"]][row["column_name"]].dropna())
        min_rank = bisect.bisect_left(sorted_values, row["estimate"]) + 1
        max_rank = bisect.bisect_right(sorted_values, row["estimate"])
        tolerance = 0.001 * len(sorted_values) + 1
        assert row["value_count"] == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(sorted_values) * row["percent"] / 100
            <= max_rank + tolerance
        )


def test_approx_coverage_is_close_to_exact_counts(spark, any_data):
    exact_rows = sorted(
        run_sql_file("exact_feed_coverage", any_data).to_pylist(),
        key=lambda row: (row["feed"], row["month"]),
    )
    for row, expected in zip(
        collect_records(quality.approx_feed_coverage(spark, any_data), "feed", "month"),
        exact_rows,
        strict=True,
    ):
        assert (row["feed"], row["month"], row["row_count"]) == (
            expected["feed"],
            expected["month"],
            expected["row_count"],
        )
        assert row["approx_symbols"] == expected["symbols"]
        assert row["approx_symbol_hours"] == pytest.approx(
            expected["symbol_hours"], rel=0.05
        )


def test_duplicate_rows_do_not_change_coverage_estimates(spark, odd_data):
    readings = MarketData(spark, odd_data).readings()
    duplicated_df = readings.union(readings).repartition(7)
    base_coverage, duplicated_coverage = (
        estimate_feed_coverage(df, sketch_bits=8) for df in (readings, duplicated_df)
    )
    assert_same_rows(
        duplicated_coverage, base_coverage.withColumn("row_count", 2 * col("row_count"))
    )


def test_integrity_report_checks_order_across_file_blocks(spark, odd_data):
    report = integrity_report(MarketData(spark, odd_data).readings(), block_lines=100)
    assert_same_rows(report, run_sql_file("integrity_report", odd_data))


def test_repair_candles_is_idempotent(spark, odd_data):
    repaired_df = repair_candles(
        clean_candles(MarketData(spark, odd_data).readings(*OHLCV))
    )
    assert (
        repair_candles(
            flag_ohlc_violations(repaired_df.where("action != 'quarantined'"))
        )
        .where("action != 'kept'")
        .isEmpty()
    )


def test_integrity_check_detects_missing_duplicate_and_off_grid_rows_and_split_spans(
    spark,
):
    full_day = [(hour, True) for hour in range(23)]
    hours_by_symbol = {
        "doubled": full_day + full_day[:1],
        "lost": full_day[1:],
        "sound": full_day,
        "split": [*full_day[:5], (5, False), *full_day[6:]],
    }
    hours_by_symbol["stray"] = [*full_day, (0.5, True), (23, True)]
    rows = [
        (symbol, timestamp_at(hour), active, 1.0, -1.0)
        for symbol, hours in hours_by_symbol.items()
        for hour, active in hours
    ]
    panel = spark.createDataFrame(
        rows, ["symbol", "timestamp", "is_active", "volume", "open_interest"]
    )
    report = check_panel_integrity(panel, Grid(timestamp_at(0).date()))
    assert sorted(
        report.select(
            "symbol", "missing_hours", "extra_rows", "active_spans", "is_sound"
        ).collect()
    ) == [
        ("doubled", 0, 1, 1, False),
        ("lost", 1, 0, 1, False),
        ("sound", 0, 0, 1, True),
        ("split", 0, 0, 2, False),
        ("stray", 0, 2, 1, False),
    ]


def test_fingerprint_counts_match_panel(spark, tiny_data):
    panel = to_pandas(run_sql_file("build_hourly_panel", tiny_data))
    expected = [
        (symbol, month, len(group), group.data_quality.count(), group.is_active.sum())
        for (symbol, month), group in panel.groupby(
            ["symbol", panel.timestamp.dt.strftime("%Y-%m")]
        )
    ]
    assert (
        sorted(
            map(
                tuple,
                quality.snapshot_fingerprints(spark, tiny_data)
                .drop("fingerprint")
                .collect(),
            )
        )
        == expected
    )


def test_fingerprints_detect_all_change_types_without_false_positives(spark, odd_data):
    panel = materialize(MarketData(spark, odd_data).panel(*PANEL_INPUTS), "panel")
    stored_fingerprints = materialize(compute_fingerprints(panel), "fingerprints")

    def is_target_row(symbol):
        return (col("symbol") == symbol) & (col("timestamp") == timestamp_at(3))

    def override_value(symbol, column, value):
        return when(is_target_row(symbol), value).otherwise(col(column))

    modified_df = panel.withColumns(
        {
            "close": override_value("AUSDT", "close", col("close") * (1 + 2**-52)),
            "volume": override_value("OLDUSDT", "volume", 0.0),
            "mark_price": override_value("BUSDT", "mark_price", col("open_interest")),
            "open_interest": override_value(
                "BUSDT", "open_interest", col("mark_price")
            ),
        }
    )
    modified_df = (
        modified_df.where(~is_target_row("GONEUSDT"))
        .union(panel.where(is_target_row("DEADUSDT")))
        .repartition(3)
    )
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        actual = (
            compare_fingerprints(stored_fingerprints, compute_fingerprints(modified_df))
            .select("symbol", "month", "difference")
            .collect()
        )
    changed_symbols = ["AUSDT", "BUSDT", "DEADUSDT", "GONEUSDT", "OLDUSDT"]
    assert sorted(actual) == [
        (symbol, "2022-01", "changed") for symbol in changed_symbols
    ]
