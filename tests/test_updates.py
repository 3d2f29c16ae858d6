"""Tests that incremental updates detect all input changes, match a full rebuild and minimize writes."""

import os
import random
from pathlib import Path

import pytest

from hourgrid import (
    MarketData,
    build_from_archives,
    build_from_tables,
    load_metadata,
    load_panel,
    update_dataset,
)
from hourgrid.feeds import FUNDING
from hourgrid.plans.resume import ResumableBuild
from hourgrid.plans.update import extend_panel, refresh_panel
from hourgrid.storage import snapshots
from hourgrid.storage.snapshots import get_latest_snapshot
from hourgrid.storage.table import Table
from tests.market import make_candle, make_line, make_zip
from tests.support import (
    assert_same_rows,
    timestamp_at,
    epoch_millis_at,
    run_sql_file,
    setting,
    values,
)


def assert_matches_full_rebuild(output: str, source: MarketData):
    snapshot = get_latest_snapshot(source.spark, output)
    assert_same_rows(snapshot.read(), run_sql_file("build_hourly_panel", source.folder))
    assert_same_rows(
        load_metadata(source.spark, output),
        run_sql_file("build_symbol_metadata", source.folder),
    )
    assert_same_rows(
        snapshot.companion("findings").read(),
        run_sql_file("publish_validated_panel", source.folder),
    )


def test_refresh_picks_up_late_arriving_rows(market, output):
    candles = [make_candle(symbol, hour) for symbol in "AB" for hour in range(5)]
    build_from_tables(market("A B", klines=candles), output)
    source = market(
        "A B",
        klines=[
            *candles,
            make_candle("B", 2, 50.0, line_no=999, fetched_at=timestamp_at(0)),
            make_candle("B", 12),
        ],
    )
    assert values(refresh_panel(source, output), "action") == ["reused", "rebuilt"]
    assert_matches_full_rebuild(output, source)


def test_extending_panel_backfills_partial_day(spark, market, output):
    candles = [make_candle("A", hour, 1.0 + hour) for hour in range(40)]
    build_from_tables(
        market("A B", klines=[*candles[:12], make_candle("B", 0, volume=0.0)]), output
    )
    source = market(
        "A B", klines=[*candles, make_candle("B", 0, volume=0.0), make_candle("B", 30)]
    )

    report_df = update_dataset(source, output)

    assert (
        values(report_df, "changed_rows"),
        values(report_df, "metadata_changed"),
    ) == ([36, 24], [True, True])
    assert_matches_full_rebuild(output, source)
    extended_snapshot = get_latest_snapshot(spark, output)
    assert values(refresh_panel(source, output), "action") == ["reused", "reused"]
    assert get_latest_snapshot(spark, output) == extended_snapshot


def test_detects_new_and_replaced_archives_regardless_of_mtime(spark, tmp_path, output):
    def write_archive(symbol, filename, hour, close):
        archive_path = tmp_path / "raw" / "klines" / symbol / filename
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        archive_path.write_bytes(
            make_zip(f"{epoch_millis_at(hour)},{close},{close},{close},{close},1")
        )
        os.utime(archive_path, (1e9, 1e9))

    def read_close_prices(panel_dir):
        return values(load_panel(spark, panel_dir).filter("close IS NOT NULL"), "close")

    for symbol in "ABC":
        write_archive(symbol, "1.zip", 0, 1)
    (tmp_path / "raw" / "symbols.txt").write_text("A B C")
    source = MarketData(spark, tmp_path / "raw")
    resumed_output = str(tmp_path / "resumed")
    build_from_archives(source, output)
    ResumableBuild(source, resumed_output, waves=1).store_next_wave()
    write_archive("A", "2.zip", 1, 5)
    write_archive("B", "1.zip", 0, 9)

    assert values(refresh_panel(source, output), "action") == [
        "rebuilt",
        "rebuilt",
        "reused",
    ]
    resumed_build = ResumableBuild(source, resumed_output, waves=1)
    resumed_build.run()
    assert (
        read_close_prices(output),
        read_close_prices(resumed_output),
        resumed_build.reused_count,
    ) == ([1, 5, 9, 1], [1, 5, 9, 1], 1)


def test_update_matches_full_rebuild_after_random_inserts_and_deletes(market, output):
    rng = random.Random(3)
    symbols = [f"S{index}" for index in range(40)]
    hours_by_symbol = {symbol: rng.sample(range(-3, 190), 6) for symbol in symbols}
    candles = [
        make_candle(s, hour, 9.0 + hour, rng.choice([0.0, 1.0]))
        for s in symbols
        for hour in hours_by_symbol[s][:4]
    ]
    rates = [
        make_line(FUNDING, s, hour, last_funding_rate=hour / 1e4)
        for s in symbols
        for hour in hours_by_symbol[s][4:]
    ]

    def sample_rows(rows, cutoff_hour):
        return [
            row
            for row in rows
            if row["fetched_at"] <= timestamp_at(cutoff_hour) and rng.random() < 0.8
        ]

    for cutoff_hour in (110, 160, 191):
        universe = " ".join(rng.sample(symbols, 37))
        source = market(
            universe,
            klines=[*sample_rows(candles, cutoff_hour), make_candle("X", cutoff_hour)],
            funding_rates=sample_rows(rates, cutoff_hour),
        )
        extend_panel(source, output)
        assert_matches_full_rebuild(output, source)


def test_update_writes_only_changed_files(spark, market, output, monkeypatch):
    symbols, cutoff_hour = "ABCDEFGH", 24 * 380
    candles = [
        make_candle(symbol, hour)
        for symbol in symbols
        for hour in (5, cutoff_hour, cutoff_hour + 24 * 7)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        initial_snapshot = build_from_tables(
            market(" ".join(symbols), klines=candles),
            output,
            timestamp_at(cutoff_hour).date(),
        )
    first_year_files = {
        file for file in initial_snapshot.files() if "year=2022" in file
    }
    monkeypatch.delattr(snapshots, "universe_identity")

    extend_panel(market(" ".join(symbols), klines=candles), output)

    extended_snapshot = get_latest_snapshot(spark, output)
    assert [
        partition_dir.name
        for partition_dir in Path(extended_snapshot.folder).glob("year=*")
    ] == ["year=2023"]
    assert (
        set(extended_snapshot.inherited) == first_year_files
        and len(first_year_files) > 1
    )
    assert initial_snapshot.read().count() == 8 * initial_snapshot.recipe.grid.hours
    assert (
        initial_snapshot.folder
        not in Table(spark, str(Path(initial_snapshot.folder).parent)).unused_folders()
    )
    assert (
        extended_snapshot.manifest().first().universe_hash
        == initial_snapshot.manifest().first().universe_hash
    )
    assert not [
        file
        for file in extended_snapshot.read("2023-01-01").inputFiles()
        if "year=2022" in file
    ]

    corrected_source = market(
        " ".join(symbols), klines=[*candles, make_candle("C", 5, 7.0, line_no=999)]
    )
    assert values(extend_panel(corrected_source, output), "timestamp") == [
        timestamp_at(5)
    ]
    assert (
        len(
            set(extended_snapshot.files())
            - set(get_latest_snapshot(spark, output).inherited)
        )
        == 1
    )
    assert_matches_full_rebuild(output, corrected_source)


def test_update_succeeds_when_symbol_metadata_build_fails(
    spark, market, output, caplog
):
    source = market("A", klines=[make_candle("A", 0)])
    Path(source.folder, "exchange_info.parquet").write_text(
        "made-up bytes that are no Parquet file"
    )
    assert (
        extend_panel(source, output).count() == load_panel(spark, output).count() == 23
    )
    assert "symbol table could not be built" in caplog.text
    with pytest.raises(FileNotFoundError):
        load_metadata(spark, output)
