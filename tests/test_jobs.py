"""Tests for batch job outputs, idempotency and failure recovery."""

import hashlib
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourgrid import (
    MarketData,
    build_from_archives,
    build_from_tables,
    load_metadata,
    load_panel,
    schemas,
)
from hourgrid.feeds import FUNDING
from hourgrid.plans import resume
from hourgrid.plans.candles import (
    get_candle_table,
    upsert_candle_archives,
    repair_and_quarantine,
)
from hourgrid.plans.publish import rebuild_symbol_table, record_findings
from hourgrid.plans.update import extend_panel, refresh_panel
from hourgrid.plans.verify import verify_snapshot
from hourgrid.queries import ingest, panel
from hourgrid.storage.snapshots import find_snapshot, get_latest_snapshot
from hourgrid.storage.table import Table
from tests.market import make_candle, make_line, make_zip
from tests.support import (
    assert_same_rows,
    timestamp_at,
    epoch_millis_at,
    collect_records,
    run_sql_file,
    values,
)

FAR_FUTURE = timestamp_at(24 * 365 * 200)


def assert_published_panel_matches_sql(output: str, source: MarketData):
    assert_same_rows(
        load_panel(source.spark, output),
        run_sql_file("build_hourly_panel", source.folder),
    )


def test_manifest_records_date_range_universe_and_schema(spark, tiny_data):
    symbols = sorted(run_sql_file("read_universe", tiny_data)["symbol"].to_pylist())
    cutoff = str(run_sql_file("latest_candle_day", tiny_data)["end_date"][0])
    (manifest,) = collect_records(panel.publish_snapshot_manifest(spark, tiny_data))
    assert not datetime.fromisoformat(manifest.pop("snapshot_date_time")).utcoffset()
    assert 0 <= manifest.pop("size_mb") < 1
    assert manifest == {
        "build_version": "1.10",
        "data_range": f"2022-01-01 → {cutoff}",
        "cutoff": cutoff,
        "symbols": len(symbols),
        "universe_hash": hashlib.sha256("".join(symbols).encode()).hexdigest()[:16],
        "rows": run_sql_file("build_hourly_panel", tiny_data).num_rows,
        "fields": schemas.PANEL.names,
        "loader_version": "1.0.0",
    }


def test_build_with_max_symbols_skips_symbol_without_candles_and_logs_violations(
    market, output, caplog
):
    source = market(
        "C B A", klines=[make_candle("B", 0, high=1.0), make_candle("C", 0)]
    )
    snapshot = build_from_tables(source, output, "2022-01-05", max_symbols=2)
    (manifest,) = collect_records(snapshot.manifest())
    assert (manifest["rows"], manifest["symbols"]) == (119, 2)
    assert manifest["universe_hash"] == hashlib.sha256(b"AB").hexdigest()[:16]
    assert "B: 1 high and 1 low violations" in caplog.text
    findings = snapshot.companion("findings").read().select("symbol", "check_name")
    assert sorted(findings.collect()) == [("B", "high"), ("B", "low")]


def test_log_limit_caps_logged_findings_but_not_totals(market, output, caplog):
    symbols = [f"S{i:03d}" for i in range(250)]
    snapshot = build_from_tables(
        market(
            " ".join(symbols), klines=[make_candle(s, 0, high=1.0) for s in symbols]
        ),
        output,
    )
    assert caplog.text.count("1 high and 1 low violations") == 250
    caplog.clear()
    record_findings(snapshot, log_limit=3)
    assert caplog.text.count("1 high and 1 low violations") == 3
    assert (
        "250 high, 250 low, 0 volume" in caplog.text
        and snapshot.companion("findings").path in caplog.text
    )
    assert snapshot.companion("findings").read().count() == 500


def test_detects_duplicate_and_out_of_order_timestamps(market, output):
    snapshot = build_from_tables(
        market("A B C", klines=[make_candle(symbol, 0) for symbol in "ABC"]), output
    )
    rows = snapshot.read().orderBy(*schemas.KEY_COLUMNS).toArrow()
    # Add a synthetic file that duplicates the first hour of A and has two out-of-order hours for a new symbol D.
    invalid_rows = (
        rows.take([0, 5, 4])
        .drop_columns("symbol")
        .append_column("symbol", [["A", "D", "D"]])
    )
    pq.write_table(invalid_rows, Path(snapshot.folder, "year=2022", "extra.parquet"))
    findings = record_findings(snapshot).companion("findings").read()
    assert (values(findings, "symbol"), values(findings, "check_name")) == (
        ["A", "D"],
        ["order", "order"],
    )


def test_build_with_max_symbols_uses_global_end_date_and_keeps_limit_on_update(
    spark, market, output
):
    source = market("A B", klines=[make_candle("A", 0), make_candle("B", 30)])
    assert build_from_tables(source, output, max_symbols=1).read().count() == 47
    assert set(values(extend_panel(source, output, "2022-01-03"), "symbol")) == {"A"}
    assert values(refresh_panel(source, output), "action") == ["reused"]
    assert verify_snapshot(get_latest_snapshot(spark, output), source).isEmpty()


@pytest.mark.parametrize("end_date", ["2022-02-30", "soon", "", 20220105])
def test_build_rejects_invalid_end_date(market, output, end_date):
    for build in (build_from_tables, build_from_archives):
        with pytest.raises(ValueError, match="is not a date"):
            build(market("A", klines=[make_candle("A", 0)]), output, end_date)
    assert not Path(output).exists()


def test_build_writes_nothing_without_candles(market, output):
    assert (
        build_from_tables(
            market(
                "A", klines=[make_candle("B", 0), make_candle("A", 0, open_time=None)]
            ),
            output,
        )
        is None
    )
    assert not Path(output).exists()


def test_symbol_table_failure_does_not_fail_build(spark, market, output, caplog):
    source = market(
        "A",
        feed_archives=[
            {
                "path": "klines/A/a.zip",
                "content": make_zip(f"{epoch_millis_at(0)},1,1,1,1,1"),
            }
        ],
    )
    Path(source.folder, "exchange_info.parquet").write_text(
        "made-up bytes that are no Parquet file"
    )
    assert build_from_archives(source, output).read().count() == 23
    assert "symbol table could not be built" in caplog.text


def test_unreadable_snapshot_leaves_symbol_table_unchanged(spark, market, output):
    with pytest.raises(FileNotFoundError):
        rebuild_symbol_table(spark, output)
    snapshot = build_from_tables(market("A", klines=[make_candle("A", 0)]), output)
    rebuild_symbol_table(spark, output)
    for file in Path(snapshot.folder).rglob("*.parquet"):
        file.write_text("made-up bytes that are no Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        rebuild_symbol_table(spark, output)
    assert values(load_metadata(spark, output), "symbol") == ["A"]


class TestResume:
    CANDLES = [
        make_candle(symbol, hour, 1.0 + hour)
        for symbol in "ABCDEFGHIJKL"
        for hour in range(30)
    ]

    def test_restart_builds_only_missing_or_corrupt_symbols(
        self, spark, market, output
    ):
        source = market(" ".join("ABCDEFGHIJKL"), klines=self.CANDLES)
        interrupted_build = resume.ResumableBuild(source, output, waves=3)
        corrupt_dir = interrupted_build.store_next_wave()
        intact_dir = interrupted_build.store_next_wave()
        assert interrupted_build.pending_waves and find_snapshot(spark, output) is None
        for file in Path(corrupt_dir).glob("*.parquet"):
            file.write_bytes(file.read_bytes()[:100])

        resumed_build = resume.ResumableBuild(source, output, waves=1)
        assert (
            resumed_build.reused_count
            == spark.read.parquet(intact_dir).select("symbol").distinct().count()
        )
        resumed_build.run()
        assert_published_panel_matches_sql(output, source)

        cached_build = resume.ResumableBuild(source, output)
        assert (cached_build.reused_count, cached_build.pending_waves) == (12, [])
        cached_build.run()
        assert_published_panel_matches_sql(output, source)

    def test_symbol_cache_invalidation(self, market, output):
        def get_pending_symbols(source, **options):
            plan = resume.ResumableBuild(source, output, **options).plan
            return "".join(values(plan.filter("wave IS NOT NULL"), "symbol"))

        candles = [*self.CANDLES, make_candle("Z", 0, open=None)]
        source = market("A B Z", klines=candles)
        resume.ResumableBuild(source, output, waves=1).run()
        assert_published_panel_matches_sql(output, source)

        assert get_pending_symbols(source) == "Z"
        assert get_pending_symbols(market("A B C", klines=candles)) == "C"
        new_rate = make_line(FUNDING, "B", 0, last_funding_rate=0.1)
        assert (
            get_pending_symbols(market("A B", klines=candles, funding_rates=[new_rate]))
            == "B"
        )
        assert get_pending_symbols(source, end_date="2022-01-01") == "ABZ"
        assert get_pending_symbols(source, version="2.0") == "ABZ"

        upgraded_build = resume.ResumableBuild(source, output, waves=1, version="2.0")
        assert [
            upgraded_build.store_next_wave()
        ] == upgraded_build.cache.current().folders


@pytest.mark.parametrize("carried", [("funding_rate",), ()])
def test_extend_matches_full_build_and_is_idempotent(
    spark, market, output, tmp_path, carried
):
    symbols = "IDLE_THEN_TRADING DEAD STEADY NEW"
    candles = [
        make_candle("IDLE_THEN_TRADING", 3),
        make_candle("IDLE_THEN_TRADING", 23),
    ]
    candles += [make_candle("DEAD", 2), make_candle("DEAD", 30, volume=0.0)]
    candles += [make_candle("STEADY", hour, 1.0 + hour) for hour in range(60)]
    rates = [
        make_line(FUNDING, symbol, hour, last_funding_rate=hour / 1e4)
        for symbol in ("STEADY", "NEW")
        for hour in (1, 22, 23)
    ]
    initial_source = market(symbols, klines=candles, funding_rates=rates)
    initial_snapshot = build_from_tables(
        initial_source, output, "2022-01-01", carried=carried
    )
    source = market(
        symbols, klines=[*candles, make_candle("NEW", 40)], funding_rates=rates
    )

    changes = extend_panel(source, output)

    update_counts = changes.filter("change = 'updated'").groupBy("symbol").count()
    assert dict(update_counts.collect()) == {"IDLE_THEN_TRADING": 19, "STEADY": 1}
    extended_snapshot = get_latest_snapshot(spark, output)
    assert_same_rows(
        extended_snapshot.read(),
        build_from_tables(source, str(tmp_path / "full"), carried=carried).read(),
    )
    assert (
        extended_snapshot.manifest().first().cutoff,
        initial_snapshot.read().count(),
    ) == ("2022-01-03", 3 * 23)
    assert (
        extend_panel(source, output).isEmpty()
        and get_latest_snapshot(spark, output) == extended_snapshot
    )
    with pytest.raises(ValueError, match="already ends"):
        extend_panel(source, output, "2022-01-02")


def test_refresh_matches_full_build_and_is_idempotent(spark, market, output):
    candles = [
        make_candle(symbol, hour)
        for symbol in ("KEPT", "TOUCHED", "DROPPED")
        for hour in (1, 2)
    ]
    build_from_tables(market("KEPT TOUCHED DROPPED", klines=candles), output)
    late_candles = [
        make_candle(symbol, 2, 50.0, line_no=999, fetched_at=FAR_FUTURE)
        for symbol in ("TOUCHED", "TOUCHED", "ADDED")
    ]
    source = market("KEPT TOUCHED ADDED", klines=candles + late_candles)

    report = sorted(refresh_panel(source, output).collect())

    assert report == [
        ("ADDED", "added", 1, 23, 23),
        ("KEPT", "reused", 0, 23, 0),
        ("TOUCHED", "rebuilt", 1, 23, 2),
    ]
    assert_published_panel_matches_sql(output, source)
    refreshed_snapshot = get_latest_snapshot(spark, output)
    assert set(values(refresh_panel(source, output), "action")) == {"reused"}
    assert get_latest_snapshot(spark, output) == refreshed_snapshot


def test_build_version_mismatch_warns_on_load_and_rejects_updates(
    market, output, caplog
):
    source = market("A", klines=[make_candle("A", 0)])
    resume.ResumableBuild(source, output, version="0.9").run()
    assert load_panel(source.spark, output).count() == 23
    assert "built by version 0.9" in caplog.text
    for update in (extend_panel, refresh_panel):
        with pytest.raises(ValueError, match="run a full build"):
            update(source, output)


def test_candle_upsert_is_atomic_and_idempotent(spark, market, output, monkeypatch):
    csv_text = "\n".join(
        f"{epoch_millis_at(hour)},{price},{price},{price},{price},1"
        for hour, price in [(1, 100), (2, 5), (3, 5)]
    )
    # The second file is a synthetic, deliberately corrupt archive.
    files = [
        {"path": "klines/A/0.zip", "content": make_zip(csv_text)},
        {"path": "klines/A/1.zip", "content": b"cut"},
    ]
    source = market(
        "A", klines=[make_candle("A", hour) for hour in range(3)], feed_archives=files
    )
    table = get_candle_table(spark, output)
    initial_df = table.replace(ingest.clean_candles(spark, source.folder))

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "commit")
        upsert_candle_archives(source.archives(), output)
    assert_same_rows(table.read(), initial_df)

    merged_df = upsert_candle_archives(source.archives(), output)
    assert values(merged_df, "action") == ["kept", "unchanged", "updated", "inserted"]
    rerun_df = upsert_candle_archives(source.archives(), output)
    assert values(rerun_df, "action") == ["kept", "unchanged", "unchanged", "unchanged"]
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))
    assert values(Table(spark, f"{output}/failed_files").read(), "path") == [
        "klines/A/1.zip"
    ]


def test_repaired_and_quarantined_candles_are_written_to_separate_tables(
    spark, market, output
):
    source = market(
        "A",
        klines=[
            make_candle("A", 0),
            make_candle("A", 1, high=1.0),
            make_candle("A", 2, volume=-1.0),
        ],
    )
    repair_and_quarantine(ingest.clean_candles(spark, source.folder), output)
    assert values(Table(spark, f"{output}/repaired_candles").read(), "action") == [
        "kept",
        "repaired",
    ]
    assert values(Table(spark, f"{output}/quarantined_candles").read(), "reason") == [
        "negative_volume"
    ]


def test_verify_reports_groups_that_differ_from_rebuild(market, output):
    source = market("A B C", klines=[make_candle(symbol, 0) for symbol in "ABC"])
    snapshot = build_from_tables(source, output)
    assert verify_snapshot(snapshot, source).isEmpty()
    changed_source = market(
        "A B D",
        klines=[make_candle("A", 0), make_candle("B", 0, 7.0), make_candle("D", 0)],
    )
    assert values(verify_snapshot(snapshot, changed_source), "difference") == [
        "changed",
        "missing",
        "added",
    ]
