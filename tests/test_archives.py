"""Tests for ingesting zipped feed archives."""

import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourgrid import MarketData, build_from_archives, load_metadata, load_panel
from hourgrid.feeds import CANDLES, FEEDS
from hourgrid.plans.update import extend_panel, refresh_panel
from hourgrid.queries import ingest, panel, quality
from hourgrid.sources.archives import decode_archives, get_failed_files, scan_archives
from hourgrid.storage.table import Table
from tests.market import make_line, write_tables, make_zip
from tests.plain_archives import parse_archives
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    epoch_millis_at,
    collect_records,
    run_sql_file,
    values,
)

T = epoch_millis_at(1)
FUNDING_HEADER = "calc_time,funding_interval_hours,last_funding_rate\n"
METRICS_HEADER = "sum_open_interest,sum_open_interest_value,create_time\n"

# Synthetic, deliberately malformed files, as path -> (content, expected error).
MALFORMED_FILES = {
    "klines/A/cut.zip": (make_zip(f"{T},1,1,1,1,1")[:-9], "unreadable"),
    "klines/A/text.zip": (b"no zip at all", "unreadable"),
    "klines/A/memberless.zip": (make_zip(), "unreadable"),
    "klines/A/latin.zip": (make_zip(b"caf\xe9"), "unreadable"),
    "klines/A/checksum.zip": (
        make_zip(f"{T},1111", method=zipfile.ZIP_STORED).replace(b",1111", b",2222"),
        "unreadable",
    ),
    "klines/A/A-1h-2022-01-01.zip": (
        make_zip(
            f"open_time,open\r\n{T},1,2,1,2,3\r\n\r\n{epoch_millis_at(2)},1e2,+.5,1d,NaN,-1\r"
        ),
        None,
    ),
    "klines/A/A-1h-2022-01.zip": (
        make_zip(f"{T + 5},5,5,5,5,5,0,1e999\n{T},4,4, 4,0x4\n", f"{T},9,9,9,9,9"),
        None,
    ),
    "klines/A/times.zip": (
        make_zip(f"{T // 1000},1\n{T * 1000},1\n{T}.0,1\n {T},1\n{10**30},1"),
        None,
    ),
    "klines/A/blank.zip": (make_zip(""), None),
    "markPrice/A/a.zip": (
        make_zip(f"{T + 9},0,0,0,7\n{T},0,0,0,n/a\n{epoch_millis_at(2)},0,0,0,8."),
        None,
    ),
    "fundingRate/A/a.zip": (
        make_zip(
            f"\n\n{FUNDING_HEADER}{T},8,1e-4\n,8,1\n7,8,1\n{epoch_millis_at(9)},x"
        ),
        None,
    ),
    "fundingRate/A/header_only.zip": (make_zip(FUNDING_HEADER), None),
    "fundingRate/A/blank.zip": (make_zip(""), "missing_column"),
    "fundingRate/A/no_time.zip": (
        make_zip("calc_time ,last_funding_rate\nx,x"),
        "missing_column",
    ),
    "fundingRate/A/nan.zip": (
        make_zip(f"{FUNDING_HEADER}{T},8,2\n{T},8,NaN"),
        "bad_value",
    ),
    "fundingRate/A/overflow.zip": (
        make_zip(f"{FUNDING_HEADER}{2**63},8,2"),
        "bad_value",
    ),
    "fundingRate/A/two_headers.zip": (make_zip(FUNDING_HEADER * 2), "bad_value"),
    "openInterest/A/a.zip": (
        make_zip(
            f"{METRICS_HEADER}x,-5,2022-01-01 01:59:59\n1,6,1999-01-01 00:00:00\n1,7"
        ),
        None,
    ),
    "openInterest/A/no_day.zip": (
        make_zip(f"{METRICS_HEADER}1,2,2022-02-30 00:00:00"),
        "bad_value",
    ),
    "openInterest/A/iso.zip": (
        make_zip(f"{METRICS_HEADER}1,2,2022-01-01T00:00:00"),
        "bad_value",
    ),
    "openInterest/A/no_value.zip": (
        make_zip("create_time,sum_open_interest"),
        "missing_column",
    ),
    "klines/A/nothing.zip": (b"", None),
    "klines/A/a.zip.CHECKSUM": (b"stray", None),
    "klines/A/deeper/a.zip": (b"stray", None),
    "Klines/A/a.zip": (b"stray", None),
}
INGEST_FUNCTIONS = {
    "klines": ingest.ingest_kline_archives,
    "markPrice": ingest.ingest_mark_archives,
    "fundingRate": ingest.ingest_funding_archives,
    "openInterest": ingest.ingest_open_interest_archives,
}


@pytest.fixture(scope="module")
def faulty_data(tmp_path_factory):
    files = [
        {"path": path, "fetched_at": START, "content": content}
        for path, (content, _) in MALFORMED_FILES.items()
    ]
    return write_tables(tmp_path_factory.mktemp("faulty"), "A", feed_archives=files)


@pytest.fixture(params=["small_data", "odd_data", "faulty_data"])
def archive_data(request):
    return request.getfixturevalue(request.param)


def test_lines_match_python_reference(spark, archive_data):
    assert (
        collect_records(
            ingest.scan_archive_lines(spark, archive_data), "path", "line_no"
        )
        == parse_archives(archive_data).lines
    )


@pytest.mark.parametrize("feed", INGEST_FUNCTIONS)
def test_hourly_values_match_python_reference(spark, archive_data, feed):
    expected = parse_archives(archive_data).hourly(feed)
    assert expected
    assert (
        collect_records(
            INGEST_FUNCTIONS[feed](spark, archive_data), "symbol", "timestamp"
        )
        == expected
    )


def test_errors_match_python_reference(spark, archive_data):
    errors = collect_records(ingest.archive_errors(spark, archive_data))
    assert {row["path"]: row["error"] for row in errors} == parse_archives(
        archive_data
    ).errors
    assert all(
        row["detail"] and row["path"].startswith(f"{row['feed']}/{row['symbol']}/")
        for row in errors
    )


def test_malformed_files_report_expected_errors(spark, faulty_data):
    errors = [
        (row["path"], row["error"])
        for row in collect_records(ingest.archive_errors(spark, faulty_data), "path")
    ]
    assert errors == sorted(
        (path, error) for path, (_, error) in MALFORMED_FILES.items() if error
    )


def test_block_size_does_not_affect_results(spark, faulty_data):
    archives = MarketData(spark, faulty_data).archives()
    assert_same_rows(scan_archives(archives, block_bytes=1), scan_archives(archives))
    chunked_df = decode_archives(archives, block_bytes=1)
    default_df = decode_archives(archives)
    assert_same_rows(
        chunked_df.filter("time IS NOT NULL"), default_df.filter("time IS NOT NULL")
    )
    assert_same_rows(get_failed_files(chunked_df), get_failed_files(default_df))


def test_panel_from_archives_matches_panel_from_tables(spark, any_data, tmp_path):
    parsed = parse_archives(any_data)
    tables = {
        feed.table: [
            make_line(
                feed, row["symbol"], (row["timestamp"] - START).total_seconds() / 3600
            )
            | {field: row[name] for name, field in feed.fields.items()}
            for row in parsed.hourly(feed.name)
        ]
        for feed in FEEDS
    }
    write_tables(
        tmp_path,
        symbol_lists=pq.read_table(f"{any_data}/symbol_lists.parquet").to_pylist(),
        **tables,
    )
    assert_same_rows(
        panel.build_panel_from_archives(spark, any_data),
        run_sql_file("build_hourly_panel", tmp_path),
    )


def test_build_from_raw_directory_tree(spark, faulty_data, tmp_path):
    raw_dir = tmp_path / "raw data"
    output = str(tmp_path / "out")
    for path, (content, _) in MALFORMED_FILES.items():
        (raw_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / path).write_bytes(content)
    Path(raw_dir, "symbols.txt").write_text("A, B\n#C")
    Path(raw_dir, "exchange_info.json").write_text(
        '{\n"symbols": [{"symbol": "B", "status": "TRADING"}]\n}'
    )

    source = MarketData(spark, raw_dir)
    snapshot = build_from_archives(source, output)

    assert_same_rows(
        snapshot.read(), panel.build_panel_from_archives(spark, faulty_data)
    )
    assert_same_rows(
        Table(spark, f"{output}/failed_files").read(),
        ingest.archive_errors(spark, faulty_data),
    )
    assert dict(load_metadata(spark, output).select("symbol", "status").collect()) == {
        "A": "DELISTED",
        "B": "TRADING",
    }
    assert source.listing().filter(
        "path = 'klines/A/text.zip'"
    ).first().size_bytes == len(b"no zip at all")


def test_reports_and_updates_support_archive_only_source(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output = str(tmp_path / "out")

    def write_archive(symbol, filename, *hours):
        (raw_dir / "klines" / symbol).mkdir(parents=True, exist_ok=True)
        (raw_dir / "klines" / symbol / filename).write_bytes(
            make_zip("\n".join(f"{epoch_millis_at(hour)},1,1,1,1,1" for hour in hours))
        )

    write_archive("A", "1.zip", 0, 9, 30)
    write_archive("B", "1.zip", 0)
    (raw_dir / "symbols.txt").write_text("A B")
    assert values(quality.gap_report(spark, raw_dir), "missing_hours", "gap_start") == [
        8,
        20,
    ]

    build_from_archives(MarketData(spark, raw_dir), output, "2022-01-01")
    write_archive("B", "2.zip", 5)
    source = MarketData(spark, raw_dir)
    assert values(refresh_panel(source, output), "action") == ["reused", "rebuilt"]
    extend_panel(source, output)
    assert_same_rows(
        load_panel(spark, output), panel.build_panel_from_archives(spark, raw_dir)
    )


def test_merge_upserts_archive_candles(spark, any_data):
    existing = {
        (row["symbol"], row["timestamp"]): row
        for row in collect_records(ingest.clean_candles(spark, any_data))
    }
    expected = {key: row | {"action": "kept"} for key, row in existing.items()}
    for row in parse_archives(any_data).hourly(CANDLES.name):
        key = row["symbol"], row["timestamp"]
        action = (
            "inserted"
            if key not in existing
            else "unchanged" if existing[key] == row else "updated"
        )
        expected[key] = row | {"action": action}
    merged = collect_records(
        ingest.merge_archive_delivery(spark, any_data), "symbol", "timestamp"
    )
    assert merged == [row for _, row in sorted(expected.items())]


def test_deduplication_keeps_entire_last_record_of_monthly_file(spark, faulty_data):
    first_candle = collect_records(
        ingest.ingest_kline_archives(spark, faulty_data), "timestamp"
    )[0]
    assert (
        first_candle["timestamp"],
        first_candle["open"],
        first_candle["low"],
        first_candle["close"],
    ) == (timestamp_at(1), 4.0, None, None)
