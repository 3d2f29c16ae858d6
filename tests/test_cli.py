"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from hourgrid import load_metadata, load_panel
from hourgrid.cli import main
from hourgrid.feeds import FUNDING
from hourgrid.storage.table import Table
from tests.market import make_candle, make_line, write_tables
from tests.support import values


@pytest.fixture
def raw(tmp_path):
    candles = [make_candle(symbol, hour) for symbol in "AB" for hour in range(40)]
    rates = [make_line(FUNDING, "A", 1, last_funding_rate=0.1)]
    return write_tables(tmp_path / "raw", "A B C", klines=candles, funding_rates=rates)


def test_build_update_verify_and_export(spark, raw, tmp_path):
    data_dir = str(tmp_path / "data")
    assert (
        main(
            [
                "build",
                raw,
                data_dir,
                "--end-date",
                "2022-01-01",
                "--sparse-funding",
                "--include-last-hour",
            ]
        )
        == 0
    )
    assert tuple(
        load_panel(spark, data_dir)
        .selectExpr("count(*)", "count(funding_rate)")
        .first()
    ) == (48, 1)
    assert values(load_metadata(spark, data_dir), "symbol") == ["A", "B", "C"]

    assert [
        main([command, raw, data_dir])
        for command in ("extend", "refresh", "update", "verify")
    ] == [0] * 4
    assert load_panel(spark, data_dir).count() == 96
    assert main(["symbols", data_dir]) == 0
    assert values(load_metadata(spark, data_dir), "symbol") == ["A", "B"]

    assert (
        main(
            [
                "export",
                data_dir,
                str(tmp_path / "csv"),
                "--end",
                "2022-01-01 02:00",
                "--symbols",
                "B",
            ]
        )
        == 0
    )
    (csv_file,) = Path(tmp_path, "csv").glob("*.csv")
    assert len(csv_file.read_text().splitlines()) == 4

    assert (
        main(
            [
                "analyse",
                "factors",
                data_dir,
                "--start",
                "2022-01-02",
                "--save",
                str(tmp_path / "factors"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "factors")).count() == 32


def test_merge_and_repair(spark, raw, tmp_path):
    data_dir = str(tmp_path / "data")
    assert [
        main(["repair", data_dir]),
        main(["merge", raw, data_dir]),
        main(["repair", data_dir]),
    ] == [1, 0, 0]
    assert Table(spark, f"{data_dir}/repaired_candles").read().count() == 80


def test_streams_and_queries(spark, raw, tmp_path):
    assert main(["stream", "sessions", raw, str(tmp_path / "stream")]) == 0
    assert (tmp_path / "stream" / "sessions").exists()
    assert (
        main(["query", "read_universe", raw, "--save", str(tmp_path / "universe")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "universe")).count() == 3


def test_failures_return_nonzero_exit_code(spark, raw, tmp_path, caplog):
    assert main(["symbols", str(tmp_path / "nothing")]) == 1
    assert "No panel snapshot" in caplog.text
    assert main(["build", raw, str(tmp_path / "data"), "--archives"]) == 1
    with pytest.raises(SystemExit):
        main(["build", raw, str(tmp_path / "data"), "--end-date", "tomorrow"])
