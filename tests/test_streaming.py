"""Tests that streams converge to the batch result regardless of arrival order, batching, duplicates and crashes."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hourgrid import MarketData
from hourgrid.feeds import CANDLES, FEEDS, FUNDING, MARK_PRICE, OPEN_INTEREST
from hourgrid.queries import streams
from hourgrid.storage.table import Table
from hourgrid.streaming.archives import ArchiveIngest
from hourgrid.streaming.candles import CandleSessions, CandleUpsert, TrendSignal
from hourgrid.streaming.panel import PanelUpkeep
from hourgrid.streaming.side_feeds import MarkBasis, OpenInterestBars
from tests.market import (
    make_candle,
    make_line,
    generate_market_tables,
    write_rows,
    make_zip,
)
from tests.plain_archives import parse_archives
from tests.support import (
    assert_same_rows,
    timestamp_at,
    epoch_millis_at,
    collect_records,
    run_sql_file,
    values,
)

JOBS = {
    "stream_candle_upsert": CandleUpsert,
    "stream_candle_sessions": CandleSessions,
    "stream_trend_signal": TrendSignal,
    "stream_open_interest_bars": OpenInterestBars,
    "stream_mark_basis": MarkBasis,
    "stream_panel_upkeep": PanelUpkeep,
}
STREAMED_TABLES = [feed.table for feed in FEEDS] + ["feed_archives"]


class LandingZone:
    """A raw input directory where each delivery appends one file to every streamed table."""

    def __init__(self, spark, base_dir: Path, symbol_lists: list[dict]):
        self.raw = base_dir / "raw"
        self.output = str(base_dir / "out")
        self.deliveries = 0
        self.data = MarketData(spark, self.raw, files_per_batch=1)
        write_rows(self.raw / "symbol_lists.parquet", "symbol_lists", symbol_lists)

    def deliver(self, **tables: list[dict]) -> None:
        self.deliveries += 1
        for name in STREAMED_TABLES:
            write_rows(
                self.raw / f"{name}.parquet" / f"{self.deliveries}.parquet",
                name,
                tables.get(name, []),
            )


@pytest.fixture(scope="module")
def tables():
    return generate_market_tables(days=12, seed=2)


def deliveries(
    tables: dict[str, list[dict]], count: int
) -> list[dict[str, list[dict]]]:
    """Split the tables into batches by fetch time, with about 10% of rows early or late and another 10% duplicated."""
    rng = random.Random(1)
    batches = [{name: [] for name in STREAMED_TABLES} for _ in range(count)]
    for name in STREAMED_TABLES:
        for row_index, row in enumerate(
            sorted(tables[name], key=lambda row: row["fetched_at"])
        ):
            on_time_index = row_index * count // len(tables[name])
            random_index = rng.randrange(
                on_time_index if name == "klines" else 0, count
            )
            for batch_index in rng.choices(
                [[on_time_index], [random_index], [on_time_index, random_index]],
                [8, 1, 1],
            )[0]:
                batches[batch_index][name].append(row)
    return batches


def run_until_crash(job, monkeypatch, max_commits: int) -> None:
    """Run the job and inject a failure after `max_commits` commits or one micro-batch, whichever comes first."""
    original_commit = Table.commit
    original_apply = job.apply
    completed_commits = []

    def commit_then_fail(*args):
        original_commit(*args)
        completed_commits.append(True)
        if len(completed_commits) >= max_commits:
            raise OSError("lost on purpose")

    def apply_then_fail(batch_df):
        original_apply(batch_df)
        raise OSError("lost on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost on purpose"
    ):
        patch.setattr(Table, "commit", commit_then_fail)
        patch.setattr(job, "apply", apply_then_fail)
        job.drain()


def run_with_crashes(job_class, landing_zone: LandingZone, tables, monkeypatch):
    for max_commits, batch in zip([2, 1, 2, 3], deliveries(tables, 4)):
        landing_zone.deliver(**batch)
        run_until_crash(
            job_class(landing_zone.data, landing_zone.output), monkeypatch, max_commits
        )
        job = job_class(landing_zone.data, landing_zone.output)
        job.drain()
    return job


def test_archive_ingest_matches_python_reference_after_crash_in_every_batch(
    spark, tmp_path, tables, monkeypatch
):
    landing_zone = LandingZone(spark, tmp_path, tables["symbol_lists"])
    shuffled_archives = random.Random(2).sample(
        tables["feed_archives"], len(tables["feed_archives"])
    )
    job = run_with_crashes(
        ArchiveIngest,
        landing_zone,
        tables | {"feed_archives": shuffled_archives},
        monkeypatch,
    )
    expected = parse_archives(landing_zone.raw)
    for feed, table in job.hourly.items():
        assert collect_records(
            table.read().drop("path", "line_no"), "symbol", "timestamp"
        ) == expected.hourly(feed.name)
    assert (
        dict(
            job.files.read()
            .filter("error IS NOT NULL")
            .select("path", "error")
            .collect()
        )
        == expected.errors
    )


def test_archive_summary_matches_python_reference(spark, any_data):
    reference, expected = parse_archives(any_data), []
    file_counts = Counter(tuple(path.split("/")[:2]) for path in reference.files)
    failure_counts = Counter(tuple(path.split("/")[:2]) for path in reference.errors)
    for feed, symbol in sorted(file_counts):
        rows = [row for row in reference.hourly(feed) if row["symbol"] == symbol]
        boundary_values = [None] * 3
        if rows:
            boundary_values = [
                rows[0]["timestamp"],
                rows[-1]["timestamp"],
                rows[-1].get("close", list(rows[-1].values())[-1]),
            ]
        expected.append(
            [
                feed,
                symbol,
                file_counts[feed, symbol],
                failure_counts[feed, symbol],
                len(rows),
                *boundary_values,
            ]
        )
    actual = collect_records(
        streams.stream_archive_ingest(spark, any_data), "feed", "symbol"
    )
    assert [list(row.values()) for row in actual] == expected


def test_ingests_zip_files_from_directory_tree_regardless_of_file_age(spark, tmp_path):
    archive_dir = tmp_path / "raw" / "markPrice" / "A"
    archive_dir.mkdir(parents=True)
    job = ArchiveIngest(MarketData(spark, tmp_path / "raw"), str(tmp_path / "out"))
    assert job.drain().isEmpty()
    (archive_dir / "A-1h-2022-01.zip").write_bytes(
        make_zip(f"{epoch_millis_at(0)},0,0,0,7")
    )
    job.drain()
    (archive_dir / "A-1h-2022-01-01.zip").write_bytes(
        make_zip(f"{epoch_millis_at(0)},0,0,0,8\n{epoch_millis_at(1)},0,0,0,9")
    )
    os.utime(archive_dir / "A-1h-2022-01-01.zip", (1e9, 1e9))
    assert values(job.drain(), "files") == [2]
    assert values(job.hourly[MARK_PRICE].read(), "mark_price") == [7, 9]


def test_incremental_panel_matches_batch_after_late_data_and_corrections(
    spark, tmp_path
):
    landing_zone = LandingZone(spark, tmp_path, [{"list_id": 1, "body": "A B C OLD"}])
    scenarios = {
        "values before any candle": {
            "funding_rates": [make_line(FUNDING, "B", 2, last_funding_rate=0.1)]
        },
        "a candle before the grid": {"klines": [make_candle("OLD", -5)]},
        "the first day, and a trade just beyond its grid": {
            "klines": [make_candle("A", hour) for hour in (3, 6, 23)]
        },
        "a new day from a symbol on no list": {"klines": [make_candle("OTHER", 30)]},
        "a first candle, which brings earlier values": {
            "klines": [make_candle("B", 40)]
        },
        "a correction that takes back the last trade": {
            "klines": [make_candle("A", 23, volume=0.0, line_no=9999)]
        },
        "a correction that takes back the first trade": {
            "klines": [make_candle("A", 3, volume=None, line_no=9999)]
        },
        "a null that replaces a carried value": {
            "funding_rates": [make_line(FUNDING, "B", 2, line_no=9999)]
        },
        "a trade after a long pause, in a new month": {
            "klines": [make_candle("A", 800), make_candle("A", 801, 7.0)]
        },
    }
    for scenario, batch in scenarios.items():
        landing_zone.deliver(**batch)
        actual_df = PanelUpkeep(landing_zone.data, landing_zone.output).drain()
        try:
            assert_same_rows(
                actual_df, run_sql_file("build_hourly_panel", landing_zone.raw)
            )
        except AssertionError as error:
            raise AssertionError(f"wrong after {scenario}") from error

    landing_zone.deliver(klines=[make_candle("A", 802)])
    job = PanelUpkeep(landing_zone.data, landing_zone.output)
    job.panel.max_folders = 99
    job.drain()
    written_df = spark.read.parquet(job.panel.current().folders[-1])
    assert values(written_df, "timestamp") == [timestamp_at(801), timestamp_at(802)]

    previous_version = job.panel.current()
    landing_zone.deliver(klines=[make_candle("A", 6)])
    job.drain()
    assert job.panel.current() == previous_version


def test_backlog_is_split_into_partitions_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    spark.range(1_200_000, numPartitions=8).selectExpr(
        "string(id DIV 120000) AS symbol",
        "string(id DIV 120000) AS path",
        "id AS line_no",
        "string(TIMESTAMP_NTZ '2022-01-01' + id % 120000 * INTERVAL 1 SECOND) AS create_time",
        "rand(1) AS sum_open_interest_value",
        "TIMESTAMP '2022-02-01' AS fetched_at",
    ).write.parquet(str(tmp_path / "raw" / f"{OPEN_INTEREST.table}.parquet"))
    session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": "1GB",
        "spark.sql.shuffle.partitions": "1",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    job = OpenInterestBars(MarketData(session, tmp_path / "raw"), str(tmp_path / "out"))
    original_apply, partition_counts = job.apply, []

    def apply_and_count_partitions(batch_df):
        original_apply(batch_df)
        for df in (batch_df, job.samples.read()):
            partition_counts.extend(
                [
                    df.rdd.getNumPartitions(),
                    int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                ]
            )

    monkeypatch.setattr(job, "apply", apply_and_count_partitions)
    assert sum(values(job.drain(), "samples")) == 1_200_000
    assert {key: session.conf.get(key) for key in settings} == settings
    assert min(partition_counts) > 1


def test_late_candle_merges_two_sessions(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path, [])
    landing_zone.deliver(klines=[make_candle("A", hour) for hour in (0, 5, 11)])
    assert values(
        CandleSessions(landing_zone.data, landing_zone.output).drain(),
        "covered_hours",
        "session_start",
    ) == [2, 1]
    landing_zone.deliver(klines=[make_candle("A", 5), make_candle("A", 6)])
    (merged_session,) = collect_records(
        CandleSessions(landing_zone.data, landing_zone.output).drain()
    )
    assert list(merged_session.values()) == [
        "A",
        timestamp_at(0),
        timestamp_at(11),
        4,
        8,
    ]


def test_candle_upsert_skips_duplicates_and_quarantines_invalid_records_once(
    spark, tmp_path
):
    landing_zone = LandingZone(spark, tmp_path, [])
    for _ in range(2):
        landing_zone.deliver(
            klines=[make_candle("A", 0), make_line(CANDLES, "A", 1, open_time=5)]
        )
    job = CandleUpsert(landing_zone.data, landing_zone.output)
    assert job.drain().count() == 1
    assert not list(Path(job.candles.current().folders[-1]).rglob("*.parquet"))
    assert values(job.unusable_lines.read(), "line_no") == [61]
