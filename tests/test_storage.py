"""Tests for versioned tables, snapshots, exports and scratch space."""

import csv
import json
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from hourgrid import Grid, MarketData, load_metadata, load_panel, schemas
from hourgrid.operators.panel import build_panel
from hourgrid.session import run_concurrently
from hourgrid.storage.csv_export import export_csv, read_csv_export
from hourgrid.storage.files import Location, write_parquet
from hourgrid.storage.scratch import Workspace, new_scratch_path, staged
from hourgrid.storage.snapshots import BuildConfig, get_latest_snapshot, publish_panel
from hourgrid.storage.table import KeyedTable, Table
from tests.market import make_candle, write_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_records,
    setting,
    values,
)

GRID = Grid(date(2023, 1, 2))
RECIPE = BuildConfig(GRID, fetched_before=timestamp_at(1e-6), max_symbols=8)


def with_failing_column(df, column):
    """Replace the column with an expression that fails the job when evaluated."""
    return df.withColumn(
        column, raise_error("stopped on purpose").cast(df.schema[column].dataType)
    )


@pytest.fixture(scope="module")
def publish(spark, tmp_path_factory):
    symbols = "ABCDEFGH"
    candles = [make_candle(symbol, 1) for symbol in symbols]
    source = MarketData(
        spark,
        write_tables(tmp_path_factory.mktemp("raw"), " ".join(symbols), klines=candles),
    )
    panel = build_panel(source.readings(), source.universe(), GRID)

    def publish_snapshot(root, day, transform=lambda df: df):
        return publish_panel(
            transform(panel),
            str(root),
            source.universe(),
            RECIPE,
            now=datetime(2024, 5, day, tzinfo=UTC),
        )

    return publish_snapshot


def test_table_replace_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(with_failing_column(spark.range(4), "id"))
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert (original_df.count(), table.read().count()) == (3, 5)
    assert original_df.inputFiles()[0].startswith(
        tuple(f"file://{folder}" for folder in table.unused_folders())
    )


def test_concurrent_writes_preserve_session_config(spark, tmp_path):
    df = spark.range(1).selectExpr("timestamp_seconds(id) AS timestamp")
    run_concurrently(
        spark, *(partial(write_parquet, df, str(tmp_path / name)) for name in "abc")
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert {
        pq.read_metadata(file).schema.column(0).physical_type
        for file in tmp_path.rglob("*.parquet")
    } == {"INT64"}


def test_current_returns_latest_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(1, 20):
        table.commit([], schemas.PANEL, {"n": version})
        assert (table.current().number, table.current().notes) == (
            version,
            {"n": version},
        )


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "record.json"))
    location.create_json({"writer": 1})
    with pytest.raises(FileExistsError):
        location.create_json({"writer": 2})
    assert location.read_json() == {"writer": 1}


def test_upsert_replaces_matching_keys_without_rewriting_base_files(spark, tmp_path):
    def make_df(values_by_hour):
        rows = [
            ("A", timestamp_at(hour), value) for hour, value in values_by_hour.items()
        ]
        return spark.createDataFrame(rows, ["symbol", "timestamp", "value"])

    table = KeyedTable(spark, str(tmp_path), schemas.KEY_COLUMNS, max_folders=3)
    expected = {hour: hour**0.5 for hour in range(6000)}
    table.upsert(make_df(expected))
    (base_folder,) = table.current().folders
    for step in range(5):
        updates = {1: -1.0 * step, 6000 + step: 0.5}
        assert_same_rows(table.upsert(make_df(updates)), make_df(updates))
        expected |= updates
        assert_same_rows(table.read(), make_df(expected))
    assert (
        table.current().folders[0] == base_folder and len(table.current().folders) <= 3
    )

    expected_matches = {hour: expected[hour] for hour in (1, 900, 6004)}
    assert_same_rows(
        table.matching(make_df(expected_matches | {9999: 0.0}).drop("value")),
        make_df(expected_matches),
    )
    assert (
        table.matching(
            make_df(expected_matches).select("symbol"), since=timestamp_at(5999)
        ).count()
        == 6
    )


def test_loads_latest_committed_snapshot(spark, tmp_path, publish):
    for load in (load_panel, load_metadata):
        with pytest.raises(FileNotFoundError, match="run a build first"):
            load(spark, str(tmp_path))

    replaced_snapshot = publish(tmp_path, 2, lambda df: df.filter("symbol = 'A'"))
    publish(tmp_path, 2, lambda df: df.filter("symbol = 'B'"))
    earlier_snapshot = publish(tmp_path, 1, lambda df: df.filter("symbol = 'C'"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(tmp_path, 3, lambda df: with_failing_column(df, "close"))

    panels = (
        replaced_snapshot.read(),
        load_panel(spark, str(tmp_path)),
        earlier_snapshot.read(),
    )
    actual = [set(values(panel, "symbol")) for panel in panels]
    assert actual == [{"A"}, {"B"}, {"C"}]
    assert get_latest_snapshot(spark, str(tmp_path)).recipe == RECIPE
    assert Table(spark, str(tmp_path / "panel_20240502")).unused_folders() == [
        replaced_snapshot.folder,
        replaced_snapshot.manifest_path,
    ]


def test_snapshot_writes_sorted_compressed_files_and_manifest(spark, tmp_path, publish):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        snapshot = publish(tmp_path, 9)
    files = sorted(Path(snapshot.folder, "year=2022").glob("*.parquet"))
    keys = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=schemas.KEY_COLUMNS).to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(keys)
    timestamp_metadata = pq.read_metadata(files[0]).row_group(0).column(0)
    assert (
        timestamp_metadata.compression == "ZSTD"
        and timestamp_metadata.statistics.has_min_max
    )

    manifest = json.loads(Path(snapshot.manifest_path).read_text())
    assert Path(snapshot.manifest_path).parent == tmp_path / "panel_20240509"
    assert list(manifest)[:4] == [
        "BUILD_VERSION",
        "SNAPSHOT_DATE_TIME",
        "DATA_RANGE",
        "cutoff",
    ]
    assert (manifest["DATA_RANGE"], manifest["rows"]) == (
        "2022-01-01 → 2023-01-02",
        8 * GRID.hours,
    )
    assert collect_records(snapshot.manifest()) == [
        {key.lower(): value for key, value in manifest.items()}
    ]

    year_boundary_df = load_panel(
        spark, str(tmp_path), "2022-12-31 23:00", "2023-01-01", ["B"]
    )
    assert year_boundary_df.schema == schemas.PANEL and values(
        year_boundary_df, "timestamp"
    ) == [timestamp_at(8759), timestamp_at(8760)]


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    texts = ["", None, " padded ", 'a "quote", a comma', "two\nlines", "cr\r\nlf"]
    texts += ["é\U0001d504", "back\\slash", "#hash", "text", '""']
    numbers = [0.1 + 0.2, 1e-300, None, -1.7976931348623157e308]
    timestamps = [
        timestamp_at(1e-6).replace(microsecond=7000),
        None,
        datetime(2100, 12, 25, 8, tzinfo=UTC),
    ]
    rows = [
        (text, numbers[i % 4], timestamps[i % 3], i % 2 == 0)
        for i, text in enumerate(texts)
    ] + [(None,) * 4]
    df = spark.createDataFrame(
        rows, "text STRING, number DOUBLE, time TIMESTAMP, flag BOOLEAN"
    ).repartition(3)

    (tmp_path / "notes.txt").write_text("not part of any export")
    export_csv(spark.range(9, numPartitions=5), str(tmp_path))
    export_csv(df, str(tmp_path))
    with pytest.raises(Exception, match="stopped on purpose"):
        export_csv(with_failing_column(spark.range(2), "id"), str(tmp_path))

    files = list(tmp_path.rglob("*.csv"))
    assert {file.parent for file in files} == {tmp_path} and (
        tmp_path / "notes.txt"
    ).exists()
    assert_same_rows(read_csv_export(spark, str(tmp_path), df.schema), df)
    csv_rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_bytes().decode().splitlines(keepends=True))
    ]
    assert sorted(row["text"] for row in csv_rows) == sorted(
        text or "" for text, *_ in rows
    )
    assert {row["time"] for row in csv_rows} == {
        "",
        "2022-01-01T00:00:00.007Z",
        "2100-12-25T08:00:00.000Z",
    }


def test_staged_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), staged(spark.range(3), "numbers") as df:
        file = Location(spark, df.inputFiles()[0])
        assert file.exists()
        raise KeyError
    assert not file.exists()


def test_workspace_deletes_replaced_table(spark):
    with Workspace(spark, "numbers") as workspace:
        original_df = workspace.store(spark.range(3))
        file = Location(spark, original_df.inputFiles()[0])
        assert (
            workspace.store(original_df.filter("id > 0"), replacing=original_df).count()
            == 2
        )
        assert not file.exists()


def test_scratch_path_requires_shared_storage_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    scratch_path = new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    )
    assert scratch_path.startswith("hdfs:///shared/hourgrid/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
