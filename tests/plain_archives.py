"""Pure-Python reference parser that reads feed files line by line, used to verify the Spark jobs."""

import io
import math
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow.parquet as pq

COLUMN_POSITIONS = {
    "klines": {
        "time": 0,
        "open": 1,
        "high": 2,
        "low": 3,
        "close": 4,
        "volume": 5,
        "quote_volume": 7,
    },
    "markPrice": {"time": 0, "mark_price": 4},
}
COLUMN_HEADERS = {
    "fundingRate": {"time": "calc_time", "funding_rate": "last_funding_rate"},
    "openInterest": {"time": "create_time", "open_interest": "sum_open_interest_value"},
}


@dataclass
class ParsedArchives:
    files: list[str] = field(default_factory=list)
    lines: list[dict] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)
    hours: dict[str, dict] = field(default_factory=lambda: defaultdict(dict))

    def hourly(self, feed: str) -> list[dict]:
        hourly_rows = sorted(self.hours[feed].items())
        return [
            {"symbol": symbol, "timestamp": hour, **row}
            for (symbol, hour), row in hourly_rows
        ]


def parse_archives(data_dir: str) -> ParsedArchives:
    result = ParsedArchives()
    for file in (
        pq.read_table(f"{data_dir}/feed_archives.parquet").sort_by("path").to_pylist()
    ):
        path, segments = file["path"], file["path"].split("/")
        is_feed_file = (
            len(segments) == 3
            and segments[0] in COLUMN_POSITIONS | COLUMN_HEADERS
            and path.endswith(".zip")
        )
        if not is_feed_file or not file["content"]:
            continue
        feed, symbol, _ = segments
        result.files.append(path)
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            text = archive.read(archive.infolist()[0]).decode()
        except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
            result.errors[path] = "unreadable"
            continue
        lines = {
            line_no: line
            for line_no, line in enumerate(re.split("\r?\n", text), 1)
            if line
        }
        result.lines += [
            {
                "feed": feed,
                "symbol": symbol,
                "path": path,
                "line_no": n,
                "line": lines[n],
            }
            for n in lines
        ]
        try:
            rows = _parse_lines(feed, list(lines.values()))
        except ValueError as error:
            result.errors[path] = str(error)
            continue
        for row in rows:
            epoch_millis = row.pop("time")
            if (
                epoch_millis is not None
                and 1577836800000 <= epoch_millis < 1893456000000
            ):
                result.hours[feed][
                    symbol, datetime.fromtimestamp(epoch_millis // 3600000 * 3600, UTC)
                ] = row
    return result


def _parse_lines(feed: str, lines: list[str]) -> list[dict]:
    positions = COLUMN_POSITIONS.get(feed)
    if feed in COLUMN_HEADERS:
        header = lines.pop(0).split(",") if lines else []
        if not set(COLUMN_HEADERS[feed].values()) <= set(header):
            raise ValueError("missing_column")
        positions = {
            name: header.index(source_column)
            for name, source_column in COLUMN_HEADERS[feed].items()
        }
    parse_time = _parse_timestamp_millis if feed == "openInterest" else _parse_integer
    rows = []
    for line in lines:
        cells = {
            name: dict(enumerate(line.split(","))).get(position, "")
            for name, position in positions.items()
        }
        row = {
            name: parse_time(cell) if name == "time" else _parse_float(cell)
            for name, cell in cells.items()
        }
        if feed in COLUMN_HEADERS and any(
            cells[name] and row[name] is None for name in row
        ):
            raise ValueError("bad_value")
        rows.append(
            row | {"data_quality": _classify_candle_quality(row)}
            if feed == "klines"
            else row
        )
    return rows


def _classify_candle_quality(candle: dict) -> str:
    prices = [
        candle[name]
        for name in ("open", "high", "low", "close")
        if candle[name] is not None
    ]
    is_valid_ohlc = candle["high"] in (None, max(prices, default=0)) and candle[
        "low"
    ] in (None, min(prices, default=0))
    return "ok" if is_valid_ohlc and (candle["volume"] or 0) >= 0 else "ohlc_violation"


def _parse_integer(cell: str) -> int | None:
    return (
        int(cell)
        if re.fullmatch("[-+]?[0-9]+", cell) and -(2**63) <= int(cell) < 2**63
        else None
    )


def _parse_float(cell: str) -> float | None:
    try:
        return (
            float(cell)
            if set(cell) <= set("0123456789+-.eE") and math.isfinite(float(cell))
            else None
        )
    except ValueError:
        return None


def _parse_timestamp_millis(cell: str) -> int | None:
    try:
        timestamp = datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (
        int(timestamp.replace(tzinfo=UTC).timestamp()) * 1000
        if str(timestamp) == cell
        else None
    )
