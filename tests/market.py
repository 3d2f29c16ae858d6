"""Synthetic market data covering edge cases. All symbols, prices and corrupt files are made up for the tests."""

import io
import json
import math
import random
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hourgrid import schemas
from hourgrid.feeds import CANDLES, FEEDS, FUNDING, MARK_PRICE, OPEN_INTEREST, Feed
from tests.support import timestamp_at, epoch_millis_at

SCHEMAS = {feed.table: feed.schema for feed in FEEDS} | {
    "feed_archives": schemas.FEED_ARCHIVES,
    "archive_listing": schemas.ARCHIVE_LISTING,
    "exchange_info": schemas.EXCHANGE_INFO,
    "symbol_lists": schemas.SYMBOL_LISTS,
    "cache_entries": schemas.CACHE_ENTRIES,
}
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
INVALID_TIMESTAMP_STRINGS = [
    "2022-02-30 01:00:00",
    "2022-01-03T01:00:00Z",
    "2022-1-3 1:00:00",
    "2022-01-03 24:00:00",
    "2019-01-03 01:00:00",
]


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(output_dir: Path, symbols: str = "", **tables: Iterable[dict]) -> str:
    """Write all raw tables, leaving omitted ones empty. ``symbols`` is shorthand for a single symbol list."""
    tables.setdefault(
        "symbol_lists", [{"list_id": 1, "body": symbols}] if symbols else []
    )
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_line(feed: Feed, symbol: str, hour: float, **fields) -> dict:
    """Build a raw record from the daily file covering ``hour``, fetched one hour later by default."""
    event_time = timestamp_at(hour)
    return {
        "symbol": symbol,
        "path": f"{feed.name}/{symbol}/{symbol}-{feed.tag}-{event_time:%Y-%m-%d}.zip",
        "line_no": 60 * event_time.hour + event_time.minute + 1,
        feed.time_field: (
            f"{event_time:%Y-%m-%d %H:%M:%S}"
            if feed.has_text_time
            else epoch_millis_at(hour)
        ),
        "fetched_at": timestamp_at(hour + 1),
    } | fields


def make_candle(
    symbol: str, hour: float, close: float = 100.0, volume: float | None = 1.0, **fields
) -> dict:
    return (
        make_line(
            CANDLES,
            symbol,
            hour,
            open=close,
            high=close,
            low=close,
            close=close,
            volume=volume,
        )
        | fields
    )


def make_zip(*members: str | bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{9 - index}.csv", member)
    return buffer.getvalue()


def write_market(output_dir: Path, days: int = 75, seed: int = 1) -> str:
    return write_tables(output_dir, **generate_market_tables(days, seed))


def generate_market_tables(days: int, seed: int) -> dict[str, list[dict]]:
    rng, end_hour = random.Random(seed), 24 * days
    all_hours = range(-5, end_hour)
    # Map each symbol to (hours with candles, hours with trades).
    hours_by_symbol = {
        "AUSDT": (all_hours, all_hours),
        "BUSDT": (all_hours, all_hours),
        "USDTCUSDT": (all_hours, all_hours),
        "ausdt": (all_hours, all_hours),
        "ZORVAQUSDT": (all_hours, all_hours),
        'É"USDT': (all_hours, all_hours),
        "\U0001d504USDT": (all_hours, all_hours),
        "\uff21USDT": (all_hours, all_hours),
        "LATEUSDT": (
            range(end_hour // 3, end_hour),
            range(end_hour // 3 + 20, end_hour),
        ),
        "GONEUSDT": (range(end_hour // 2), all_hours),
        "DEADUSDT": (all_hours, range(end_hour // 4)),
        "BACKUSDT": (
            all_hours,
            {*range(end_hour // 5), *range(end_hour - 30, end_hour)},
        ),
        "IDLEUSDT": (range(40), ()),
        "OLDUSDT": (range(-9, -2), all_hours),
        "LASTUSDT": (range(end_hour - 1, end_hour), all_hours),
        "UNLISTEDUSDT": (range(50), all_hours),
    }
    market_returns = [rng.gauss(0, 0.01) for _ in range(end_hour + 10)]
    rows_by_feed = defaultdict(list)
    for index, (symbol, (hours, trading_hours)) in enumerate(hours_by_symbol.items()):
        for feed, row in _generate_symbol_history(
            rng,
            symbol,
            hours,
            trading_hours,
            market_returns,
            noise=0.002 * (1 + index % 5) ** 1.5,
        ):
            rows_by_feed[feed].append(row)
    rows_by_feed[FUNDING] += [
        make_line(FUNDING, "NOCANDLEUSDT", hour, last_funding_rate=0.01)
        for hour in (0, 8)
    ]
    rows_by_feed[CANDLES].append(make_candle("NOTIMEUSDT", 3, open_time=None))

    tables = {
        feed.table: _inject_dirty_data(rng, feed, rows_by_feed[feed], end_hour)
        for feed in FEEDS
    }
    tables["klines"] += [
        make_candle("TARDYUSDT", hour, fetched_at=timestamp_at(end_hour + 72))
        for hour in range(5, 9)
    ]
    listed_symbols = [
        symbol for symbol in hours_by_symbol if symbol != "UNLISTEDUSDT"
    ] + ["NOCANDLEUSDT", "NOTIMEUSDT", "TARDYUSDT"]
    bodies = [
        ",".join(listed_symbols[:6]),
        "\u00a0\u3000\r\n".join(listed_symbols[4:]),
        "# watch #UNLISTEDUSDT a/b",
        "",
        None,
    ]
    paths = sorted({row["path"] for rows in tables.values() for row in rows})
    return tables | {
        "symbol_lists": [
            {"list_id": list_id, "body": body} for list_id, body in enumerate(bodies)
        ],
        "feed_archives": _generate_archives(rng, tables),
        "archive_listing": [
            {
                "path": path + rng.choice([""] * 9 + [".tmp"]),
                "size_bytes": rng.choice([0, 9, 9]),
                "modified_at": timestamp_at(n / 9),
            }
            for n, path in enumerate(paths)
        ],
        "exchange_info": _generate_spec_responses(
            rng, listed_symbols[:8] + ["DATEDUSDT_220325"]
        ),
        "cache_entries": _generate_cache_entries(rng, listed_symbols, end_hour),
    }


def _generate_symbol_history(
    rng: random.Random,
    symbol: str,
    hours: range,
    trading_hours,
    market_returns: list[float],
    noise: float,
):
    """Yield well-formed ``(feed, row)`` pairs for one symbol, with occasional outages and price spikes."""
    price = rng.uniform(1, 900)
    open_interest = 1e6
    outage_hours_left = 0
    for hour in hours:
        prev_price = price
        if hour in trading_hours:
            price = round(price * (1 + market_returns[hour] + rng.gauss(0, noise)), 4)
        outage_hours_left = max(outage_hours_left - 1, 0) or (
            rng.randint(1, 9) if rng.random() < 0.002 else 0
        )
        if outage_hours_left and hour != hours[-1]:
            continue
        close = price * (3 if rng.random() < 0.0005 else 1)
        volume = round(rng.uniform(1, 99), 2) if hour in trading_hours else 0.0
        price_fields = {
            "open": prev_price,
            "high": max(prev_price, close),
            "low": min(prev_price, close),
        }
        yield CANDLES, make_candle(
            symbol,
            hour,
            close,
            volume,
            quote_volume=volume * (prev_price + close) / 2,
            **price_fields,
        )
        yield MARK_PRICE, make_line(
            MARK_PRICE, symbol, hour, close=price * (1 + rng.gauss(0, 0.005))
        )
        if hour % (8 if hour < 100 else 4) == 0:
            rate = rng.choice(
                [
                    0.0001,
                    0.0001,
                    0.0,
                    *(round(rng.gauss(0, 0.0005), 6) for _ in range(2)),
                ]
            )
            yield FUNDING, make_line(
                FUNDING, symbol, hour + rng.choice([0, 1e-6]), last_funding_rate=rate
            )
        for minute in (0, 35) if symbol != "BUSDT" else ():
            open_interest = round(open_interest * (1 + rng.gauss(0, 0.01)), 2)
            yield OPEN_INTEREST, make_line(
                OPEN_INTEREST,
                symbol,
                hour + minute / 60,
                sum_open_interest_value=open_interest,
            )


def _inject_dirty_data(
    rng: random.Random, feed: Feed, rows: list[dict], end_hour: int
) -> list[dict]:
    """Corrupt some values and timestamps, and add duplicates, corrections and monthly reissues, some arriving very late."""
    invalid_timestamps = [
        None,
        *(
            INVALID_TIMESTAMP_STRINGS
            if feed.has_text_time
            else [1641000000, 2**63 - 1, -1]
        ),
    ]
    extra_rows = []
    for row in rows:
        field = rng.choice(list(feed.fields.values()))
        if rng.random() < 0.004:
            row[field] = rng.choice([*NON_FINITE_VALUES, 0.0, -1.0])
        if rng.random() < 0.0005:
            row[feed.time_field] = rng.choice(invalid_timestamps)
        if rng.random() < 0.02:
            extra_rows.append(row)
        if rng.random() < 0.01:
            value = rng.choice(
                [
                    row.get(field),
                    1.01 * (row.get(field) or 0),
                    None if field != "close" else 7.0,
                ]
            )
            fetched_at = (
                timestamp_at(end_hour + 24)
                if row["symbol"] < "C"
                else row["fetched_at"] + timedelta(hours=1)
            )
            source_location = rng.choice([{}, {"path": row["path"][:-7] + ".zip"}]) | {
                "line_no": 5000 + 70 * len(extra_rows)
            }
            extra_rows.append(
                row | source_location | {field: value, "fetched_at": fetched_at}
            )
    return rng.sample(rows + extra_rows, len(rows) + len(extra_rows))


def _generate_archives(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    """Build ZIP archives for the first days of three symbols, corrupting some of them."""
    archives = []
    for feed in FEEDS:
        lines_by_path = defaultdict(list)
        fields = (
            [*feed.fields.values(), "symbol", feed.time_field]
            if feed.has_header
            else schemas.KLINES.names[3:-1]
        )
        for row in tables[feed.table]:
            if row["symbol"] in ("AUSDT", 'É"USDT', "UNLISTEDUSDT") and row[
                "fetched_at"
            ] < timestamp_at(300):
                values = (row.get(field) for field in fields)
                lines_by_path[row["path"]].append(
                    ",".join("" if value is None else str(value) for value in values)
                )
        for path, lines in sorted(lines_by_path.items()):
            header = [",".join(fields)] if feed.has_header or rng.random() < 0.3 else []
            lines.insert(
                rng.randrange(len(lines)),
                rng.choice(["", "", "", "", "", "", ",", "n/a", " 1,1"]),
            )
            content = make_zip(rng.choice(["\n", "\r\n"]).join(header + lines))
            is_truncated = rng.random() < 0.05
            archives.append(
                {
                    "path": path,
                    "fetched_at": timestamp_at(0),
                    "content": content[:-30] if is_truncated else content,
                }
            )
    return archives


def _generate_spec_responses(rng: random.Random, symbols: list[str]) -> list[dict]:
    def make_contract_spec(symbol: str) -> dict:
        filters = [
            {"filterType": "PRICE_FILTER", "tickSize": "9"},
            {
                "filterType": "PRICE_FILTER",
                "tickSize": rng.choice(["0.00000001", "1e-8", "0.10"]),
            },
            {"filterType": "LOT_SIZE", "stepSize": "0.001", "minQty": "1"},
            {"filterType": "MARKET_LOT_SIZE", "stepSize": "5", "minQty": "5"},
            {"filterType": "MIN_NOTIONAL"} | rng.choice([{"notional": "5"}] * 5 + [{}]),
        ]
        return {
            "symbol": symbol,
            "baseAsset": rng.choice([symbol[:-4], "", ' a, "b"\n']),
            "quoteAsset": "USDT",
            "contractType": "PERPETUAL",
            "status": rng.choice(["TRADING"] * 6 + ["BREAK", None]),
            "onboardDate": rng.choice(
                [
                    0,
                    epoch_millis_at(-999) + 1,
                    epoch_millis_at(0),
                    epoch_millis_at(24 * 151),
                ]
            ),
            "deliveryDate": rng.choice([0, 4102444800000]),
            "filters": rng.choice([filters] * 9 + [[]]),
        }

    bodies = [
        json.dumps(
            {
                "symbols": [
                    make_contract_spec(symbol) for symbol in rng.choices(symbols, k=4)
                ]
            }
        )
        for _ in range(80)
    ]
    bodies += [
        None,
        "",
        '{"code": 0, "msg": "refused"}',
        bodies[0][:-2],
        bodies[1] + "x",
        '{"symbols": []}',
    ]
    return [
        {
            "payload_id": payload_id,
            "fetched_at": timestamp_at(rng.randrange(0, 150, 5)),
            "http_status": 200,
            "body": body,
        }
        for payload_id, body in enumerate(bodies)
    ]


def _generate_cache_entries(
    rng: random.Random, symbols: list[str], end_hour: int
) -> list[dict]:
    def choose_weighted(common_value, *rare_values):
        return rng.choice([common_value] * 9 + list(rare_values))

    return [
        {
            "entry_id": entry_id,
            "symbol": rng.choice(symbols),
            "written_at": timestamp_at(rng.choice([0, 9 * end_hour])),
            "code_version": choose_weighted("1.10", "1.1", None),
            "cutoff": choose_weighted(
                timestamp_at(end_hour - 1).date(), timestamp_at(0).date(), None
            ),
            "row_count": choose_weighted(100, 3, None),
            "null_open_count": choose_weighted(3, None),
        }
        for entry_id in range(40)
    ]
