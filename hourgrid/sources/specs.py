"""Parse contract specifications from saved JSON responses of the exchange's specification API.

Once parsed as STRING, a JSON string is indistinguishable from an object or a number with the same text. To preserve the
distinction, every string, including keys, is prefixed with an underscore before a response is parsed.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    max_by,
    posexplode_outer,
    regexp_replace,
    struct,
    timestamp_millis,
    when,
)

from hourgrid import schemas
from hourgrid.functions.parsing import parse_decimal, parse_integer

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Entries and filters are first parsed as raw strings, so a malformed one does not invalidate the others.
_RESPONSE_SCHEMA = "_symbols ARRAY<STRING>"
_ENTRY_SCHEMA = (
    "_symbol STRING, _baseAsset STRING, _quoteAsset STRING, _marginAsset STRING, _contractType STRING, "
    "_status STRING, _onboardDate STRING, _deliveryDate STRING, _filters ARRAY<STRING>"
)
_FILTER_SCHEMA = "MAP<STRING, STRING>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The years 1 to 9999, in epoch milliseconds.
_VALID_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_spec_entries(responses: DataFrame) -> DataFrame:
    """Explode valid responses into rows of ``symbol``, ``fetched_at``, ``payload_id``, ``position`` and ``entry``.

    Null, truncated and error bodies produce no rows.
    """
    # Wrap the body in an array with a sentinel, which ends up second only if the body is one complete JSON value.
    sentinel = uuid.uuid4().hex
    wrapped = concat(
        lit("["),
        regexp_replace("body", _JSON_STRING_PATTERN, '"_$1"'),
        lit(f',"{sentinel}"]'),
    )
    parsed = responses.withColumn(
        "values",
        explode(array(from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS))),
    )
    exploded = posexplode_outer(
        from_json(get("values", 0), _RESPONSE_SCHEMA)["_symbols"]
    ).alias("position", "text")
    raw_entries = parsed.filter(get("values", 1) == sentinel).select(
        "fetched_at", "payload_id", exploded
    )
    entries = raw_entries.withColumn(
        "entry", explode(array(from_json("text", _ENTRY_SCHEMA)))
    ).drop("text")
    return entries.withColumn("symbol", _text("entry._symbol")).filter(
        col("symbol").isNotNull()
    )


def get_latest_specs(entries: DataFrame, *group_columns: str) -> DataFrame:
    """Return the typed specification from the latest entry per symbol and any additional ``group_columns``."""
    latest_entry = max_by("entry", struct("fetched_at", "payload_id", "position"))
    latest_df = entries.groupBy("symbol", *group_columns).agg(
        latest_entry.alias("entry")
    )
    specs = latest_df.withColumn(
        "filters",
        expr(f"transform(entry._filters, text -> from_json(text, '{_FILTER_SCHEMA}'))"),
    )
    specs = specs.withColumns(
        {
            "price": _get_last_filter("PRICE_FILTER"),
            "lot": _get_last_filter("LOT_SIZE"),
            "floor": _get_last_filter("MIN_NOTIONAL"),
        }
    )
    notional_expr = "IF(NOT map_contains_key(floor, '_notional'), '0', floor._notional)"
    return specs.select(
        "symbol",
        *group_columns,
        _text("entry._baseAsset").alias("base_asset"),
        _text("entry._quoteAsset").alias("quote_asset"),
        _text("entry._marginAsset").alias("margin_asset"),
        _text("entry._contractType").alias("contract_type"),
        _parse_epoch_millis("entry._onboardDate").alias("listing_time"),
        _parse_epoch_millis("entry._deliveryDate").alias("delivery_time"),
        _text("entry._status").alias("status"),
        parse_decimal(_extract_numeric_text("price._tickSize")).alias("tick_size"),
        parse_decimal(_extract_numeric_text("lot._stepSize")).alias("lot_size"),
        parse_decimal(_extract_numeric_text("lot._minQty")).alias("min_qty"),
        parse_decimal(_extract_numeric_text(notional_expr)).alias("min_notional"),
    )


def parse_contract_specs(responses: DataFrame) -> DataFrame:
    """Return one typed row per symbol, taken entirely from its latest entry by fetch time, payload ID and position."""
    return get_latest_specs(parse_spec_entries(responses)).select(
        *schemas.CONTRACT_SPECS.names
    )


def _get_last_filter(kind: str) -> Column:
    return expr(
        f"try_element_at(filter(filters, item -> item._filterType = '_{kind}'), -1)"
    )


def _text(field: str) -> Column:
    """Return the value without its underscore prefix if it is a JSON string, otherwise null."""
    return expr(f"IF(startswith({field}, '_'), substr({field}, 2), NULL)")


def _extract_numeric_text(field: str) -> str:
    """Return a SQL expression for the text of a quoted or unquoted JSON number."""
    return f"regexp_replace({field}, '^_', '')"


def _parse_epoch_millis(field: str) -> Column:
    """Parse epoch milliseconds into a timestamp, returning null for 0 and out-of-range values."""
    millis = parse_integer(_extract_numeric_text(field))
    return when(
        millis.between(*_VALID_EPOCH_MILLIS_RANGE) & (millis != 0),
        timestamp_millis(millis),
    )
