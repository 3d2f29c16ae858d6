"""Explicit schemas for the raw and published tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_feed_schema(**fields: DataType) -> StructType:
    return _build_schema(
        symbol=_TEXT, path=_TEXT, line_no=_LONG, **fields, fetched_at=_TIME
    )


KEY_COLUMNS = ["symbol", "timestamp"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV = [*PRICE_COLUMNS, "volume"]

KLINES = _build_feed_schema(
    open_time=_LONG,
    open=_DOUBLE,
    high=_DOUBLE,
    low=_DOUBLE,
    close=_DOUBLE,
    volume=_DOUBLE,
    close_time=_LONG,
    quote_volume=_DOUBLE,
    trade_count=_LONG,
    taker_buy_volume=_DOUBLE,
)
MARK_KLINES = _build_feed_schema(open_time=_LONG, close=_DOUBLE)
FUNDING_RATES = _build_feed_schema(
    calc_time=_LONG, funding_interval_hours=IntegerType(), last_funding_rate=_DOUBLE
)
OI_METRICS = _build_feed_schema(
    create_time=_TEXT,
    sum_open_interest=_DOUBLE,
    sum_open_interest_value=_DOUBLE,
    long_short_ratio=_DOUBLE,
)
FEED_ARCHIVES = _build_schema(path=_TEXT, fetched_at=_TIME, content=BinaryType())
ARCHIVE_LISTING = _build_schema(path=_TEXT, size_bytes=_LONG, modified_at=_TIME)
EXCHANGE_INFO = _build_schema(
    payload_id=_LONG, fetched_at=_TIME, http_status=IntegerType(), body=_TEXT
)
SYMBOL_LISTS = _build_schema(list_id=_LONG, body=_TEXT)
CACHE_ENTRIES = _build_schema(
    entry_id=_LONG,
    symbol=_TEXT,
    written_at=_TIME,
    code_version=_TEXT,
    cutoff=DateType(),
    row_count=_LONG,
    null_open_count=_LONG,
)

PANEL = _build_schema(
    timestamp=_TIME,
    open=_DOUBLE,
    high=_DOUBLE,
    low=_DOUBLE,
    close=_DOUBLE,
    volume=_DOUBLE,
    data_quality=_TEXT,
    funding_rate=_DOUBLE,
    mark_price=_DOUBLE,
    open_interest=_DOUBLE,
    symbol=_TEXT,
    is_active=BooleanType(),
    dollar_volume=_DOUBLE,
    next_funding_rate=_DOUBLE,
    ret_1h=_DOUBLE,
    fwd_ret_1h=_DOUBLE,
)
PANEL_NUMERIC_COLUMNS = [field.name for field in PANEL if field.dataType == _DOUBLE]

CONTRACT_SPECS = _build_schema(
    symbol=_TEXT,
    base_asset=_TEXT,
    quote_asset=_TEXT,
    margin_asset=_TEXT,
    contract_type=_TEXT,
    listing_time=_TIME,
    delivery_time=_TIME,
    status=_TEXT,
    tick_size=_DOUBLE,
    lot_size=_DOUBLE,
    min_qty=_DOUBLE,
    min_notional=_DOUBLE,
)
SYMBOL_TABLE = StructType(
    CONTRACT_SPECS.fields
    + _build_schema(
        first_trade_time=_TIME, last_trade_time=_TIME, first_funding_time=_TIME
    ).fields
)
MANIFEST = _build_schema(
    build_version=_TEXT,
    snapshot_date_time=_TEXT,
    data_range=_TEXT,
    cutoff=_TEXT,
    symbols=_LONG,
    universe_hash=_TEXT,
    rows=_LONG,
    size_mb=_DOUBLE,
    fields=ArrayType(_TEXT),
    loader_version=_TEXT,
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
