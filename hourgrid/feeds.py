"""Definitions of the four market feeds: storage location, file naming and output columns."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructType

from hourgrid import schemas


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a raw market data feed.

    Attributes:
        name: the feed's directory in the archive tree, and its label in reports.
        table: the table that holds its unpacked records.
        schema: that table's schema.
        tag: the middle part of its file names, ``{symbol}-{tag}-{period}.zip``.
        time_field: the event time field.
        fields: mapping from output column to source field.
        has_header: whether files have a header row. Files with a header are parsed strictly, others leniently.
        has_monthly_files: whether the feed delivers monthly files in addition to daily ones.
    """

    name: str
    table: str
    schema: StructType
    tag: str
    time_field: str
    fields: dict[str, str]
    has_header: bool = False
    has_monthly_files: bool = True

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def has_text_time(self) -> bool:
        """Whether timestamps are stored as strings instead of epoch milliseconds."""
        return self.schema[self.time_field].dataType == StringType()


CANDLES = Feed(
    name="klines",
    table="klines",
    schema=schemas.KLINES,
    tag="1h",
    time_field="open_time",
    fields={name: name for name in [*schemas.OHLCV, "quote_volume"]},
)
FUNDING = Feed(
    name="fundingRate",
    table="funding_rates",
    schema=schemas.FUNDING_RATES,
    tag="fundingRate",
    time_field="calc_time",
    fields={"funding_rate": "last_funding_rate"},
    has_header=True,
)
MARK_PRICE = Feed(
    name="markPrice",
    table="mark_klines",
    schema=schemas.MARK_KLINES,
    tag="1h",
    time_field="open_time",
    fields={"mark_price": "close"},
)
OPEN_INTEREST = Feed(
    name="openInterest",
    table="oi_metrics",
    schema=schemas.OI_METRICS,
    tag="metrics",
    time_field="create_time",
    fields={"open_interest": "sum_open_interest_value"},
    has_header=True,
    has_monthly_files=False,
)

FEEDS = (CANDLES, FUNDING, MARK_PRICE, OPEN_INTEREST)

# The columns from the three non-candle feeds, and all feed columns in a full panel.
AUXILIARY_COLUMNS = ("funding_rate", "mark_price", "open_interest")
PANEL_INPUTS = (*schemas.OHLCV, *AUXILIARY_COLUMNS)
