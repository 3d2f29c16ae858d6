"""Queries for factors, market studies and factor performance."""

from pyspark.sql import DataFrame, SparkSession

from hourgrid.operators import factors, studies
from hourgrid.operators.distributions import describe
from hourgrid.schemas import KEY_COLUMNS
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.scratch import materialize


def momentum_funding_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 24-hour momentum and average funding for each active symbol and hour."""
    df = factors.momentum_funding_factors(
        MarketData(spark, folder).panel("funding_rate")
    )
    return df.select(
        *KEY_COLUMNS, "close", "funding_rate", "mom_24h", "avg_funding_8h", "fwd_ret_1h"
    )


def vwap_deviation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the distribution of the close's deviation from the hourly VWAP for each notional measure."""
    notionals = ["dollar_volume", "quote_volume"]
    deviations = MarketData(spark, folder).panel("quote_volume")
    for notional in notionals:
        deviations = factors.vwap_deviation(deviations, notional, name=notional)
    summary = describe(
        materialize(deviations.select(*notionals), "deviations"), notionals
    )
    return summary.withColumnRenamed("column_name", "notional")


def vwap_deviation_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the close's deviation from the true hourly and 24-hour VWAP for each panel row."""
    df = factors.add_vwap_factors(MarketData(spark, folder).panel("quote_volume"))
    return df.select(
        *KEY_COLUMNS, "vwap_1h", "vwap_deviation", "vwap_24h", "vwap_24h_deviation"
    )


def rolling_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing volatility, price range and liquidity for each active symbol and hour."""
    df = factors.compute_risk_factors(MarketData(spark, folder).panel("high", "low"))
    return df.select(
        *KEY_COLUMNS,
        "vol_24h",
        "vol_168h",
        "range_24h",
        "dollar_volume_24h",
        "illiquidity_24h"
    )


def positioning_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute crowding factors from open interest, mark price and price for each active symbol and hour."""
    df = factors.positioning_factors(
        MarketData(spark, folder).panel("mark_price", "open_interest")
    )
    per_symbol_cols = ["oi_change_24h", "price_change_24h", "basis"]
    positioning = materialize(
        df.select(
            *KEY_COLUMNS, *per_symbol_cols, "regime", "open_interest", "is_active"
        ),
        "positioning",
    )
    return factors.add_open_interest_share(positioning).select(
        *KEY_COLUMNS, *per_symbol_cols, "oi_share", "regime"
    )


def factor_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute momentum and funding z-scores across each hour's active symbols, and a composite signal from both."""
    df = factors.factor_zscores(MarketData(spark, folder).panel("funding_rate"))
    return df.select(*KEY_COLUMNS, "z_momentum", "z_funding", "composite")


def rolling_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's market beta over the trailing week, and its residual return."""
    df = factors.rolling_market_beta(MarketData(spark, folder).panel())
    return df.select(
        *KEY_COLUMNS, "market_ret", "history_hours", "beta", "residual_ret"
    )


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly equal-weighted and open-interest-weighted market indexes."""
    return studies.market_index(MarketData(spark, folder).panel("open_interest"))


def max_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return studies.max_drawdowns(MarketData(spark, folder).panel())


def survivorship_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily listings and delistings, and compare the return of all symbols with that of survivors only."""
    return studies.survivorship_bias(MarketData(spark, folder).panel())


def funding_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funding paid by a long position per symbol and month, comparable across payment schedules."""
    return studies.funding_carry(
        MarketData(spark, folder).panel("funding_rate", carried=())
    )


def funding_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Measure price moves in the hours around high, low and normal funding payments."""
    return studies.funding_event_study(
        MarketData(spark, folder).panel("funding_rate", carried=())
    )


def momentum_quintile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 1-hour forward return of each hour's momentum quintiles."""
    return studies.momentum_quintile_returns(MarketData(spark, folder).panel())


def factor_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank correlation of momentum, funding and the last return with 1-, 8- and 24-hour forward returns."""
    source = MarketData(spark, folder)
    panel = factors.momentum(source.panel("funding_rate"))
    row_count = source.panel_row_count()
    return studies.factor_rank_correlation(
        panel, ["mom_24h", "funding_rate", "ret_1h"], row_count=row_count
    )
