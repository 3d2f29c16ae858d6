"""Statistical models of the panel's returns."""

from pyspark.sql import DataFrame, SparkSession

from hourgrid.models import (
    bootstrap,
    correlation,
    direction,
    peer_groups,
    principal_component,
    regression,
    volatility,
)
from hourgrid.operators.panel import build_panel, resolve_grid
from hourgrid.operators.trend import add_trend_signal
from hourgrid.sources.market_data import MarketData


def correlated_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's five most correlated symbols by hourly return, for hedges and pair trades."""
    return correlation.correlated_neighbours(MarketData(spark, folder).panel())


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into connected components linked by strongly correlated returns."""
    return correlation.correlation_clusters(MarketData(spark, folder).panel())


def market_principal_component(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's loading on the first principal component of hourly returns."""
    return principal_component.market_principal_component(
        MarketData(spark, folder).panel()
    )


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's EWMA volatility and volatility-scaled returns over its full history."""
    return volatility.ewma_volatility(MarketData(spark, folder).panel())


def volatility_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1, 1) model to each symbol's hourly returns and forecast next-hour and next-day volatility."""
    return volatility.fit_garch_models(MarketData(spark, folder).panel())


def bootstrap_return_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each symbol's mean daily trend-following return."""
    return bootstrap.bootstrap_return_interval(
        add_trend_signal(MarketData(spark, folder).panel())
    )


def hourly_factor_premia(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly momentum and funding premia with a cross-sectional regression on both factors."""
    return regression.hourly_factor_premia(
        MarketData(spark, folder).panel("funding_rate")
    )


def walk_forward_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Refit a linear model of next-hour returns each day on past data only, and evaluate it on that day."""
    return regression.walk_forward_return_model(
        MarketData(spark, folder).panel("funding_rate")
    )


def return_direction_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the first 70% of hours and predict the probability of a positive next-hour return for the rest."""
    data = MarketData(spark, folder)
    readings = data.readings("close", "volume", "funding_rate")
    grid = resolve_grid(readings)
    return direction.return_direction_classifier(
        build_panel(readings, data.universe(), grid), grid
    )


def symbol_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into four peer groups by volatility, liquidity and funding."""
    return peer_groups.symbol_behaviour_clusters(
        MarketData(spark, folder).panel("funding_rate")
    )
