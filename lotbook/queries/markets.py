"""Queries for price history statistics and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.analytics import comovement, prices, risk, volatility
from lotbook.functions.clock import first_of_quarter, first_of_year, within
from lotbook.operators.bars import without_fx
from lotbook.plans.alerts import report_errors
from lotbook.queries import VALUATION_DAY
from lotbook.sources.snapshot import Snapshot


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's cleaned daily close and return in quote and reporting currencies."""
    snapshot = Snapshot(spark, folder)
    return prices.daily_returns(snapshot.bars, snapshot.rates)


def rolling_price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moving average, volatility and 52-week range per security and day."""
    return prices.rolling_price_statistics(Snapshot(spark, folder).bars)


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return prices.resample_bars(Snapshot(spark, folder).bars)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's maximum drawdown and recovery date."""
    return prices.max_drawdown(Snapshot(spark, folder).bars)


def security_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's market beta."""
    return risk.security_beta(
        prices.local_currency_returns(without_fx(Snapshot(spark, folder).bars))
    )


def leading_return_factor(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Compute each security's loading on the dominant factor in year-to-date returns."""
    returns = prices.local_currency_returns(without_fx(Snapshot(spark, folder).bars))
    return comovement.leading_return_factor(returns, first_of_year(as_of), as_of)


def similar_securities(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Find pairs of securities with highly similar daily returns in the quarter to date."""
    returns = prices.local_currency_returns(Snapshot(spark, folder).bars)
    return comovement.find_similar_securities(returns, first_of_quarter(as_of), as_of)


def volatility_forecast(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Compare each security's out-of-sample daily volatility forecast with this month's actual."""
    returns = prices.local_currency_returns(Snapshot(spark, folder).bars)
    forecast = volatility.volatility_forecast(returns, as_of.replace(day=1))
    report_errors(forecast, "actual_move", "predicted_move", "baseline_move")
    return forecast.drop("baseline_move")


def security_clusters(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Group securities into five clusters by year-to-date volatility and trading activity."""
    is_year_to_date = within("timestamp", first_of_year(as_of), as_of)
    return volatility.security_clusters(
        Snapshot(spark, folder).bars.filter(is_year_to_date)
    )
