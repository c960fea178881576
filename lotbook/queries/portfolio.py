"""Queries for portfolio performance, exposure and risk."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from lotbook.analytics import performance, risk
from lotbook.analytics.prices import daily_returns
from lotbook.operators.valuation import (
    ACCOUNT_POSITION_KEYS,
    HOLDING_KEYS,
    POSITION_KEYS,
    mark_to_market,
    get_open_holdings,
)
from lotbook.queries import VALUATION_DAY
from lotbook.sources.snapshot import Snapshot


def daily_position_values(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Mark each holding to market on every calendar day of its history."""
    snapshot = Snapshot(spark, folder)
    return performance.daily_position_values(
        snapshot.ledger, snapshot.bars, snapshot.rates, as_of
    )


def portfolio_daily_performance(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Compute daily portfolio value, P&L and time-weighted return."""
    return performance.portfolio_daily_performance(
        daily_position_values(spark, folder, as_of)
    )


def money_weighted_return(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Compute each holding's annual internal rate of return (IRR)."""
    snapshot = Snapshot(spark, folder)
    return performance.money_weighted_return(snapshot.ledger, snapshot.bars, as_of)


def exposure_rollup(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Roll up portfolio value by currency, exchange and instrument type, with subtotals."""
    snapshot = Snapshot(spark, folder)
    return risk.exposure_rollup(
        _mark_holdings_to_market(snapshot, as_of, POSITION_KEYS), snapshot.securities
    )


def top_holdings_by_account(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return each account's ten largest holdings and its concentration."""
    snapshot = Snapshot(spark, folder)
    return risk.top_holdings_by_account(
        _mark_holdings_to_market(snapshot, as_of, ACCOUNT_POSITION_KEYS)
    )


def historical_value_at_risk(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Compute each account's one-day 99% value at risk (VaR) from the past year's daily returns."""
    snapshot = Snapshot(spark, folder)
    holdings = _mark_holdings_to_market(snapshot, as_of, ACCOUNT_POSITION_KEYS)
    return risk.historical_value_at_risk(holdings, _past_year_returns(snapshot, as_of))


def holding_correlations(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Compute daily return correlations among the 100 largest holdings over the past year."""
    snapshot = Snapshot(spark, folder)
    holdings = _mark_holdings_to_market(snapshot, as_of, HOLDING_KEYS)
    return risk.holding_correlations(holdings, _past_year_returns(snapshot, as_of))


def _mark_holdings_to_market(
    snapshot: Snapshot, as_of: date, keys: Sequence[str]
) -> DataFrame:
    return mark_to_market(
        get_open_holdings(snapshot.ledger, as_of, keys),
        snapshot.bars,
        snapshot.rates,
        as_of,
    )


def _past_year_returns(snapshot: Snapshot, as_of: date) -> DataFrame:
    day = col("day")
    in_trailing_year = (day > add_months(lit(as_of), -12)) & (day <= as_of)
    return daily_returns(snapshot.bars, snapshot.rates).filter(in_trailing_year)
