"""Trading activity statistics and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.analytics import activity, anomalies, fees
from lotbook.functions.clock import first_of_quarter
from lotbook.plans.alerts import report_errors
from lotbook.queries import VALUATION_DAY
from lotbook.queries.market_data import trading_sessions
from lotbook.sources.snapshot import Snapshot


def trades_by_session(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate trades by exchange session: pre-market, regular, post-market and off-hours."""
    ledger = Snapshot(spark, snapshot_dir).ledger
    return activity.trades_by_session(ledger, trading_sessions(spark, snapshot_dir))


def trade_size_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of trade size per month and currency."""
    return activity.trade_size_quantiles(Snapshot(spark, snapshot_dir).ledger)


def rolling_active_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the tickers and holdings traded in the 30-day window ending on each day."""
    return activity.rolling_active_counts(Snapshot(spark, snapshot_dir).ledger)


def most_traded_tickers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the tickers that account for at least 1% of a quarter's trades."""
    return activity.most_traded_tickers(Snapshot(spark, snapshot_dir).ledger)


def fee_model(
    spark: SparkSession, snapshot_dir: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Predict fees for this quarter's trades and trades without a fee, training on the rest."""
    predictions = fees.fee_model(
        Snapshot(spark, snapshot_dir).ledger, first_of_quarter(as_of)
    )
    report_errors(predictions, "fees", "predicted_fees", "baseline_fees")
    return predictions.drop("baseline_fees")


def trade_anomaly_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score how anomalous each trade's size, price, fee and timing are for its account."""
    snapshot = Snapshot(spark, snapshot_dir)
    return anomalies.trade_anomaly_scores(snapshot.ledger, snapshot.bars)
