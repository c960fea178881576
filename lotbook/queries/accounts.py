"""Queries for FX rates, cost basis, positions, P&L and statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from lotbook.analytics import gains, ledger_checks, performance, splits, statements
from lotbook.functions.trades import pairs
from lotbook.operators import enrichment, fx, valuation
from lotbook.operators.bars import SERIES, without_fx
from lotbook.operators.cost_basis import (
    WEIGHTED_AVERAGE,
    compute_cost_basis,
    find_uncosted_histories,
)
from lotbook.operators.lots import FIFO, LIFO
from lotbook.operators.responses import (
    HISTORY_RANGE,
    decode_responses,
    get_latest_histories,
)
from lotbook.operators.valuation import (
    ACCOUNT_POSITION_KEYS,
    POSITION_KEYS,
    PROFIT_COLUMNS,
)
from lotbook.plans import daily_run
from lotbook.plans.alerts import report_tickers
from lotbook.queries import LAST_REPORT_DAY, VALUATION_DAY
from lotbook.queries.workspace import copy_stores
from lotbook.schemas import QUOTE_SCHEMA
from lotbook.session import materialize_to_parquet
from lotbook.sources.snapshot import Snapshot


def daily_fx(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return gap-filled daily FX rates from the first trade to the valuation date."""
    snapshot = Snapshot(spark, folder)
    return fx.daily_fx(snapshot.ledger, snapshot.rates, as_of)


def trade_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the FX rate and its quote date for each ledger row."""
    snapshot = Snapshot(spark, folder)
    trades_with_fx = fx.join_trade_fx_rates(snapshot.ledger, snapshot.rates)
    return trades_with_fx.select(
        "seq", to_date("date").alias("day"), "currency", "to_sgd", "rate_day"
    )


def enrich_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each ledger row with its FX rate, running quantity, cost, values and cash flows."""
    snapshot = Snapshot(spark, folder)
    return enrichment.enrich_ledger(snapshot.ledger.drop("account"), snapshot.rates)


def cost_weighted_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running weighted-average cost basis per ticker."""
    return _running_cost(Snapshot(spark, folder), WEIGHTED_AVERAGE, "uncosted")


def cost_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running FIFO cost basis per ticker."""
    return _running_cost(Snapshot(spark, folder), FIFO, "oversold")


def cost_lifo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running LIFO cost basis per ticker."""
    return _running_cost(Snapshot(spark, folder), LIFO, "oversold")


def value_positions(
    spark: SparkSession,
    folder: str,
    as_of: date = VALUATION_DAY,
    method: str = WEIGHTED_AVERAGE,
) -> DataFrame:
    """Return position quantity, cost, market value and P&L in quote and reporting currencies."""
    snapshot = Snapshot(spark, folder)
    return valuation.value_positions(snapshot.ledger, snapshot.bars, as_of, method)


def open_positions(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return valuations for open positions only."""
    return valuation.open_positions(value_positions(spark, folder, as_of))


def nightly_close(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Run the nightly ledger sync, market data feed and valuation, and return the positions."""
    snapshot = Snapshot(spark, folder)
    return daily_run.nightly_close(
        snapshot.sheet, snapshot.payloads, copy_stores(snapshot), as_of
    )


def explain_pnl_change(
    spark: SparkSession,
    folder: str,
    as_of: date = VALUATION_DAY,
    since: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Attribute P&L changes to late trades, data revisions, prices, FX, income and trading."""
    snapshot = Snapshot(spark, folder)
    return daily_run.close_and_explain(
        snapshot.sheet, snapshot.payloads, copy_stores(snapshot), since, as_of
    )


def positions_by_account(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Value positions by account, with a separate cost basis for each."""
    snapshot = Snapshot(spark, folder)
    return valuation.value_positions_by_account(
        snapshot.ledger, snapshot.bars, as_of
    ).select(
        *ACCOUNT_POSITION_KEYS,
        "quantity_signed",
        *pairs("cum_cost", "cashflow", "income"),
        "latest_px",
        "to_sgd",
        *pairs("market_value"),
        *PROFIT_COLUMNS,
    )


def positions_in_other_currency(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY, currency: str = "USD"
) -> DataFrame:
    """Value positions in another reporting currency using cross rates."""
    snapshot = Snapshot(spark, folder)
    rates = snapshot.rates.reported_in(currency)
    amount_columns = pairs("cum_cost", "cashflow", "income", "market_value") + list(
        PROFIT_COLUMNS
    )
    return valuation.value_positions(
        snapshot.ledger, snapshot.bars, as_of, rates=rates
    ).select(
        *POSITION_KEYS,
        "quantity_signed",
        col("to_sgd").alias(f"to_{currency.lower()}"),
        *(name for name in amount_columns if name.endswith("_gc")),
    )


def month_end_positions(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return the position report as of each past month end."""
    snapshot = Snapshot(spark, folder)
    return performance.month_end_positions(
        snapshot.ledger, snapshot.bars, snapshot.rates, as_of
    )


def unreliable_valuations(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Find open positions with a missing, null or stale price, or a missing FX rate."""
    positions = open_positions(spark, folder, as_of)
    return ledger_checks.unreliable_valuations(
        positions, Snapshot(spark, folder).bars, as_of
    )


def pnl_by_cost_method(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return each position's realised and unrealised P&L under each cost method."""
    snapshot = Snapshot(spark, folder)
    return gains.pnl_by_cost_method(
        snapshot.ledger, snapshot.bars, snapshot.rates, as_of
    )


def open_lots(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return open lots under FIFO and LIFO, with cost, age and unrealised P&L."""
    snapshot = Snapshot(spark, folder)
    return _report_oversells(
        gains.open_lots(snapshot.ledger, snapshot.bars, snapshot.rates, as_of)
    )


def realised_gains_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Match sales to lots in FIFO order and return the realised gain per match."""
    return _realised_gains(Snapshot(spark, folder), FIFO)


def realised_gains_lifo(spark: SparkSession, folder: str) -> DataFrame:
    """Match sales to lots in LIFO order and return the realised gain per match."""
    return _realised_gains(Snapshot(spark, folder), LIFO)


def realised_pnl_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate realised P&L and dividend income by month."""
    snapshot = Snapshot(spark, folder)
    return gains.realised_pnl_by_month(snapshot.ledger, snapshot.rates)


def currency_pnl_attribution(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Split P&L per currency into security and FX components."""
    return gains.currency_pnl_attribution(value_positions(spark, folder, as_of))


def cash_flow_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly cash flows and running balances by account and currency."""
    snapshot = Snapshot(spark, folder)
    return statements.cash_flow_statement(snapshot.ledger, snapshot.rates)


def holding_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each round trip from position open to close, with its net cash flow."""
    return statements.holding_episodes(Snapshot(spark, folder).ledger)


def dividend_yield(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return each holding's yields and its dividends for the trailing and prior 12 months."""
    positions = positions_by_account(spark, folder, as_of)
    return statements.dividend_yield(positions, Snapshot(spark, folder).ledger, as_of)


def share_splits(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return confirmed share splits and candidates from price jumps and corporate actions."""
    snapshot = Snapshot(spark, folder)
    histories = get_latest_histories(decode_responses(snapshot.payloads, HISTORY_RANGE))
    detected_splits = splits.detect_splits(
        without_fx(snapshot.bars), histories, snapshot.corporate_actions
    )
    return detected_splits.filter(col("day") <= as_of)


def split_adjusted_positions(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return positions with all trades adjusted for subsequent confirmed splits."""
    snapshot = Snapshot(spark, folder)
    return _build_restatement(snapshot, as_of).positions(
        snapshot.ledger, snapshot.bars, snapshot.rates
    )


def split_adjusted_lots(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return open lots with all trades adjusted for subsequent confirmed splits."""
    snapshot = Snapshot(spark, folder)
    return _report_oversells(
        _build_restatement(snapshot, as_of).lots(
            snapshot.ledger, snapshot.bars, snapshot.rates
        )
    )


def split_adjusted_prices(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return all stored bars adjusted for subsequent confirmed splits."""
    snapshot = Snapshot(spark, folder)
    adjusted_bars = _build_restatement(snapshot, as_of).prices(snapshot.bars)
    return adjusted_bars.select(
        "bar_id", *SERIES, "timestamp", *QUOTE_SCHEMA.names, "split_factor"
    )


def _build_restatement(snapshot: Snapshot, as_of: date) -> splits.SplitAdjuster:
    return splits.SplitAdjuster(
        share_splits(snapshot.spark, snapshot.folder, as_of), as_of
    )


def _running_cost(snapshot: Snapshot, method: str, issue: str) -> DataFrame:
    """Materialize running costs to Parquet so the alert scans only row groups with null costs."""
    trades_with_cost = compute_cost_basis(
        snapshot.ledger.drop("security_name", "account"), snapshot.rates, method
    )
    null_cost_date = when(col("cum_cost_qc").isNull(), col("date")).alias("date")
    costs = materialize_to_parquet(
        trades_with_cost.select("seq", "ticker", null_cost_date, *pairs("cum_cost")),
        "costs",
    )
    report_tickers(find_uncosted_histories(costs), issue)
    return costs.drop("date")


def _realised_gains(snapshot: Snapshot, method: str) -> DataFrame:
    return _report_oversells(
        gains.realised_gains(snapshot.ledger, snapshot.rates, method)
    )


def _report_oversells(report: gains.LotReport) -> DataFrame:
    report_tickers(report.oversold, "oversold")
    return report.rows
