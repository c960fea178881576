"""Read-only queries exposing intermediate job results for load previews and debugging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotbook.functions import trades
from lotbook.functions.trades import TRADE_ORDER, pairs
from lotbook.operators import bars, fx, responses, securities, sheet, valuation
from lotbook.operators.cost_basis import (
    COST_METHODS,
    WEIGHTED_AVERAGE,
    build_fx_rated_histories,
    with_cost,
)
from lotbook.operators.enrichment import with_running_quantity
from lotbook.operators.relational import union_by_name
from lotbook.operators.responses import DAILY_RANGE, MASTER_RANGE, decode_responses
from lotbook.operators.timeline import Timeline
from lotbook.queries import VALUATION_DAY
from lotbook.sources.snapshot import Snapshot


def normalize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid worksheet rows with typed values."""
    return sheet.filter_valid_rows(sheet.parse_sheet(Snapshot(spark, folder).sheet))


def ledger_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the worksheet rows that a sync would append."""
    snapshot = Snapshot(spark, folder)
    return sheet.get_ledger_delta(sheet.preview_load(snapshot.sheet, snapshot.ledger))


def select_refresh_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs that a backfill would cover."""
    snapshot = Snapshot(spark, folder)
    return securities.select_refresh_targets(
        snapshot.securities, snapshot.refresh_requests
    )


def assign_security_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key that a security master refresh would assign to each ID."""
    snapshot = Snapshot(spark, folder)
    attributes = securities.describe_securities(
        _decode_feed_responses(snapshot, MASTER_RANGE)
    )
    valid_ids = attributes.filter(col("reject_reason").isNull()).select("requested_id")
    return securities.assign_security_keys(
        valid_ids, securities.get_issued_keys(snapshot.securities)
    )


def split_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses that the daily load would quarantine."""
    return responses.get_rejected_responses(
        _decode_feed_responses(Snapshot(spark, folder), DAILY_RANGE)
    )


def last_bar_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated bars that the daily load would write, with lineage columns."""
    fetched_bars = responses.explode_bars(
        _decode_feed_responses(Snapshot(spark, folder), DAILY_RANGE)
    )
    return (
        bars.deduplicate_bars(fetched_bars)
        .select("origin.*", *bars.BAR_COLUMNS)
        .drop("daily")
    )


def ledger_date_bounds(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return the date range for which a valuation needs FX rates."""
    return fx.ledger_date_bounds(Snapshot(spark, folder).ledger, as_of)


def latest_fx(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return each FX pair's latest rate as of the valuation date, and when it was quoted."""
    return fx.latest_fx(Snapshot(spark, folder).rates, as_of)


def trade_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-row ledger amounts in quote and reporting currencies without a shuffle."""
    snapshot = Snapshot(spark, folder)
    amount_columns = trades.trade_amounts()
    return (
        fx.join_trade_fx_rates(snapshot.ledger, snapshot.rates)
        .withColumns(amount_columns)
        .select("seq", *amount_columns)
    )


def running_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's running quantity before and after every ledger row."""
    ledger = Snapshot(spark, folder).ledger
    timeline = Timeline.plan(ledger, ["ticker"], TRADE_ORDER)
    quantities = with_running_quantity(timeline.cut(ledger), timeline)
    return quantities.select("seq", "ticker", "cum_quantity", "lagged_cum_quantity")


def cost_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running cost basis after each ledger row under all three cost methods."""
    snapshot = Snapshot(spark, folder)
    histories = build_fx_rated_histories(
        snapshot.ledger.drop("security_name", "account"), snapshot.rates
    )
    return union_by_name(
        with_cost(*histories, method).select(
            lit(method).alias("method"), "seq", "ticker", *pairs("cum_cost")
        )
        for method in COST_METHODS
    )


def aggregate_positions(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Aggregate positions at book value, before marking to market."""
    snapshot = Snapshot(spark, folder)
    histories = build_fx_rated_histories(
        valuation.select_trades_as_of(snapshot.ledger, as_of), snapshot.rates
    )
    trades_with_cost = with_cost(*histories, WEIGHTED_AVERAGE)
    positions = valuation.aggregate_positions(trades_with_cost, valuation.POSITION_KEYS)
    return positions.withColumn(
        "quantity_signed", col("quantity_signed").cast("double")
    )


def _decode_feed_responses(snapshot: Snapshot, requested_range: str) -> DataFrame:
    return decode_responses(
        snapshot.payloads, requested_range, securities.ticker_universe(snapshot.ledger)
    )
