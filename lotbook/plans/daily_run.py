"""Scheduled pipelines: the market data feed, the initial load and the nightly close.

Every stage is atomic and idempotent, so an interrupted job can safely be rerun.
"""

import logging
import time
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.analytics.profit_change import attribute_profit_change
from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.trades import TRADE_ORDER, is_uncountable
from lotbook.operators.cost_basis import WEIGHTED_AVERAGE, validate_cost_method
from lotbook.operators.fx import FxRates
from lotbook.operators.securities import (
    summarize_market_data,
    select_refresh_targets,
    ticker_universe,
)
from lotbook.operators.timeline import Timeline
from lotbook.operators.valuation import (
    get_latest_holding_prices,
    select_trades_as_of,
    value_positions,
)
from lotbook.plans.alerts import report_tickers
from lotbook.plans.ledger_sync import sync_ledger
from lotbook.plans.price_loads import backfill_prices, ingest_daily_prices
from lotbook.plans.security_master import refresh_securities
from lotbook.session import run_concurrently, materialize
from lotbook.sources.stores import PriceStore, StoreLocations, ledger_table

RETRY_DELAY_SECONDS = 5

_log = logging.getLogger(__name__)
_Result = TypeVar("_Result")


def run_market_data_feed(
    payloads: DataFrame,
    ledger: DataFrame,
    stores: StoreLocations,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Rebuild the security master, upsert the daily bars, and summarise both stores per symbol."""
    ids = materialize(ticker_universe(ledger, conventions))

    def run_feed() -> DataFrame:
        master = refresh_securities(payloads, ids, stores.master, conventions)
        prices = ingest_daily_prices(payloads, ids, stores.prices, conventions)
        return summarize_market_data(master.read(), prices.bars(), conventions)

    return retry_once(run_feed)


def bootstrap_market_data(
    payloads: DataFrame,
    ledger: DataFrame,
    stores: StoreLocations,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Create the security master, backfill prices, ingest daily bars, and return a summary."""
    ids = materialize(ticker_universe(ledger, conventions))
    master = refresh_securities(payloads, ids, stores.master, conventions).read()
    backfill_prices(
        payloads, select_refresh_targets(master), stores.prices, conventions
    )
    prices = ingest_daily_prices(payloads, ids, stores.prices, conventions)
    return summarize_market_data(master, prices.bars(), conventions)


def nightly_close(
    sheet: DataFrame,
    payloads: DataFrame,
    stores: StoreLocations,
    as_of: date,
    method: str = WEIGHTED_AVERAGE,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Sync the ledger, run the feed for its tickers, and value positions from the updated data."""
    validate_cost_method(method)
    ledger = retry_once(lambda: sync_ledger(sheet, stores.ledger))
    run_market_data_feed(payloads, ledger.read(), stores, conventions)
    return value_stores(sheet.sparkSession, stores, as_of, method, conventions)


def close_and_explain(
    sheet: DataFrame,
    payloads: DataFrame,
    stores: StoreLocations,
    last_report_date: date,
    as_of: date,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Run the nightly close and attribute each position's P&L change since ``last_report_date``.

    Opening P&L is computed from the state of the stores when the job starts. Total P&L does not
    depend on cost basis, so cost is only computed for the closing valuation.
    """
    spark = sheet.sparkSession

    def read_snapshots() -> tuple[DataFrame, DataFrame]:
        ledger = ledger_table(spark, stores.ledger).require()
        return ledger.read(), PriceStore(spark, stores.prices).bars()

    def build_valuation_fn(bars: DataFrame) -> Callable[..., DataFrame]:
        """Return a function that values any ledger at the last report date.

        FX rates and prices are loaded once and reused across calls.
        """
        rates = FxRates.from_bars(bars, conventions)
        rates.load()
        prices = materialize(get_latest_holding_prices(bars, last_report_date))
        return partial(
            value_positions,
            bars=bars,
            as_of=last_report_date,
            rates=rates,
            prices=prices,
            costed=False,
        )

    old_ledger, old_bars = read_snapshots()
    # The loads do not modify existing snapshots, so those can be read concurrently.
    current, value_with_old_bars = run_concurrently(
        spark,
        partial(nightly_close, sheet, payloads, stores, as_of, conventions=conventions),
        partial(build_valuation_fn, old_bars),
    )
    ledger, bars = read_snapshots()
    # The synced ledger is a superset of the old one, so one skew detection pass covers both.
    timeline, value_with_new_bars = run_concurrently(
        spark,
        partial(
            Timeline.plan,
            select_trades_as_of(ledger, last_report_date),
            ["ticker"],
            TRADE_ORDER,
        ),
        partial(build_valuation_fn, bars),
    )
    reported = value_with_old_bars(old_ledger, timeline=timeline)
    with_new_trades = value_with_old_bars(ledger, timeline=timeline)
    with_new_market_data = value_with_new_bars(ledger, timeline=timeline)
    return attribute_profit_change(
        reported, with_new_trades, with_new_market_data, current
    )


def value_stores(
    spark: SparkSession,
    stores: StoreLocations,
    as_of: date,
    method: str = WEIGHTED_AVERAGE,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Value the stored ledger at the stored prices, and report tickers with invalid quantities."""
    bars = PriceStore(spark, stores.prices).bars()
    ledger = ledger_table(spark, stores.ledger).require().read()
    invalid_trades = ledger.filter(is_uncountable())
    if not invalid_trades.isEmpty():
        report_tickers(
            invalid_trades.groupBy("ticker").agg(F.min("date").alias("since")),
            "uncountable",
        )
    return value_positions(
        ledger, bars, as_of, method, FxRates.from_bars(bars, conventions)
    )


def retry_once(job: Callable[[], _Result]) -> _Result:
    """Run an idempotent job, retrying once after a delay on a Spark or storage error."""
    try:
        return job()
    except (PySparkException, Py4JError, OSError):
        _log.warning(
            "job failed; retrying in %s seconds", RETRY_DELAY_SECONDS, exc_info=True
        )
        time.sleep(RETRY_DELAY_SECONDS)
        return job()
