"""Queries that decode quote responses and load and validate the security master and price store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotbook.analytics import feed_checks
from lotbook.conventions import SINGAPORE
from lotbook.functions.clock import first_of_year
from lotbook.functions.symbols import stored_symbol
from lotbook.operators import bars, responses, securities
from lotbook.operators.bars import BAR_COLUMNS
from lotbook.operators.relational import union_by_name
from lotbook.operators.responses import (
    DAILY_RANGE,
    HISTORY_RANGE,
    MASTER_RANGE,
    decode_responses,
)
from lotbook.plans import daily_run, price_loads, security_master
from lotbook.queries import VALUATION_DAY
from lotbook.queries.workspace import copy_master, copy_prices, copy_stores
from lotbook.schemas import QUOTE_SCHEMA, SECURITIES_SCHEMA
from lotbook.session import scratch_folder
from lotbook.sources.files import write_landing_files, read_bar_documents, read_payloads
from lotbook.sources.snapshot import Snapshot
from lotbook.sources.stores import PriceStore, StoreLocations


def validate_chart_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Check which landed responses can be loaded as bars, with reject reasons for the rest."""
    return responses.validate_responses(
        decode_responses(Snapshot(spark, folder).payloads)
    )


def decode_chart_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid responses by payload ID and explode them into daily bars."""
    valid_responses = responses.filter_valid_responses(
        decode_responses(Snapshot(spark, folder).payloads)
    )
    exploded_bars = responses.explode_bars(
        valid_responses.dropDuplicates(["payload_id"])
    )
    return exploded_bars.select("origin.payload_id", "origin.pos", *BAR_COLUMNS)


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each security's pre-market, regular and post-market hours in the home time zone."""
    payloads = Snapshot(spark, folder).payloads
    return securities.extract_trading_sessions(decode_responses(payloads, MASTER_RANGE))


def ticker_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs the feed must fetch and the data coverage for each."""
    snapshot = Snapshot(spark, folder)
    daily_responses = decode_responses(snapshot.payloads, DAILY_RANGE)
    return feed_checks.feed_coverage(
        snapshot.ledger, snapshot.securities, snapshot.bars, daily_responses
    )


def refresh_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the security master from the latest responses, preserving existing surrogate keys."""
    snapshot = Snapshot(spark, folder)
    ids = securities.ticker_universe(snapshot.ledger)
    master = security_master.refresh_securities(
        snapshot.payloads, ids, copy_master(snapshot)
    )
    return master.read().select(*SECURITIES_SCHEMA.names)


def security_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version of a security's attributes with its validity period (SCD Type 2)."""
    payloads = Snapshot(spark, folder).payloads
    location = scratch_folder(spark, "history")
    return security_master.write_security_history(payloads, location).read()


def ingest_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily bars for all traded tickers and return the updated price store."""
    snapshot = Snapshot(spark, folder)
    ids = securities.ticker_universe(snapshot.ledger)
    store = price_loads.ingest_daily_prices(
        snapshot.payloads, ids, copy_prices(snapshot)
    )
    return store.bars().select(*BAR_COLUMNS)


def bar_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the daily upsert would change each instrument's bar count."""
    snapshot = Snapshot(spark, folder)
    ids = securities.ticker_universe(snapshot.ledger)
    fetched_bars = responses.explode_bars(
        decode_responses(snapshot.payloads, DAILY_RANGE, ids)
    )
    return bars.audit_upsert(snapshot.bars, fetched_bars)


def run_market_data_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feed once and return a summary of the security master and price store."""
    snapshot = Snapshot(spark, folder)
    return daily_run.run_market_data_feed(
        snapshot.payloads, snapshot.ledger, copy_stores(snapshot)
    )


def backfill_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill history for every security in the master and return the updated price store."""
    snapshot = Snapshot(spark, folder)
    location = copy_prices(snapshot)
    ids = securities.select_refresh_targets(snapshot.securities)
    price_loads.backfill_prices(snapshot.payloads, ids, location)
    return PriceStore(spark, location).bars().select(*BAR_COLUMNS)


def backfill_listed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill prices for the IDs in the refresh requests and return the outcome for each."""
    snapshot = Snapshot(spark, folder)
    ids = securities.select_refresh_targets(
        snapshot.securities, snapshot.refresh_requests
    )
    return price_loads.backfill_prices(snapshot.payloads, ids, copy_prices(snapshot))


def bootstrap_market_data(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the security master and price store from response files and return a summary."""
    snapshot = Snapshot(spark, folder)
    root = scratch_folder(spark, "bootstrap")
    write_landing_files(snapshot.payloads, f"{root}/landed", "json")
    payloads = read_payloads(spark, f"{root}/landed")
    return daily_run.bootstrap_market_data(
        payloads, snapshot.ledger, StoreLocations.under(root)
    )


def import_bar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export stored bars as nested JSON documents and import them in symbol and time order."""
    root = scratch_folder(spark, "import")
    write_landing_files(Snapshot(spark, folder).bar_documents, f"{root}/landed", "json")
    documents = read_bar_documents(spark, f"{root}/landed")
    return price_loads.import_bar_documents(documents, f"{root}/prices").read()


def deduplicate_price_store(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the price store to one bar per instrument and day, and return the bars."""
    store = PriceStore(spark, copy_prices(Snapshot(spark, folder)))
    store.deduplicate()
    return store.bars().select("bar_id", *BAR_COLUMNS)


def latest_prices(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return the latest close for each symbol and currency."""
    return bars.latest_prices(Snapshot(spark, folder).bars, as_of)


def lookback_bars(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return each symbol's bars for each of the feed's three lookback windows."""
    stored_bars = Snapshot(spark, folder).bars
    return union_by_name(
        bars.lookback_bars(stored_bars, lookback, as_of).select(
            lit(lookback).alias("lookback"),
            "bar_id",
            "symbol",
            "timestamp",
            *QUOTE_SCHEMA.names,
        )
        for lookback in (MASTER_RANGE, DAILY_RANGE, HISTORY_RANGE)
    )


def extract_price_history(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Return year-to-date bars for the IDs in the refresh requests."""
    snapshot = Snapshot(spark, folder)
    symbol = stored_symbol(col("requested_id"), SINGAPORE.fx_symbols).alias("symbol")
    symbols = snapshot.refresh_requests.select(symbol)
    requested_bars = bars.filter_bars(
        snapshot.bars, symbols, first_of_year(as_of), as_of
    )
    return requested_bars.select(
        "bar_id", "symbol", "currency", "timestamp", *QUOTE_SCHEMA.names
    )


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars whose close changed between overlapping daily fetches."""
    daily_responses = decode_responses(Snapshot(spark, folder).payloads, DAILY_RANGE)
    return feed_checks.bar_revisions(responses.explode_bars(daily_responses))


def history_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored closes with the latest full histories to identify backfill candidates."""
    snapshot = Snapshot(spark, folder)
    histories = responses.get_latest_histories(
        decode_responses(snapshot.payloads, HISTORY_RANGE)
    )
    return feed_checks.history_drift(histories, snapshot.bars)


def bar_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars with missing, invalid or repeated values, or abnormal jumps."""
    return feed_checks.bar_quality_checks(Snapshot(spark, folder).bars)


def missing_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a symbol has no close."""
    return feed_checks.missing_bar_gaps(Snapshot(spark, folder).bars)
