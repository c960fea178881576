"""Load quote responses and bar dumps into price tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.symbols import stored_symbol
from lotbook.operators.bars import BAR_COLUMNS, flatten_bars, distinct_symbols
from lotbook.operators.relational import union_by_name
from lotbook.operators.responses import (
    DAILY_RANGE,
    FETCH_ORDER,
    HISTORY_RANGE,
    decode_responses,
    explode_bars,
    get_latest_histories,
    get_rejected_responses,
)
from lotbook.operators.skew import push_down_key_filter
from lotbook.operators.timeline import sort_and_number
from lotbook.session import run_concurrently, materialize
from lotbook.sources.stores import QUARANTINE, PriceStore
from lotbook.sources.table import Table


def ingest_daily_prices(
    payloads: DataFrame,
    ids: DataFrame,
    location: str,
    conventions: Conventions = SINGAPORE,
    audit: bool = True,
) -> PriceStore:
    """Upsert the recent bars fetched for ``ids`` into the store at ``location``.

    Invalid responses are quarantined without failing the load. A bar never overwrites one fetched
    more recently, so the load is idempotent and order-independent. With ``audit``, each
    instrument's bars are counted before and after the upsert.
    """
    store = PriceStore(payloads.sparkSession, location)
    responses = materialize(decode_responses(payloads, DAILY_RANGE, ids))
    fetched_bars = explode_bars(responses, conventions)
    _load_with_quarantine(responses, store, partial(store.upsert, fetched_bars, audit))
    return store


def backfill_prices(
    payloads: DataFrame,
    ids: DataFrame,
    location: str,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Overwrite the stored history of each ID in ``ids`` that has a valid full-history response.

    Returns:
        One row per ID with its ``status``: replaced, rejected or no_response. Replaced IDs also
        include the symbol, its bar counts before and after, and its first and last bar timestamps.
    """
    store = PriceStore(payloads.sparkSession, location)
    responses = materialize(decode_responses(payloads, HISTORY_RANGE, ids))
    old_bars = store.bars()
    histories = get_latest_histories(responses, conventions)
    _load_with_quarantine(responses, store, partial(store.replace_histories, histories))

    valid_fetch_order = when(col("bars_problem").isNull(), struct(*FETCH_ORDER))
    symbol = max_by(
        stored_symbol(col("symbol"), conventions.fx_symbols), valid_fetch_order
    )
    outcomes = responses.groupBy("requested_id").agg(
        when(symbol.isNull(), "rejected").otherwise("replaced").alias("status"),
        symbol.alias("symbol"),
    )
    outcomes = materialize(outcomes)
    combined = union_by_name(
        [old_bars.select("symbol"), store.bars().select("symbol", "timestamp")]
    )
    bar_stats = (
        push_down_key_filter(combined, distinct_symbols(outcomes), "symbol")
        .groupBy("symbol")
        .agg(
            count_if(col("timestamp").isNull()).alias("bars_before"),
            count("timestamp").alias("bars_after"),
            F.min("timestamp").alias("first_bar"),
            F.max("timestamp").alias("last_bar"),
        )
    )
    return (
        ids.join(outcomes.join(bar_stats, "symbol", "left"), "requested_id", "left")
        .fillna({"status": "no_response"})
        .select("requested_id", "status", *bar_stats.columns)
    )


def import_bar_documents(documents: DataFrame, location: str) -> Table:
    """Flatten nested bars and write them to a table, sorted and numbered within each symbol."""
    bars = materialize(flatten_bars(documents).select("bar_id", *BAR_COLUMNS))
    numbered = sort_and_number(bars, ["symbol"], ["timestamp", "bar_id"]).select(
        "bar_id", "position", *BAR_COLUMNS
    )
    table = Table(documents.sparkSession, location, numbered.schema)
    table.replace(numbered)
    return table


def _load_with_quarantine(
    responses: DataFrame, store: PriceStore, load: Callable[[], None]
) -> None:
    """Run a load and concurrently quarantine the rejected responses."""
    rejected = get_rejected_responses(responses)
    quarantine = partial(
        store.table.record, QUARANTINE, rejected, ["payload_id"], "fetched_at"
    )
    run_concurrently(responses.sparkSession, load, quarantine)
