"""Streaming ingestion of market data for the tickers in the ledger, including newly traded ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.operators.relational import empty_dataframe, union_by_name
from lotbook.operators.responses import (
    DAILY_RANGE,
    MASTER_RANGE,
    filter_by_requested_ids,
)
from lotbook.operators.securities import ticker_universe
from lotbook.operators.skew import join_lookup, push_down_key_filter
from lotbook.plans.ledger_sync import sync_ledger
from lotbook.plans.price_loads import ingest_daily_prices
from lotbook.plans.security_master import update_securities
from lotbook.schemas import PAYLOADS_SCHEMA, STRING, record
from lotbook.session import run_concurrently, materialize
from lotbook.sources.stores import StoreLocations, ledger_table
from lotbook.sources.table import Table
from lotbook.streaming.runner import StreamConfig

_PENDING_ORDER = ("requested_id", "payload_id")


def stream_market_data(
    payloads: DataFrame,
    config: StreamConfig,
    stores: StoreLocations,
    sheet: DataFrame | None = None,
    conventions: Conventions = SINGAPORE,
    keep_master: bool = True,
) -> StreamingQuery:
    """Incrementally update the security master and prices for the tickers in the ledger.

    Responses for an id with no trades are buffered in a pending table under the price store. They
    are loaded on the first batch or restart after its first trade. If a stream of ``sheet``
    exports is given, each batch syncs the ledger first. Otherwise another job may write the
    ledger, as it may the security master when ``keep_master`` is false.
    """
    sources = (
        {"response": payloads}
        if sheet is None
        else {"response": payloads, "row": sheet}
    )
    process_payloads = partial(
        _process_feed_batch,
        stores=stores,
        conventions=conventions,
        keep_master=keep_master,
    )
    if sheet is None and _tracked_ids_table(payloads.sparkSession, stores).version:
        process_payloads(empty_dataframe(payloads.sparkSession, PAYLOADS_SCHEMA))

    def process_batch(batch_df: DataFrame) -> None:
        source_batches = {
            name: batch_df.select(name).dropna().select(f"{name}.*") for name in sources
        }
        if sheet is not None:
            sync_ledger(source_batches["row"], stores.ledger)
        process_payloads(materialize(source_batches["response"]))

    tagged_streams = (
        df.select(struct("*").alias(name)) for name, df in sources.items()
    )
    return config.start(union_by_name(tagged_streams), process_batch)


def _tracked_ids_table(spark: SparkSession, stores: StoreLocations) -> Table:
    return Table(spark, f"{stores.prices}/followed", record(requested_id=STRING))


def _process_feed_batch(
    payloads: DataFrame,
    stores: StoreLocations,
    conventions: Conventions,
    keep_master: bool,
) -> None:
    """Load the responses for traded ids and buffer the rest.

    An id is marked as tracked only after its pending responses are loaded, so an interrupted
    batch loses no data.
    """
    spark = payloads.sparkSession
    tracked_table = _tracked_ids_table(spark, stores)
    pending_table = Table(
        spark, f"{stores.prices}/waiting", PAYLOADS_SCHEMA, sort_by=_PENDING_ORDER
    )
    trades = ledger_table(spark, stores.ledger).require().read()
    last_seq = tracked_table.properties.get("seq")
    if last_seq is not None:
        trades = trades.filter(col("seq") > last_seq)
    traded_tickers = materialize(
        trades.groupBy("ticker").agg(F.max("seq").alias("seq"))
    )
    universe = ticker_universe(traded_tickers, conventions)
    new_ids = materialize(universe.join(tracked_table.read(), "requested_id", "anti"))
    ids = materialize(tracked_table.read().union(new_ids))

    payloads = payloads.filter(col("requested_range").isin(MASTER_RANGE, DAILY_RANGE))
    backfill_payloads = filter_by_requested_ids(
        push_down_key_filter(pending_table.read(), new_ids, "requested_id"), new_ids
    )
    payloads_to_load = materialize(payloads.unionByName(backfill_payloads))
    tasks = [
        partial(
            pending_table.append, join_lookup(payloads, ids, ["requested_id"], "anti")
        ),
        partial(
            ingest_daily_prices,
            payloads_to_load,
            ids,
            stores.prices,
            conventions,
            audit=False,
        ),
    ]
    if keep_master:
        tasks.append(
            partial(
                update_securities, payloads_to_load, ids, stores.master, conventions
            )
        )
    run_concurrently(spark, *tasks)
    tracked_table.properties["seq"] = traded_tickers.agg(
        coalesce(F.max("seq"), lit(last_seq))
    ).first()[0]
    tracked_table.append(new_ids)
