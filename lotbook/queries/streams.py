"""Replay snapshot tables through each streaming job in batches, restarting between batches."""

from datetime import date
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, rpad

from lotbook.operators.bars import BAR_COLUMNS
from lotbook.operators.securities import summarize_stores, ticker_universe
from lotbook.operators.sheet import get_ledger_stats
from lotbook.operators.skew import join_lookup
from lotbook.operators.valuation import get_open_holdings
from lotbook.queries import VALUATION_DAY
from lotbook.queries.workspace import copy_ledger, copy_master, copy_prices, copy_stores
from lotbook.schemas import (
    PAYLOADS_SCHEMA,
    SHEET_SCHEMA,
    SHEET_ORIGIN_SCHEMA,
    TRADE_SCHEMA,
)
from lotbook.session import materialize, scratch_folder
from lotbook.sources.files import write_landing_files
from lotbook.sources.snapshot import Snapshot
from lotbook.sources.stores import PriceStore, ledger_table, master_table
from lotbook.streaming import feed, quotes, trades, worksheets
from lotbook.streaming.runner import (
    StreamConfig,
    deliver,
    split_into_batches,
    read_file_stream,
    replay,
)


def stream_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream worksheet exports into the ledger and return the appended trades."""
    snapshot = Snapshot(spark, folder)
    location = copy_ledger(snapshot)
    replay(
        snapshot.sheet, "exported_at", partial(trades.stream_ledger, location=location)
    )
    appended_trades = (
        ledger_table(spark, location).read().filter(col("row_id").isNotNull())
    )
    return appended_trades.select("row_id", *TRADE_SCHEMA.names)


def stream_worksheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw CSV exports into the ledger and return the new trades with their append order."""
    snapshot = Snapshot(spark, folder)
    root = scratch_folder(spark, "worksheets")
    location = copy_ledger(snapshot)
    landing_path = f"{root}/landed"
    config = StreamConfig(f"{root}/progress")
    export_key = rpad(
        regexp_replace(col("exported_at").cast("string"), r"\D", ""), 20, "0"
    )
    for batch in split_into_batches(
        snapshot.sheet.withColumn("export", export_key), "exported_at"
    ):
        sorted_rows = batch.orderBy("export", "row_id").drop(*SHEET_ORIGIN_SCHEMA.names)
        write_landing_files(sorted_rows, landing_path, "csv", subfolder="export")
        worksheets.stream_worksheet_files(
            spark, landing_path, config, location
        ).awaitTermination()
    _, last_seq = get_ledger_stats(snapshot.ledger)
    export_numbers = worksheets.exports_table(spark, location).read()
    appended_trades = join_lookup(
        ledger_table(spark, location).read(), export_numbers, ["exported_at"], "inner"
    )
    position = (col("seq") - last_seq).alias("position")
    return appended_trades.select(position, "export_number", *TRADE_SCHEMA.names)


def stream_market_data_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream interleaved exports and responses, then summarize all three stores by symbol."""
    snapshot = Snapshot(spark, folder)
    root = scratch_folder(spark, "feed")
    stores = copy_stores(snapshot)
    config = StreamConfig(f"{root}/progress")
    batch_pairs = zip_longest(
        deliver(snapshot.sheet, "exported_at", f"{root}/sheet"),
        deliver(snapshot.payloads, "payload_id", f"{root}/responses"),
    )
    for _ in batch_pairs:
        sheet = read_file_stream(spark, f"{root}/sheet", SHEET_SCHEMA)
        payloads = read_file_stream(spark, f"{root}/responses", PAYLOADS_SCHEMA)
        feed.stream_market_data(payloads, config, stores, sheet).awaitTermination()
    return summarize_stores(
        ledger_table(spark, stores.ledger).read(),
        master_table(spark, stores.master).read(),
        PriceStore(spark, stores.prices).bars(),
    )


def stream_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each ticker's quantity, cost and realised P&L from the trade stream."""
    ledger = Snapshot(spark, folder).ledger
    location = scratch_folder(spark, "positions")
    replay(ledger, "seq", partial(trades.stream_positions, location=location))
    return trades.positions_table(spark, location).read()


def stream_daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate daily trade counts, value and fees from the trade stream."""
    snapshot = Snapshot(spark, folder)
    location = scratch_folder(spark, "turnover")
    start_stream = partial(
        trades.stream_daily_turnover, rates=snapshot.rates, location=location
    )
    replay(snapshot.ledger, "seq", start_stream)
    return trades.turnover_table(spark, location).read()


def stream_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the price store from the response stream."""
    snapshot = Snapshot(spark, folder)
    location = copy_prices(snapshot)
    start_stream = partial(
        quotes.stream_prices,
        ids=_materialize_ticker_universe(snapshot),
        location=location,
    )
    replay(snapshot.payloads, "payload_id", start_stream)
    return PriceStore(spark, location).bars().select(*BAR_COLUMNS)


def stream_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the security master from the response stream."""
    snapshot = Snapshot(spark, folder)
    location = copy_master(snapshot)
    start_stream = partial(
        quotes.stream_securities,
        ids=_materialize_ticker_universe(snapshot),
        location=location,
    )
    replay(snapshot.payloads, "payload_id", start_stream)
    return master_table(spark, location).read()


def stream_market_values(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Incrementally revalue open holdings as prices and FX rates arrive."""
    snapshot = Snapshot(spark, folder)
    location = scratch_folder(spark, "market-values")
    start_stream = partial(
        quotes.stream_market_values,
        ids=_materialize_ticker_universe(snapshot),
        holdings=materialize(get_open_holdings(snapshot.ledger, as_of)),
        bar_documents=snapshot.bar_documents,
        as_of=as_of,
        location=location,
    )
    replay(snapshot.payloads, "payload_id", start_stream)
    return quotes.market_values_table(spark, location).read()


def stream_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Track outages (consecutive failed daily fetches) from the response stream."""
    payloads = Snapshot(spark, folder).payloads
    location = scratch_folder(spark, "outages")
    replay(
        payloads, "payload_id", partial(quotes.stream_feed_outages, location=location)
    )
    return quotes.outages_table(spark, location).read()


def _materialize_ticker_universe(snapshot: Snapshot) -> DataFrame:
    return materialize(ticker_universe(snapshot.ledger))
