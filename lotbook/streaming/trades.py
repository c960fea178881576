"""Streaming jobs for worksheet exports and ledger rows.

None of them uses a watermark, so a backdated trade is processed however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, year
from pyspark.sql.streaming import StreamingQuery

from lotbook.functions.trades import clean_value, zero_if_null
from lotbook.operators.fx import FxRates
from lotbook.operators.running_costs import get_ticker_positions
from lotbook.plans.cost_table import post_trades
from lotbook.plans.ledger_sync import sync_ledger
from lotbook.schemas import DATE, LONG, DOUBLE, STRING, TIMESTAMP_NTZ, record
from lotbook.session import materialize
from lotbook.sources.table import Table
from lotbook.streaming.runner import StreamConfig

_TURNOVER_KEY_SCHEMA = record(day=DATE, currency=STRING, type=STRING)
_TURNOVER_SCHEMA = record(
    _TURNOVER_KEY_SCHEMA, trades=LONG, value_qc=DOUBLE, value_gc=DOUBLE, fees_gc=DOUBLE
)
_POSITIONS_SCHEMA = record(
    ticker=STRING,
    ledger_rows=LONG,
    last_date=TIMESTAMP_NTZ,
    quantity_signed=DOUBLE,
    cashflow_qc=DOUBLE,
    income_qc=DOUBLE,
    cum_cost_qc=DOUBLE,
    realised_pnl_qc=DOUBLE,
)


def stream_ledger(
    sheet: DataFrame, config: StreamConfig, location: str
) -> StreamingQuery:
    """Append new trades to the ledger. Exports must arrive oldest first, whole or in parts."""
    return config.start(sheet, lambda batch_df: sync_ledger(batch_df, location))


def positions_table(spark: SparkSession, location: str) -> Table:
    """Return the output table of :func:`stream_positions`."""
    return Table(spark, location, _POSITIONS_SCHEMA)


def stream_positions(
    trades: DataFrame, config: StreamConfig, location: str
) -> StreamingQuery:
    """Incrementally update each ticker's position, average cost and realised profit.

    A late-arriving trade changes every subsequent cost, and a ticker's history does not fit in
    one state store entry. State is therefore stored in a table of running costs, recomputed from
    each ticker's earliest new trade.
    """

    def upsert_positions(batch_df: DataFrame) -> None:
        closing_costs = post_trades(batch_df, f"{location}/costs", ends_only=True)
        positions = materialize(get_ticker_positions(closing_costs))
        positions_table(batch_df.sparkSession, location).upsert(positions, ["ticker"])

    return config.start(trades, upsert_positions)


def turnover_table(spark: SparkSession, location: str) -> Table:
    """Return the output table of :func:`stream_daily_turnover`."""
    return Table(
        spark, location, _TURNOVER_SCHEMA, partition=year("day").cast("string")
    )


def stream_daily_turnover(
    trades: DataFrame, config: StreamConfig, rates: FxRates, location: str
) -> StreamingQuery:
    """Aggregate turnover by day, currency and type, converting and upserting only changed totals."""
    totals = trades.groupBy(to_date("date").alias("day"), "currency", "type").agg(
        count("*").alias("trades"),
        F.sum(clean_value()).alias("value_qc"),
        F.sum(zero_if_null("fees")).alias("fees"),
    )

    def upsert_turnover(updated_totals: DataFrame) -> None:
        rate = col("to_sgd")
        converted_totals = rates.attach(updated_totals, col("day")).withColumns(
            {"value_gc": col("value_qc") * rate, "fees_gc": col("fees") * rate}
        )
        table = turnover_table(trades.sparkSession, location)
        table.upsert(materialize(converted_totals), _TURNOVER_KEY_SCHEMA.names)

    return config.start(totals, upsert_turnover, output_mode="update")
