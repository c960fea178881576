"""Builders for small test inputs. All names, trades and responses are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook import schemas
from lotbook.operators.bars import flatten_bars

SCHEMAS = {
    "ledger": schemas.LEDGER_SCHEMA,
    "ledger_raw": schemas.SHEET_SCHEMA,
    "chart_payloads": schemas.PAYLOADS_SCHEMA,
    "eod_prices": schemas.BARS_SCHEMA,
    "securities": schemas.SECURITIES_SCHEMA,
    "refresh_requests": schemas.REFRESH_REQUESTS_SCHEMA,
    "corporate_actions": schemas.CORPORATE_ACTIONS_SCHEMA,
}

# 17:00, 22:30, 05:00 and 09:00 at UTC+8.
TRADING_PERIODS = {
    "pre": {"start": 1704186000, "end": 1704205800},
    "regular": {"start": 1704205800, "end": 1704229200},
    "post": {"start": 1704229200, "end": 1704243600},
}


def day(day_number: float) -> datetime:
    """Convert a day number to a datetime, where day 1 is 2024-01-01 00:00."""
    return datetime(2023, 12, 31) + timedelta(days=day_number)


def make_trade(
    day_number,
    trade_type,
    quantity,
    price=1.0,
    fees=0.0,
    ticker="AAA",
    currency="SGD",
    **overrides,
) -> dict:
    """Build a ledger row."""
    return {
        "date": day(day_number),
        "type": trade_type,
        "security_name": f"{ticker} Ltd",
        "ticker": ticker,
        "currency": currency,
        "quantity": quantity,
        "price": price,
        "fees": fees,
        **overrides,
    }


def make_sheet_row(export: int = 1, **overrides) -> dict:
    """Build a valid worksheet row, with optional cell overrides."""
    return {
        "exported_at": day(100 + export),
        "date": "1/2/2024 9:05:00",
        "type": "Buy",
        "security_name": "AAA Ltd",
        "ticker": "AAA",
        "currency": "SGD",
        "quantity": "5",
        "price": "2",
        "fees": "1",
        **overrides,
    }


def make_bar(
    day_number, close, symbol="AAA", currency="SGD", exchange="XSG", **overrides
) -> dict:
    """Build a price bar in its nested storage format."""
    metadata = {
        "symbol": symbol,
        "currency": currency,
        "exchangeName": exchange,
        "instrumentType": "EQUITY",
    }
    return {
        "timestamp": day(day_number),
        "close": close,
        "metadata": metadata,
        **overrides,
    }


def make_security(sec_ik: int, sec_id: str) -> dict:
    """Build a security master row."""
    return {"sec_ik": sec_ik, "sec_id": sec_id, "cur_ind": 1}


def make_chart_result(
    symbol: str = "AAA", closes: dict | None = None, **meta_overrides
) -> dict:
    """Build one chart response result. ``closes`` maps day numbers to closing prices."""
    closes = closes or {2: 1.0}
    local_tz = timezone(timedelta(hours=8))
    prices = dict.fromkeys(("open", "high", "low", "close"), list(closes.values()))
    metadata = make_bar(1, None, symbol)["metadata"]
    return {
        "meta": {**metadata, "currentTradingPeriod": TRADING_PERIODS, **meta_overrides},
        "timestamp": [
            int(day(day_number).replace(tzinfo=local_tz).timestamp())
            for day_number in closes
        ],
        "indicators": {"quote": [{**prices, "volume": [100] * len(closes)}]},
    }


def make_chart_body(result: dict | None) -> str:
    """Build the JSON body of a chart response containing one result."""
    return json.dumps({"chart": {"result": [result]}})


def make_payload(
    requested_id="AAA", requested_range="5d", fetched=1, closes=None, **overrides
) -> dict:
    """Build a raw chart payload row, which is valid unless ``body`` is overridden."""
    return {
        "requested_id": requested_id,
        "requested_range": requested_range,
        "fetched_at": day(200 + fetched),
        "body": make_chart_body(make_chart_result(requested_id.upper(), closes)),
        **overrides,
    }


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a snapshot table's schema. IDs default to the 1-based row number."""
    return spark.createDataFrame(
        _to_arrow_table(SCHEMAS[table_name], rows), SCHEMAS[table_name]
    )


def make_flat_bars_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of price bars with the flattened schema that operators expect."""
    return flatten_bars(make_df(spark, "eod_prices", rows))


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(table_name, [])),
            snapshot_dir / f"{table_name}.parquet",
        )
    return str(snapshot_dir)


def collect_column(df: DataFrame, column: str, by: str = "seq") -> list:
    """Collect the values of ``column``, ordered by the ``by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[by])]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))
