"""Explicit schemas for every dataset the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
# Share quantities are summed as decimals so that 0.1 + 0.2 - 0.3 closes a position exactly.
SHARES_DECIMAL = DecimalType(38, 6)


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


TRADE_SCHEMA = record(
    date=TIMESTAMP_NTZ,
    type=STRING,
    security_name=STRING,
    ticker=STRING,
    currency=STRING,
    quantity=DOUBLE,
    price=DOUBLE,
    fees=DOUBLE,
    account=STRING,
)
LEDGER_SCHEMA = record(record(seq=LONG), TRADE_SCHEMA)

SHEET_ORIGIN_SCHEMA = record(row_id=LONG, exported_at=TIMESTAMP_NTZ)
SHEET_CELLS_SCHEMA = record(**dict.fromkeys(TRADE_SCHEMA.names, STRING))
SHEET_SCHEMA = record(SHEET_ORIGIN_SCHEMA, SHEET_CELLS_SCHEMA, notes=STRING)

PAYLOADS_SCHEMA = record(
    payload_id=LONG,
    requested_id=STRING,
    requested_range=STRING,
    fetched_at=TIMESTAMP_NTZ,
    body=STRING,
)

QUOTE_SCHEMA = record(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG)
BAR_METADATA_SCHEMA = record(
    symbol=STRING,
    currency=STRING,
    instrumentType=STRING,
    exchangeName=STRING,
    firstTradeDate=LONG,
    gmtoffset=INT,
    timezone=STRING,
    exchangeTimezoneName=STRING,
)
BARS_SCHEMA = record(
    record(bar_id=LONG, timestamp=TIMESTAMP_NTZ),
    QUOTE_SCHEMA,
    metadata=BAR_METADATA_SCHEMA,
)

# Maps each security attribute's column name to its field name in responses and bars.
ATTRIBUTE_FIELDS = {
    "currency": "currency",
    "instrument_type": "instrumentType",
    "exchange_name": "exchangeName",
    "first_trade_date": "firstTradeDate",
    "gmtoffset": "gmtoffset",
    "timezone": "timezone",
    "exchange_timezone_name": "exchangeTimezoneName",
}
ATTRIBUTES_SCHEMA = record(
    **{
        name: BAR_METADATA_SCHEMA[source].dataType
        for name, source in ATTRIBUTE_FIELDS.items()
    }
)

SECURITIES_SCHEMA = record(
    record(sec_ik=LONG, sec_id=STRING),
    ATTRIBUTES_SCHEMA,
    reg_start_time_utc8=INT,
    reg_end_time_utc8=INT,
    pre_start_time_utc8=INT,
    pre_end_time_utc8=INT,
    post_start_time_utc8=INT,
    post_end_time_utc8=INT,
    cur_ind=INT,
)

REFRESH_REQUESTS_SCHEMA = record(request_id=LONG, requested_id=STRING)

CORPORATE_ACTIONS_SCHEMA = record(
    action_id=LONG,
    symbol=STRING,
    effective_date=TIMESTAMP_NTZ,
    new_shares=INT,
    old_shares=INT,
    status=STRING,
)

_PERIOD_SCHEMA = record(start=LONG, end=LONG)
_CHART_RESULT_SCHEMA = record(
    meta=record(
        BAR_METADATA_SCHEMA,
        currentTradingPeriod=record(
            pre=_PERIOD_SCHEMA, regular=_PERIOD_SCHEMA, post=_PERIOD_SCHEMA
        ),
    ),
    timestamp=ArrayType(LONG),
    indicators=record(
        quote=ArrayType(
            record(**{field.name: ArrayType(field.dataType) for field in QUOTE_SCHEMA})
        )
    ),
)
CHART_BODY_SCHEMA = record(chart=record(result=ArrayType(_CHART_RESULT_SCHEMA)))
