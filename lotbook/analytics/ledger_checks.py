"""Flag ledger rows, worksheet edits and valuations for manual review."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    lit,
    struct,
    to_date,
    when,
)

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.clock import midnight, is_on_or_before
from lotbook.functions.symbols import base_currency
from lotbook.functions.trades import (
    BUY,
    DIVIDEND,
    SELL,
    TRADE_ORDER,
    dirty_value,
    is_type,
    lot_shares,
    zero_if_null,
    shares,
    signed_shares,
)
from lotbook.operators.bars import SERIES, closes_by_series
from lotbook.operators.calendar import forward_fill_days
from lotbook.operators.relational import join_null_safe, label_rows, union_by_name
from lotbook.operators.sheet import LOAD_KEY, filter_valid_rows
from lotbook.operators.skew import join_lookup, salted_join
from lotbook.operators.timeline import previous_value, running, strict_running_sum
from lotbook.operators.valuation import HOLDING_KEYS, POSITION_KEYS
from lotbook.schemas import TRADE_SCHEMA
from lotbook.session import materialize

MAX_PRICE_AGE_DAYS = 7


def ledger_integrity_checks(
    ledger: DataFrame, as_of: date, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Return one row per ledger row and ``issue`` that would break or distort the accounting."""
    quantity = col("quantity")
    identity = struct("security_name", "currency")
    with_holdings = running(
        ledger,
        ["ticker"],
        TRADE_ORDER,
        held=strict_running_sum(lot_shares()),
        earlier=previous_value(identity),
    )
    fx_currencies = [
        base_currency(lit(pair)) for pair in conventions.fx_symbols.values()
    ]
    has_fx_rate = col("currency").isin(conventions.home_currency, *fx_currencies)
    checks = {
        "unknown_type": ~is_type(BUY, SELL, DIVIDEND),
        "missing_number": quantity.isNull()
        | col("price").isNull()
        | col("fees").isNull(),
        "nonpositive_quantity": is_type(BUY, SELL) & (quantity <= 0),
        "unrated_currency": ~has_fx_rate.eqNullSafe(True),
        "future_date": ~is_on_or_before("date", as_of),
        "changed_identity": col("earlier") != identity,
        "oversold": is_type(SELL) & (quantity > 0) & (col("held") < 0),
    }
    duplicates = _find_duplicate_rows(ledger).withColumn("issue", lit("repeated_row"))
    issues = union_by_name([label_rows(with_holdings, "issue", checks), duplicates])
    return issues.select("seq", "issue", "ticker", "date")


def dividend_quantity_check(ledger: DataFrame) -> DataFrame:
    """Find dividends whose booked quantity differs from the number of shares the account held."""
    with_holdings = running(
        ledger,
        ["account", "ticker"],
        TRADE_ORDER,
        held=strict_running_sum(signed_shares()),
    )
    held = col("held")
    excess = coalesce((shares() - held).cast("double"), col("quantity") - held)
    return with_holdings.filter(is_type(DIVIDEND) & (excess != 0)).select(
        "seq",
        "account",
        "ticker",
        "date",
        zero_if_null("quantity").alias("booked_quantity"),
        col("held").cast("double").alias("held_quantity"),
        (excess * zero_if_null("price") + 0.0).alias("excess_income_qc"),
    )


def with_market_close(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the latest positive ``close`` from the trade date or prior week, and its ``bar_day``.

    Closes are forward-filled, so the as-of lookup is an equi-join on ticker and day.
    """
    filled = forward_fill_days(
        closes_by_series(bars), SERIES, date_add("day", MAX_PRICE_AGE_DAYS)
    )
    closes = filled.withColumnsRenamed({"symbol": "ticker", "source_day": "bar_day"})
    return salted_join(
        trades.withColumn("day", to_date("date")), closes, [*HOLDING_KEYS, "day"]
    )


def off_market_trades(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Find trades priced at more than twice or less than half the market close."""
    price, close = col("price"), col("close")
    return (
        with_market_close(ledger.filter(is_type(BUY, SELL)), bars)
        .filter(close.isNotNull() & ((price > close * 2) | (price < close / 2)))
        .select(
            "seq", "ticker", price, "bar_day", close, (price / close).alias("ratio")
        )
    )


def unreliable_valuations(
    positions: DataFrame, bars: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per position and ``problem`` with the price or FX rate used to value it."""
    quoted_tickers = (
        bars.filter(is_on_or_before("timestamp", as_of))
        .select(col("symbol").alias("ticker"), lit(True).alias("has_bars"))
        .distinct()
    )
    price_date = col("latest_px_date")
    checks = {
        "no_bars": col("has_bars").isNull(),
        "currency_mismatch": col("has_bars") & price_date.isNull(),
        "no_close": price_date.isNotNull() & (col("latest_px") <= 0),
        "stale_price": price_date
        < midnight(as_of - timedelta(days=MAX_PRICE_AGE_DAYS)),
        "no_rate": col("to_sgd").isNull(),
    }
    joined = join_null_safe(positions, quoted_tickers, ["ticker"], "left")
    return label_rows(joined, "problem", checks).select(
        *POSITION_KEYS, "problem", "quantity_signed", "cum_cost_qc", price_date
    )


def reconcile_sheet_with_ledger(sheet_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the keys of typed sheet rows whose values or row counts differ from the ledger."""
    sheet_rows = materialize(sheet_rows.select(*TRADE_SCHEMA.names))
    ledger_rows = join_lookup(
        ledger, sheet_rows.select(*LOAD_KEY).distinct(), LOAD_KEY, "semi"
    )
    sides = {"sheet": sheet_rows, "ledger": ledger_rows.select(*TRADE_SCHEMA.names)}
    row_counts = (
        union_by_name(df.withColumn("side", lit(side)) for side, df in sides.items())
        .groupBy(*TRADE_SCHEMA.names)
        .agg(*(count_if(col("side") == side).alias(side) for side in sides))
    )
    key_totals = row_counts.groupBy(*LOAD_KEY).agg(
        bool_or(col("sheet") != col("ledger")).alias("differs"),
        *(F.sum(side).alias(f"{side}_rows") for side in sides),
        *(F.sum(col(side) * dirty_value()).alias(f"{side}_value") for side in sides),
    )
    status = (
        when(col("sheet_rows") == col("ledger_rows"), "edited")
        .when(col("sheet_rows") > col("ledger_rows"), "missing_in_ledger")
        .otherwise("extra_in_ledger")
    )
    measures = [f"{side}_{measure}" for measure in ("rows", "value") for side in sides]
    return key_totals.filter("differs").select(
        *LOAD_KEY, status.alias("status"), *measures
    )


def sheet_changes(typed_rows: DataFrame) -> DataFrame:
    """Return the rows added or removed in each export relative to the previous export."""
    exports = materialize(typed_rows.select("exported_at").distinct())
    export_pairs = running(
        exports, [], ["exported_at"], earlier=previous_value(col("exported_at"))
    )
    # Weight the current export +1 and the previous export -1 so unchanged rows cancel out.
    weight_map = create_map("exported_at", lit(1), "earlier", lit(-1))
    weights = export_pairs.dropna().select(
        col("exported_at").alias("changed_at"),
        explode(weight_map).alias("exported_at", "weight"),
    )
    return (
        join_lookup(filter_valid_rows(typed_rows), weights, ["exported_at"], "inner")
        .groupBy(col("changed_at").alias("exported_at"), *TRADE_SCHEMA.names)
        .agg(F.sum("weight").alias("row_change"))
        .filter(col("row_change") != 0)
    )


def _find_duplicate_rows(ledger: DataFrame) -> DataFrame:
    duplicate_groups = (
        ledger.groupBy(*TRADE_SCHEMA.names)
        .agg(F.min("seq").alias("first_seq"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_duplicate = col("seq") > col("first_seq")
    return join_lookup(
        ledger, duplicate_groups, TRADE_SCHEMA.names, "semi", is_duplicate
    )
