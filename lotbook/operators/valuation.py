"""Position valuation: quantity, cost basis, market value and P&L."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from lotbook.functions.aggregates import strict_sum
from lotbook.functions.clock import is_on_or_before
from lotbook.functions.profit import market_values, profits
from lotbook.functions.trades import (
    TRADE_ORDER,
    zero_if_null,
    pairs,
    signed_shares,
    trade_amounts,
)
from lotbook.operators.bars import latest_prices
from lotbook.operators.cost_basis import (
    WEIGHTED_AVERAGE,
    validate_cost_method,
    build_fx_rated_histories,
    with_cost,
)
from lotbook.operators.fx import FxRates, join_trade_fx_rates
from lotbook.operators.skew import fits_broadcast, join_lookup
from lotbook.operators.timeline import Timeline
from lotbook.session import run_concurrently, materialize

HOLDING_KEYS = ("ticker", "currency")
POSITION_KEYS = ("security_name", *HOLDING_KEYS)
ACCOUNT_POSITION_KEYS = ("account", *HOLDING_KEYS)

FLOW_COLUMNS = tuple(pairs("cashflow", "investment", "divestment", "income"))
PROFIT_COLUMNS = tuple(pairs("total_pnl", "unrealised_pnl", "realised_pnl"))
MARK_COLUMNS = ("latest_px_date", "latest_px", "to_sgd", *pairs("market_value"))


def value_positions(
    ledger: DataFrame,
    bars: DataFrame,
    as_of: date,
    method: str = WEIGHTED_AVERAGE,
    rates: FxRates | None = None,
    cost_keys: Sequence[str] = ("ticker",),
    position_keys: Sequence[str] = POSITION_KEYS,
    *,
    costed: bool = True,
    timeline: Timeline | None = None,
    prices: DataFrame | None = None,
) -> DataFrame:
    """Value all positions, including closed ones, at the end of ``as_of``.

    Args:
        ledger: Trades and dividends.
        bars: Flattened price and FX bars.
        as_of: The valuation date. Later trades and bars are ignored.
        method: The cost basis method.
        rates: FX rates. Defaults to the rates in ``bars``.
        cost_keys: The columns that identify a cost history.
        position_keys: The columns that identify a position, which must span at most one history
            and holding. A position reports its history's cost as of its own last row, so with the
            default keys a renamed security's cost is counted under both names. Omit the security
            name to avoid this.
        costed: If false, skip the cost basis calculation and return null for cost, unrealised P&L
            and realised P&L. Other columns are unaffected.
        timeline: Block boundaries for long histories when ``costed`` is false. Valuations with the
            same ledger, date and timeline also share their scan and shuffle within a query.
        prices: Precomputed :func:`get_latest_holding_prices` for ``bars`` and ``as_of``, if any.
    """
    validate_cost_method(method)
    if missing := {*cost_keys, *HOLDING_KEYS} - set(position_keys):
        raise ValueError(f"position keys must include {', '.join(sorted(missing))}")
    rates = rates or FxRates.from_bars(bars)
    prices = get_latest_holding_prices(bars, as_of) if prices is None else prices

    def build_positions() -> DataFrame:
        trades = select_trades_as_of(ledger, as_of, position_keys)
        if costed:
            enriched_trades = with_cost(
                *build_fx_rated_histories(trades, rates, cost_keys), method
            )
        else:
            trade_timeline = timeline or Timeline.plan(trades, cost_keys, TRADE_ORDER)
            enriched_trades = _with_null_cost(trades, rates, trade_timeline)
        return aggregate_positions(enriched_trades, position_keys)

    positions, prices = run_concurrently(
        ledger.sparkSession, build_positions, partial(materialize, prices)
    )
    return (
        _with_market_values(positions, prices, rates, as_of)
        .withColumns(profits())
        .select(*positions.columns, *MARK_COLUMNS, *PROFIT_COLUMNS)
        .withColumn("valuation_date", lit(as_of.isoformat()))
    )


def value_positions_by_account(
    ledger: DataFrame,
    bars: DataFrame,
    as_of: date,
    method: str = WEIGHTED_AVERAGE,
    rates: FxRates | None = None,
) -> DataFrame:
    """Value each account's positions independently, counting a renamed security once."""
    cost_keys = ("account", "ticker")
    return value_positions(
        ledger, bars, as_of, method, rates, cost_keys, ACCOUNT_POSITION_KEYS
    )


def open_positions(positions: DataFrame) -> DataFrame:
    """Return the positions with a non-zero (long or short) or null quantity."""
    return positions.filter(~col("quantity_signed").eqNullSafe(0))


def get_open_holdings(
    ledger: DataFrame, as_of: date, keys: Sequence[str] = HOLDING_KEYS
) -> DataFrame:
    """Return open quantities without sorting the history, for reports that need no cost basis."""
    return open_positions(
        ledger.filter(is_on_or_before("date", as_of))
        .groupBy(*keys)
        .agg(quantity_held())
    )


def quantity_held() -> Column:
    """Aggregate buys and sells into an exact net ``quantity_signed``, or null if unknown."""
    return strict_sum(signed_shares()).alias("quantity_signed")


def select_trades_as_of(
    ledger: DataFrame, as_of: date, keys: Sequence[str] = POSITION_KEYS
) -> DataFrame:
    """Select the rows and columns needed to value positions by ``keys``.

    Columns are pruned here because the cost basis calculation does not prune them.
    """
    return ledger.filter(is_on_or_before("date", as_of)).select(
        *keys, *TRADE_ORDER, "type", "quantity", "price", "fees"
    )


def aggregate_positions(costed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum quantities and cash flows per position, and take the cumulative cost from its last row.

    A reporting-currency sum is null if any of the position's rows is missing an FX rate.
    """
    has_all_rates = count("to_sgd") == count("*")

    def sum_flow(name: str) -> Column:
        amount = F.sum(name)
        return (when(has_all_rates, amount) if name.endswith("_gc") else amount).alias(
            name
        )

    positions = costed.withColumns(trade_amounts()).groupBy(*keys)
    return positions.agg(
        quantity_held(),
        F.sum(zero_if_null("fees")).alias("fees"),
        sum_flow("fees_gc"),
        *(max_by(cost, "line").alias(cost) for cost in pairs("cum_cost")),
        *map(sum_flow, FLOW_COLUMNS),
    )


def get_latest_holding_prices(bars: DataFrame, as_of: date) -> DataFrame:
    """Return the latest close and its date for each non-null ``ticker`` and ``currency``."""
    prices = latest_prices(bars, as_of).withColumnRenamed("symbol", "ticker")
    return prices.dropna(subset=list(HOLDING_KEYS))


def join_latest_price(holdings: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Add the latest close in the holding's currency, defaulting to 0 if missing or null."""
    return _join_prices(holdings, get_latest_holding_prices(bars, as_of))


def mark_to_market(
    holdings: DataFrame, bars: DataFrame, rates: FxRates, as_of: date
) -> DataFrame:
    """Add the latest price, ``as_of`` FX rate, and market value in local and reporting currency."""
    return _with_market_values(
        holdings, get_latest_holding_prices(bars, as_of), rates, as_of
    )


def _with_null_cost(trades: DataFrame, rates: FxRates, timeline: Timeline) -> DataFrame:
    """Add FX rates and null costs to trades, sorted as the cost basis calculation would sort them.

    A consistent summation order gives identical rounding, so two valuations of an unchanged
    position match exactly. Rates are joined after the shuffle so that valuations at other rates
    can reuse it.
    """
    keys = timeline.block_keys
    with_rates = join_trade_fx_rates(timeline.cut(trades).repartition(*keys), rates)
    # Spark skips this second shuffle unless the rates were too large to broadcast.
    sorted_trades = with_rates.repartition(*keys).sortWithinPartitions(
        *keys, *timeline.order
    )
    null_double = lit(None).cast("double")
    return sorted_trades.withColumns(
        dict.fromkeys([*pairs("cum_cost"), "line"], null_double)
    )


def _join_prices(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    prices = materialize(prices)
    if not fits_broadcast(prices):
        # The join samples holdings for hot tickers, so materialize to avoid recomputing their cost.
        holdings = materialize(holdings)
    return join_lookup(holdings, prices, HOLDING_KEYS).withColumn(
        "latest_px", zero_if_null("latest_px")
    )


def _with_market_values(
    holdings: DataFrame, prices: DataFrame, rates: FxRates, as_of: date
) -> DataFrame:
    priced = rates.attach(_join_prices(holdings, prices), as_of)
    quantity = col("quantity_signed").cast("double")
    values = market_values(quantity, col("latest_px"), col("to_sgd"))
    return priced.withColumns({"quantity_signed": quantity, **values}).select(
        *holdings.columns, *MARK_COLUMNS
    )
