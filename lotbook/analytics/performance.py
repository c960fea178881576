"""Portfolio performance over time: month-end and daily valuations, and the resulting returns."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    datediff,
    exp,
    expm1,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    product,
    signum,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
)

from lotbook.functions.aggregates import strict_sum
from lotbook.functions.clock import period_start, is_on_or_before
from lotbook.functions.profit import market_values, profits
from lotbook.functions.trades import cashflow, zero_if_null, pairs
from lotbook.operators.bars import daily_closes, last_close
from lotbook.operators.calendar import forward_fill_days, forward_fill_months
from lotbook.operators.cost_basis import (
    WEIGHTED_AVERAGE,
    build_fx_rated_histories,
    with_cost,
)
from lotbook.operators.fx import FxRates
from lotbook.operators.relational import union_by_name
from lotbook.operators.timeline import cumulative_frame
from lotbook.operators.valuation import (
    HOLDING_KEYS,
    POSITION_KEYS,
    PROFIT_COLUMNS,
    aggregate_positions,
    join_latest_price,
    quantity_held,
    select_trades_as_of,
)

LOWEST_RETURN, HIGHEST_RETURN = -0.99, 10.0
_BISECTIONS = 32


def month_end_positions(
    ledger: DataFrame,
    bars: DataFrame,
    rates: FxRates,
    as_of: date,
    method: str = WEIGHTED_AVERAGE,
) -> DataFrame:
    """Value every position at each month end up to ``as_of``.

    Cost basis never depends on later rows, so it is computed once rather than once per month.
    """
    costed = with_cost(
        *build_fx_rated_histories(select_trades_as_of(ledger, as_of), rates), method
    )
    monthly = aggregate_positions(
        costed.withColumn("month", period_start("date", "month")),
        [*POSITION_KEYS, "month"],
    )
    running_window = cumulative_frame(
        Window.partitionBy(*POSITION_KEYS).orderBy("month")
    )
    sum_columns = ["quantity_signed", *pairs("cashflow", "income")]
    positions = monthly.withColumns(
        {
            name: _strict_running_sum(name, running_window).cast("double")
            for name in sum_columns
        }
    )
    closes = (
        bars.filter(is_on_or_before("timestamp", as_of))
        .groupBy(
            col("symbol").alias("ticker"),
            "currency",
            period_start("timestamp", "month").alias("month"),
        )
        .agg(last_close().alias("latest_px"))
    )
    last_day = lit(as_of)
    priced = (
        forward_fill_months(positions, POSITION_KEYS, last_day)
        .join(
            forward_fill_months(closes, HOLDING_KEYS, last_day),
            [*HOLDING_KEYS, "month"],
            "left",
        )
        .withColumns(
            {
                "month_end": least(F.last_day("month"), last_day),
                "latest_px": zero_if_null("latest_px"),
            }
        )
    )
    return (
        rates.attach(priced, col("month_end"))
        .withColumns(
            market_values(col("quantity_signed"), col("latest_px"), col("to_sgd"))
        )
        .withColumns(profits())
        .select(
            "month_end",
            *POSITION_KEYS,
            "quantity_signed",
            *pairs("cum_cost"),
            "latest_px",
            "to_sgd",
            *pairs("market_value"),
            *PROFIT_COLUMNS,
        )
    )


def daily_position_values(
    ledger: DataFrame, bars: DataFrame, rates: FxRates, as_of: date
) -> DataFrame:
    """Value each holding daily at its latest positive close, from its first row to ``as_of``."""
    cash = (col("cash") * col("to_sgd")).alias("cash")
    flows = rates.attach(_daily_flows(ledger, as_of), col("day")).select(
        *HOLDING_KEYS, "day", "quantity_signed", "ledger_rows", cash
    )
    closes = daily_closes(bars.filter(is_on_or_before("timestamp", as_of)))
    # Sort each day's close before its trades, so the day's last row reflects both.
    events = union_by_name([flows, closes.withColumnRenamed("symbol", "ticker")])
    is_ledger_event = col("ledger_rows").isNotNull()
    event_window = Window.partitionBy(*HOLDING_KEYS).orderBy("day", is_ledger_event)
    running_window = cumulative_frame(event_window)
    flow_columns = ("cash", "quantity_signed")
    end_of_day = (
        events.withColumns(
            {
                name: when(is_ledger_event, col(name)).otherwise(0)
                for name in flow_columns
            }
        )
        .withColumns(
            {
                "has_begun": F.max(is_ledger_event).over(running_window),
                "quantity": _strict_running_sum("quantity_signed", running_window).cast(
                    "double"
                ),
                "price": zero_if_null(
                    last("close", ignorenulls=True).over(running_window)
                ),
                "cash_to_date": _strict_running_sum("cash", running_window),
                "ends_day": ~lead("day").over(event_window).eqNullSafe(col("day")),
            }
        )
        .filter(col("ends_day") & col("has_begun"))
    )
    daily = rates.attach(
        forward_fill_days(end_of_day, HOLDING_KEYS, lit(as_of)), col("day")
    )
    daily_cashflow = when(col("day") == col("source_day"), col("cash")).otherwise(0.0)
    return daily.withColumns(
        market_values(col("quantity"), col("price"), col("to_sgd"))
    ).select(
        *HOLDING_KEYS,
        "day",
        "quantity",
        "price",
        *pairs("market_value"),
        daily_cashflow.alias("cashflow_gc"),
        (col("market_value_gc") + col("cash_to_date")).alias("total_pnl_gc"),
    )


def portfolio_daily_performance(daily_values: DataFrame) -> DataFrame:
    """Compute the portfolio's daily value, P&L and time-weighted return.

    A holding with null P&L on any day is excluded from all days.
    """
    has_complete_pnl = F.min(col("total_pnl_gc").isNotNull()).over(
        Window.partitionBy(*HOLDING_KEYS)
    )
    daily = (
        daily_values.withColumn("is_known", has_complete_pnl)
        .filter("is_known")
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("market_value_gc", "cashflow_gc")))
    )
    # An unpartitioned window is safe here: only one row per calendar day remains.
    by_day = Window.orderBy("day")
    opening_value = zero_if_null(lag("market_value_gc").over(by_day))
    cash = col("cashflow_gc")
    pnl = col("market_value_gc") - opening_value + cash
    capital = opening_value + greatest(-cash, lit(0.0))
    return daily.withColumns(
        {"pnl_gc": pnl, "day_return": when(capital >= 1, pnl / capital).otherwise(0.0)}
    ).withColumn(
        "growth", product(1 + col("day_return")).over(cumulative_frame(by_day))
    )


def money_weighted_return(ledger: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Compute each holding's annual internal rate of return (IRR).

    The IRR is null if the search range does not bracket a root. Cash flows are netted per day
    first, so each holding's collected array has at most one entry per calendar day.
    """
    years = datediff(lit(as_of), "day") / 365
    holdings = (
        _daily_flows(ledger, as_of)
        .groupBy(*HOLDING_KEYS)
        .agg(
            F.sum("ledger_rows").alias("ledger_rows"),
            strict_sum("quantity_signed").cast("double").alias("quantity"),
            collect_list(struct(years.alias("years"), "cash")).alias("flows"),
        )
    )
    market_value = col("quantity") * col("latest_px") + 0.0
    terminal_flow = struct(lit(0.0).alias("years"), market_value.alias("cash"))
    flows = F.filter(
        array_append("flows", terminal_flow), lambda flow: flow["cash"] != 0
    )
    irr = when(col("quantity").isNotNull(), _irr(col("flows")))
    return (
        join_latest_price(holdings, bars, as_of)
        .withColumns({"market_value_qc": market_value, "flows": sort_array(flows)})
        .select(*HOLDING_KEYS, "ledger_rows", "market_value_qc", irr.alias("irr"))
    )


def _irr(flows: Column) -> Column:
    """Solve for IRR by bisection on the continuous rate. ``flows`` must be sorted by ``years``."""
    min_years = get(flows, 0)["years"]
    max_years = try_element_at(flows, lit(-1))["years"]

    def future_value_sign(rate: Column) -> Column:
        # Dividing by the largest growth factor preserves the sign and prevents overflow.
        max_exponent = greatest(rate * min_years, rate * max_years)
        scaled_value = aggregate(
            flows,
            lit(0.0),
            lambda acc, flow: acc
            + flow["cash"] * exp(rate * flow["years"] - max_exponent),
        )
        return signum(scaled_value)

    def bisect_bracket(bracket: Column, step: Column) -> Column:
        midpoint = bracket["low"] + step
        root_is_above = future_value_sign(midpoint) == bracket["sign"]
        return when(root_is_above, bracket.withField("low", midpoint)).otherwise(
            bracket
        )

    low = math.log1p(LOWEST_RETURN)
    high = math.log1p(HIGHEST_RETURN)
    steps = lit(
        [(high - low) / 2**iteration for iteration in range(1, _BISECTIONS + 1)]
    )
    initial_bracket = struct(
        lit(low).alias("low"), future_value_sign(lit(low)).alias("sign")
    )
    has_root = initial_bracket["sign"] * future_value_sign(lit(high)) < 0
    return when(
        has_root, expm1(aggregate(steps, initial_bracket, bisect_bracket)["low"])
    )


def _daily_flows(ledger: DataFrame, as_of: date) -> DataFrame:
    return (
        ledger.filter(is_on_or_before("date", as_of))
        .groupBy(*HOLDING_KEYS, to_date("date").alias("day"))
        .agg(
            quantity_held(),
            F.sum(cashflow()).alias("cash"),
            count("*").alias("ledger_rows"),
        )
    )


def _strict_running_sum(column: str, window: WindowSpec) -> Column:
    """Return a running sum that is null from the first null value onward."""
    return when(~F.max(col(column).isNull()).over(window), F.sum(column).over(window))
