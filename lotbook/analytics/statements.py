"""Account statements: cash flows, round-trip trades and dividends."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, to_date, when

from lotbook.functions.aggregates import strict_sum
from lotbook.functions.clock import period_start
from lotbook.functions.trades import (
    DIVIDEND,
    TRADE_ORDER,
    cashflow,
    dirty_value,
    is_type,
    moves_lots,
    zero_if_null,
    signed_shares,
    trade_amounts,
)
from lotbook.operators.fx import FxRates, join_trade_fx_rates
from lotbook.operators.relational import join_null_safe
from lotbook.operators.timeline import (
    Timeline,
    cumulative_frame,
    strict_running_sum,
    total,
)
from lotbook.operators.valuation import ACCOUNT_POSITION_KEYS


def cash_flow_statement(ledger: DataFrame, rates: FxRates) -> DataFrame:
    """Return monthly purchases, sales, income, fees and running balance by account and currency."""
    monthly = (
        join_trade_fx_rates(ledger, rates)
        .withColumns(trade_amounts())
        .groupBy("account", "currency", period_start("date", "month").alias("month"))
        .agg(
            *(
                F.sum(zero_if_null(name)).alias(name)
                for name in (
                    "investment_qc",
                    "divestment_qc",
                    "income_qc",
                    "fees",
                    "cashflow_qc",
                )
            ),
            strict_sum("cashflow_gc").alias("cashflow_gc"),
        )
    )
    by_month = Window.partitionBy("account", "currency").orderBy("month")
    return monthly.withColumn(
        "balance_qc", F.sum("cashflow_qc").over(cumulative_frame(by_month))
    )


def holding_episodes(ledger: DataFrame) -> DataFrame:
    """Group each account's trades in a security into round trips that end at zero quantity."""
    trades = ledger.filter(moves_lots()).withColumns(
        {"move": signed_shares(), "cash": cashflow()}
    )
    timeline = Timeline.plan(trades, ACCOUNT_POSITION_KEYS, TRADE_ORDER)
    running_positions = timeline.running(
        timeline.cut(trades), held=strict_running_sum(col("move"))
    )
    closing_flag = col("held").eqNullSafe(0).cast("int")
    peak_quantity = when(
        count("held") == count("*"), F.max(F.abs(col("held").cast("double")))
    )
    return (
        timeline.running(running_positions, closed=total(closing_flag))
        .withColumn("episode", col("closed") - closing_flag + 1)
        .groupBy(*ACCOUNT_POSITION_KEYS, "episode")
        .agg(
            F.min("date").alias("opened_at"),
            F.max(when(col("held") == 0, col("date"))).alias("closed_at"),
            count("*").alias("trades"),
            peak_quantity.alias("peak_quantity"),
            F.sum("cash").alias("cashflow_qc"),
        )
    )


def dividend_yield(
    account_positions: DataFrame, ledger: DataFrame, as_of: date
) -> DataFrame:
    """Compute dividend income, yield on cost and current yield for each long holding.

    Income is reported for the 12 months ending on ``as_of`` and for the preceding 12 months.
    """

    def income_in_year(years_ago: int) -> Column:
        start, end = (
            add_months(lit(as_of), -12 * n) for n in (years_ago + 1, years_ago)
        )
        return when((to_date("date") > start) & (to_date("date") <= end), dirty_value())

    def yield_on(base_column: str) -> Column:
        return when(col(base_column) > 0, col("income_qc") / col(base_column))

    aggregations = {
        "payments": count(income_in_year(years_ago=0)),
        "income_qc": F.sum(income_in_year(years_ago=0)),
        "prior_income_qc": F.sum(income_in_year(years_ago=1)),
    }
    dividends = (
        ledger.filter(is_type(DIVIDEND))
        .groupBy(*ACCOUNT_POSITION_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    long_holdings = account_positions.filter(col("quantity_signed") > 0).select(
        *ACCOUNT_POSITION_KEYS, "cum_cost_qc", "market_value_qc"
    )
    return (
        join_null_safe(long_holdings, dividends, ACCOUNT_POSITION_KEYS, "left")
        .fillna(0, list(aggregations))
        .select(
            *ACCOUNT_POSITION_KEYS,
            *aggregations,
            yield_on("cum_cost_qc").alias("yield_on_cost"),
            yield_on("market_value_qc").alias("current_yield"),
        )
    )
