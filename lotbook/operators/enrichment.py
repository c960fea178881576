"""Enrich the ledger with running positions, cost basis, values and cash flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lotbook.functions.trades import pairs, sign, signed_shares, trade_amounts
from lotbook.operators.cost_basis import (
    WEIGHTED_AVERAGE,
    validate_cost_method,
    build_fx_rated_histories,
    with_cost,
)
from lotbook.operators.fx import FxRates
from lotbook.operators.timeline import Timeline, running_row_number, strict_running_sum

DERIVED_COLUMNS = (
    "to_sgd",
    "sign",
    "fees_gc",
    "quantity_signed",
    "cum_quantity",
    "lagged_cum_quantity",
    *pairs("cum_cost", "clean_value", "dirty_value"),
    *pairs("investment", "divestment", "income", "cashflow"),
)


def enrich_ledger(
    ledger: DataFrame,
    rates: FxRates,
    method: str = WEIGHTED_AVERAGE,
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Add FX rate, running position, running cost, values and cash flows to every ledger row."""
    validate_cost_method(method)
    ledger_with_fx, timeline = build_fx_rated_histories(ledger, rates, keys)
    return (
        with_running_quantity(ledger_with_fx, timeline, method)
        .withColumns(
            {"sign": sign(), "quantity_signed": signed_shares().cast("double")}
        )
        .withColumns(trade_amounts())
        .select(*ledger.columns, *DERIVED_COLUMNS)
    )


def with_running_quantity(
    ledger: DataFrame, timeline: Timeline, cost_method: str | None = None
) -> DataFrame:
    """Add the position before and after each ledger row. Rows must already be assigned to blocks.

    The previous position is null on the first row of a history. If ``cost_method`` is set, rows
    must include FX rates, and the cost basis is also computed, in the same pass where possible.
    """
    if cost_method is None:
        positions = timeline.running(
            ledger, held=strict_running_sum(signed_shares()), row=running_row_number()
        )
    else:
        row_increment = lit(1).cast("long")
        positions = with_cost(
            ledger, timeline, cost_method, held=signed_shares(), row=row_increment
        )
    previous_quantity = when(col("row") > 1, col("held") - signed_shares())
    return positions.select(
        *positions.drop("held", "row").columns,
        col("held").cast("double").alias("cum_quantity"),
        previous_quantity.cast("double").alias("lagged_cum_quantity"),
    )
