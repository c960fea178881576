"""P&L attribution for each position since the last report, in the reporting currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, first, lit, struct, when

from lotbook.operators.relational import union_by_name
from lotbook.operators.valuation import POSITION_KEYS

_VALUATION_COLUMNS = (
    "quantity_signed",
    "latest_px",
    "to_sgd",
    "income_gc",
    "total_pnl_gc",
)


def attribute_profit_change(
    reported: DataFrame,
    with_late_trades: DataFrame,
    with_revised_data: DataFrame,
    current: DataFrame,
) -> DataFrame:
    """Decompose the change from opening to closing P&L into six additive effects.

    A position missing from a snapshot is treated as all zeros in that snapshot. If its P&L is null
    in any snapshot, all of its output amounts are null.

    Args:
        reported: The positions as they were last reported.
        with_late_trades: The positions as of that same day, including late-arriving trades.
        with_revised_data: As ``with_late_trades``, plus the prices and FX rates received since.
        current: The current positions.
    """
    snapshots = (reported, with_late_trades, with_revised_data, current)
    valuations = union_by_name(
        df.select(*POSITION_KEYS, struct(*_VALUATION_COLUMNS).alias(f"step{index}"))
        for index, df in enumerate(snapshots)
    )
    zero_valuation = struct(*(lit(0.0).alias(name) for name in _VALUATION_COLUMNS))
    step_columns = [f"step{index}" for index in range(len(snapshots))]
    pivoted = valuations.groupBy(*POSITION_KEYS).agg(
        *(
            coalesce(first(name, ignorenulls=True), zero_valuation).alias(name)
            for name in step_columns
        )
    )

    def delta(field: str) -> Column:
        return col("step3")[field] - col("step2")[field]

    opening_pnl, pnl_with_trades, revised_pnl, closing_pnl = (
        col(name)["total_pnl_gc"] for name in step_columns
    )
    opening_quantity = col("step2.quantity_signed")
    price_effect = opening_quantity * delta("latest_px") * col("step2.to_sgd")
    fx_effect = opening_quantity * col("step3.latest_px") * delta("to_sgd")
    amounts = {
        "opening_pnl_gc": opening_pnl,
        "late_trades_gc": pnl_with_trades - opening_pnl,
        "revised_data_gc": revised_pnl - pnl_with_trades,
        "price_effect_gc": price_effect,
        "fx_effect_gc": fx_effect,
        "income_gc": delta("income_gc"),
        "trading_gc": closing_pnl
        - revised_pnl
        - price_effect
        - fx_effect
        - delta("income_gc"),
        "closing_pnl_gc": closing_pnl,
    }
    has_complete_pnl = (
        opening_pnl + pnl_with_trades + revised_pnl + closing_pnl
    ).isNotNull()
    output_columns = (
        when(has_complete_pnl, amount + 0.0).alias(name)
        for name, amount in amounts.items()
    )
    return pivoted.select(*POSITION_KEYS, *output_columns)
