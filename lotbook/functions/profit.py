"""Market value and P&L expressions for positions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from lotbook.functions.trades import CURRENCY_SUFFIXES, zero_if_null


def market_values(
    quantity: Column, price: Column, fx_rate: Column
) -> dict[str, Column]:
    """Return market value in the quote and reporting currencies, treating a null price as 0."""
    # Adding zero turns the -0.0 of an unpriced short position into 0.0.
    value = quantity * zero_if_null(price) + 0.0
    return {"market_value_qc": value, "market_value_gc": value * fx_rate}


def profits() -> dict[str, Column]:
    """Compute total, unrealised and realised P&L from market value, cash flow, cost and income.

    Cost is carried at purchase-date FX rates, so unrealised P&L in the reporting currency
    includes FX gains and losses since purchase.
    """
    columns = {}
    for suffix in CURRENCY_SUFFIXES:
        value, cashflow, cost, income = (
            col(f"{name}_{suffix}")
            for name in ("market_value", "cashflow", "cum_cost", "income")
        )
        total, unrealised = cashflow + value, value - cost
        columns[f"total_pnl_{suffix}"] = total
        columns[f"unrealised_pnl_{suffix}"] = unrealised
        columns[f"realised_pnl_{suffix}"] = total - unrealised - income
    return columns
