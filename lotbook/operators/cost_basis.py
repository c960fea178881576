"""Compute the running cost basis of a position using FIFO, LIFO or weighted average cost.

Under every method, a lot retains its full fee until it is fully sold and is converted to the
reporting currency at its purchase-date FX rate. A sale's price, fee and FX rate never affect the
cost basis.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotbook.functions.trades import TRADE_ORDER
from lotbook.operators.average_cost import with_average_cost
from lotbook.operators.fx import FxRates, join_trade_fx_rates
from lotbook.operators.lot_cost import with_lot_cost
from lotbook.operators.lots import FIFO, LIFO
from lotbook.operators.timeline import BLOCK, SPLIT, Timeline, strict_running_sum
from lotbook.session import run_concurrently

WEIGHTED_AVERAGE = "WEIGHTED_AVERAGE"
COST_METHODS = (FIFO, LIFO, WEIGHTED_AVERAGE)


def validate_cost_method(method: str) -> None:
    """Fail fast with ``ValueError`` if the cost method is unsupported."""
    if method not in COST_METHODS:
        raise ValueError(
            f"unknown cost method {method!r}; use one of {', '.join(COST_METHODS)}"
        )


def compute_cost_basis(
    ledger: DataFrame,
    rates: FxRates,
    method: str = WEIGHTED_AVERAGE,
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Add the FX rate and both ``cum_cost`` columns to every ledger row.

    Costs are null from the first row where they cannot be computed; see
    :func:`find_uncosted_histories`. The reporting-currency cost is also null from the first
    purchase with a missing FX rate.
    """
    validate_cost_method(method)
    return with_cost(*build_fx_rated_histories(ledger, rates, keys), method).drop(
        SPLIT, BLOCK, "line"
    )


def find_uncosted_histories(
    costs: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return histories with a null cost (e.g. after an oversell) and the first affected date."""
    null_costs = costs.filter(col("cum_cost_qc").isNull())
    return null_costs.groupBy(*keys).agg(F.min("date").alias("since"))


def build_fx_rated_histories(
    ledger: DataFrame, rates: FxRates, keys: Sequence[str] = ("ticker",)
) -> tuple[DataFrame, Timeline]:
    """Partition the ledger into blocks, join FX rates, and return the result with its timeline."""
    plan_timeline = partial(Timeline.plan, ledger, keys, TRADE_ORDER)
    timeline, _ = run_concurrently(ledger.sparkSession, plan_timeline, rates.load)
    # Unsplit histories are shuffled only once, so join rates afterwards to reduce shuffle size.
    blocks = timeline.cut(ledger) if timeline.is_split else ledger.repartition(*keys)
    return join_trade_fx_rates(blocks, rates).drop("rate_day"), timeline


def with_cost(
    ledger_with_fx: DataFrame, timeline: Timeline, method: str, **totals: Column
) -> DataFrame:
    """Add both ``cum_cost`` columns and ``line`` to ledger rows already assigned to blocks.

    ``line`` increases monotonically within each history. Each expression in ``totals`` is added
    as a running sum that is null from its first null onward.
    """
    validate_cost_method(method)
    if method == WEIGHTED_AVERAGE:
        return with_average_cost(ledger_with_fx, timeline, **totals)
    sums = {name: strict_running_sum(value) for name, value in totals.items()}
    return with_lot_cost(timeline.running(ledger_with_fx, **sums), timeline, method)
