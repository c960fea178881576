"""Compute the running FIFO or LIFO cost basis: purchase costs less the cost released by sales.

Each block can be processed independently given its opening cost and the cost that each of its
sales releases from lots in earlier blocks. Only split histories need these inputs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rint, when
from pyspark.sql.types import DecimalType

from lotbook.functions.trades import (
    CURRENCY_SUFFIXES,
    lot_shares,
    zero_if_null,
    pairs,
    share_price,
)
from lotbook.operators.blockwise import (
    SHARE_SCALE_FACTOR,
    solve_linear_recurrence,
    map_blocks,
    get_opening_values,
    row_index_in_block,
)
from lotbook.operators.lots import (
    NO_ROW,
    is_allocation,
    needs_cross_block_match,
    is_open_lot,
    is_oversell,
    match_across_blocks,
    match_lots,
    match_within_blocks,
)
from lotbook.operators.relational import union_by_name
from lotbook.operators.timeline import BLOCK, SPLIT, Timeline, preceding_frame
from lotbook.schemas import LONG, DOUBLE, record
from lotbook.session import materialize

# Costs carry over between blocks as an integer part, which doubles sum exactly, and a decimal
# fraction. This avoids both rounding residue from fully sold lots and overflow on large amounts.
_FRACTION_TYPE = DecimalType(16, 15)
_CHANGE_COLUMNS = pairs("change")


def with_lot_cost(
    ledger_with_fx: DataFrame, timeline: Timeline, method: str
) -> DataFrame:
    """Add both ``cum_cost`` columns and ``line`` to ledger rows with FX rates and assigned blocks."""
    derived_columns = {"shares": lot_shares(), "share_price": share_price()}
    if timeline.is_split:
        split_histories = ledger_with_fx.filter(SPLIT).withColumns(derived_columns)
        releases, opening_balances = _compute_block_carryover(
            split_histories, timeline, method
        )
        blocks = union_by_name([ledger_with_fx, releases]).repartition(
            *timeline.block_keys
        )
        blocks = timeline.join_blocks(blocks, opening_balances)
    else:
        null_changes = dict.fromkeys(_CHANGE_COLUMNS, lit(None).cast("double"))
        blocks = ledger_with_fx.repartition(*timeline.block_keys).withColumns(
            null_changes
        )
    blocks = blocks.withColumns(
        {**derived_columns, "is_ledger_row": col("change_qc").isNull()}
    )
    schema = record(
        ledger_with_fx.schema, **dict.fromkeys(pairs("cum_cost"), DOUBLE), line=LONG
    )
    # Sort each cost release row immediately before its sale.
    order_by = [*timeline.order, "is_ledger_row"]
    costs = map_blocks(
        blocks,
        timeline.block_keys,
        order_by,
        partial(_add_running_costs, method),
        schema,
    )
    return costs.withColumn("line", timeline.line(col("line")))


def _compute_block_carryover(
    rows: DataFrame, timeline: Timeline, method: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cost each sale releases from earlier blocks, and each block's opening balances."""
    matches = match_within_blocks(
        rows, timeline, method, ["share_price", "fees", "to_sgd"]
    )
    allocations = match_across_blocks(
        matches.filter(needs_cross_block_match()), timeline, method
    ).filter(is_allocation())
    cost_after = _lot_cost_columns(col("left"))
    cost_before = _lot_cost_columns(col("left") + col("drawn"))
    releases = materialize(
        allocations.withColumns({SPLIT: lit(True), BLOCK: col("sale_block")})
        .groupBy(*timeline.block_keys, *(f"sale.{name}" for name in timeline.order))
        .agg(
            *(
                F.sum(cost_after[part] - cost_before[part]).alias(part)
                for part in cost_after
            )
        )
    )
    is_missing_rate = (col("shares") > 0) & col("to_sgd").isNull()
    events = union_by_name(
        [
            rows.select(
                *timeline.block_keys, "shares", is_missing_rate.alias("unrated")
            ),
            matches.filter(is_oversell()).withColumn("oversold", lit(True)),
            matches.filter(is_open_lot()).withColumns(_lot_cost_columns(col("drawn"))),
            releases,
        ]
    )
    preceding_blocks = preceding_frame(timeline.across_blocks)
    opening_shares = greatest(F.sum(F.sum("shares")).over(preceding_blocks), lit(0))

    def compute_opening_cost(change_col: str, is_invalid: Column) -> Column:
        whole, fraction = (
            F.sum(F.sum(part)).over(preceding_blocks)
            for part in _part_column_names(change_col)
        )
        cost = when(opening_shares > 0, whole + fraction)
        is_unknown = F.max(F.max(is_invalid)).over(preceding_blocks)
        return (
            when(is_unknown, float("nan"))
            .otherwise(cost)
            .alias(f"opening_{change_col}")
        )

    opening_balances = events.groupBy(*timeline.block_keys).agg(
        opening_shares.alias("opening_shares"),
        compute_opening_cost("change_qc", col("oversold")),
        compute_opening_cost("change_gc", col("oversold") | col("unrated")),
    )
    for change_col in _CHANGE_COLUMNS:
        whole, fraction = _part_column_names(change_col)
        releases = releases.withColumn(change_col, col(whole) + col(fraction)).drop(
            whole, fraction
        )
    return releases, opening_balances


def _part_column_names(change_col: str) -> tuple[str, str]:
    return f"whole_{change_col}", f"fractional_{change_col}"


def _lot_cost_columns(remaining_shares: Column) -> dict[str, Column]:
    """Return the integer and fractional parts of a lot's cost in both currencies."""
    value = remaining_shares.cast("double") * col("lot.share_price") + zero_if_null(
        "lot.fees"
    )
    cost = when(remaining_shares > 0, value).otherwise(0.0)
    parts = {}
    for change_col, amount in zip(_CHANGE_COLUMNS, (cost, cost * col("lot.to_sgd"))):
        whole = rint(amount)
        parts.update(
            zip(
                _part_column_names(change_col),
                (whole, (amount - whole).try_cast(_FRACTION_TYPE)),
            )
        )
    return parts


def _add_running_costs(method: str, rows: pa.Table, starts: np.ndarray) -> pa.Table:
    """Add running costs to complete blocks and drop the cost release rows."""
    matches = match_lots(rows, starts, method)
    is_within_block = (matches.lots != NO_ROW) & (matches.sales != NO_ROW)
    lots = matches.lots[is_within_block]
    sales = matches.sales[is_within_block]
    allocated = matches.drawn[is_within_block]
    remaining = matches.left[is_within_block]
    price, fees = (
        rows[name].fill_null(0.0).to_numpy() for name in ("share_price", "fees")
    )
    row_indexes = np.arange(len(rows))
    bought = np.maximum(matches.moves, 0)

    # A purchase adds its lot's cost. An allocation reverses that cost and adds back the remainder.
    entry_rows = np.concatenate([row_indexes, sales, sales])
    entry_lots = np.concatenate([row_indexes, lots, lots])
    entry_shares = np.concatenate([bought, -(remaining + allocated), remaining]).astype(
        float
    )
    entry_costs = (
        entry_shares / SHARE_SCALE_FACTOR * price[entry_lots]
        + np.sign(entry_shares) * fees[entry_lots]
    )

    carry_factors = np.ones(len(rows))
    carry_factors[matches.flat_rows], carry_factors[matches.oversells] = 0.0, np.nan
    rates = (
        1.0,
        np.where(entry_shares != 0, rows["to_sgd"].to_numpy()[entry_lots], 0.0),
    )
    for suffix, rate in zip(CURRENCY_SUFFIXES, rates):
        change_col = f"change_{suffix}"
        target_rows = np.concatenate([entry_rows, row_indexes, starts])
        amounts = np.concatenate(
            [
                entry_costs * rate,
                rows[change_col].fill_null(0.0),
                get_opening_values(rows, starts, change_col),
            ]
        )
        # Integer parts sum exactly, so a large, fully sold lot can't erode a small one's precision.
        cost = sum(
            solve_linear_recurrence(
                carry_factors, carry_factors * np.bincount(target_rows, part), starts
            )
            for part in np.modf(amounts)
        )
        rows = rows.append_column(
            f"cum_cost_{suffix}", pa.array(cost, from_pandas=True)
        )
    rows = rows.append_column("line", pa.array(row_index_in_block(starts, len(rows))))
    return rows.filter(rows["is_ledger_row"])
