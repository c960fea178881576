"""Allocate sales to purchase lots, oldest first (FIFO) or newest first (LIFO).

Each block is matched independently, with its opening balance treated as one synthetic lot.
A typical trade history therefore needs only a single shuffle. A history split across blocks
leaves *unmatched rows*: sales allocated to the synthetic lot, and lots still open at block end.

Unmatched rows are resolved in two stages. First the blocks are matched with each other, each
aggregated to one sale and one lot. Every such match is a *segment* involving just two blocks,
whose unmatched rows are then matched individually. No task processes more than two blocks of
trades, even when a single sale closes every lot in the history.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from lotbook.functions.trades import moves_lots, signed_shares
from lotbook.operators.blockwise import (
    from_millionths,
    map_blocks,
    running_sum,
    get_share_deltas,
)
from lotbook.operators.relational import join_null_safe
from lotbook.operators.timeline import BLOCK, SPLIT, Timeline, preceding_frame
from lotbook.schemas import SHARES_DECIMAL, record
from lotbook.session import materialize

FIFO, LIFO = "FIFO", "LIFO"
# Sentinel row index for a missing lot or sale.
NO_ROW = -1
# ``pending`` is a sale's unallocated quantity or, for an open lot, the shares to be sold after it.
_QUANTITY_COLUMNS = ("drawn", "left", "pending")


class LotMatches(NamedTuple):
    """The result of :func:`match_lots`, as row indices and millionths of a share."""

    moves: np.ndarray
    """The signed share delta of each row, or 0 from the first oversell onward."""
    lots: np.ndarray
    """Per allocation, the lot's row index, or ``NO_ROW`` for the opening balance."""
    sales: np.ndarray
    """Per allocation, the sale's row index, or ``NO_ROW`` for a lot still open at block end."""
    drawn: np.ndarray
    """Per allocation, the shares allocated."""
    left: np.ndarray
    """Per allocation, the shares remaining in the lot."""
    pending: np.ndarray
    """Per allocation, the shares of the sale that are still unallocated."""
    flat_rows: np.ndarray
    """Row indices of the sales that close the position."""
    oversells: np.ndarray
    """Row indices at which a block's matching stops: an oversell or a null share quantity."""


def compute_lot_allocations(
    trades: DataFrame, timeline: Timeline, method: str, detail_columns: Sequence[str]
) -> DataFrame:
    """Return one row per sale-to-lot allocation, per open lot, and per oversold history.

    Args:
        trades: Ledger rows that ``timeline`` has split into blocks.
        timeline: The keys, ordering and blocks of the trade histories.
        method: ``FIFO`` or ``LIFO``.
        detail_columns: Trade columns to include in the result, besides the ordering columns.

    Returns:
        The key columns; ``lot`` and ``sale``, structs of trade details; ``drawn``, the shares
        allocated; and ``left``, the shares remaining in the lot. See :func:`is_open_lot` and
        :func:`is_oversell`.
    """
    matches = match_within_blocks(trades, timeline, method, detail_columns)
    columns = [*timeline.keys, "lot", "sale", "drawn", "left"]
    if not timeline.is_split:
        return matches.select(*columns)
    cross_block_matches = match_across_blocks(
        matches.filter(needs_cross_block_match()), timeline, method
    )
    return (
        matches.filter(~needs_cross_block_match())
        .select(*columns)
        .unionByName(cross_block_matches.select(*columns))
    )


def is_allocation() -> Column:
    """Return whether a row of :func:`compute_lot_allocations` matches a sale with a lot."""
    return col("lot").isNotNull() & col("sale").isNotNull()


def is_open_lot() -> Column:
    """Return whether a row is an open lot, in which case ``drawn`` is its remaining quantity."""
    return col("sale").isNull()


def is_oversell() -> Column:
    """Return whether a row is a sale that exceeds the position, which ends its history."""
    return col("drawn") == 0


def needs_cross_block_match() -> Column:
    """Return whether a row of :func:`match_within_blocks` still needs matching across blocks."""
    return col(SPLIT) & ~is_allocation() & ~is_oversell()


def match_within_blocks(
    trades: DataFrame, timeline: Timeline, method: str, detail_columns: Sequence[str]
) -> DataFrame:
    """Match each block independently, up to the first oversell in its history."""
    if method not in (FIFO, LIFO):
        raise ValueError(f"lots are matched {FIFO} or {LIFO}, not {method!r}")
    moves = trades.filter(moves_lots()).select(
        *timeline.block_keys,
        signed_shares().alias("shares"),
        struct(*timeline.order, *detail_columns).alias("trade"),
    )
    blocks = moves.repartition(*timeline.block_keys)
    if not timeline.is_split:
        return _match_by_group(blocks, timeline.block_keys, timeline.order, method)
    opening_shares = greatest(
        F.sum(F.sum("shares")).over(preceding_frame(timeline.across_blocks)), lit(0)
    )
    opening_balances = (
        moves.filter(SPLIT)
        .groupBy(*timeline.block_keys)
        .agg(opening_shares.alias("opening_shares"))
    )
    blocks = timeline.join_blocks(blocks, opening_balances)
    matches = materialize(
        _match_by_group(blocks, timeline.block_keys, timeline.order, method)
    )
    first_oversells = (
        matches.filter(col(SPLIT) & is_oversell())
        .groupBy(*timeline.keys)
        .agg(F.min(BLOCK).alias("last_block"))
    )
    is_after_oversell = col(BLOCK) > col("last_block")
    return join_null_safe(
        matches, broadcast(first_oversells), timeline.keys, "anti", is_after_oversell
    )


def match_across_blocks(
    unmatched: DataFrame, timeline: Timeline, method: str
) -> DataFrame:
    """Resolve unmatched rows into allocations and open lots, each with its ``sale_block``.

    A block's unmatched lots form contiguous intervals of cumulative shares, as do its unmatched
    sales. A segment covers one range of each, and a trade that spans several segments is clipped
    to their bounds.
    """
    start = when(is_open_lot(), col("pending")).otherwise(col("left"))
    intervals = unmatched.select(
        *timeline.block_keys,
        is_open_lot().alias("is_lot"),
        coalesce("lot", "sale").alias("trade"),
        start.alias("low"),
        (start + col("drawn")).alias("high"),
    )
    low = greatest("low", "segment_low")
    high = least("high", "segment_high")
    overlaps = (col("is_lot") == col("of_lots")) & (low < high)
    segment_keys = [*timeline.keys, "lot_block", "sale_block"]
    clipped = timeline.join_blocks(
        intervals, _build_match_segments(intervals, timeline, method), overlaps
    ).select(
        *segment_keys,
        _signed_size(high - low).alias("shares"),
        col("trade").withField("beyond", low - col("low")).alias("trade"),
    )
    return _match_by_group(
        clipped.repartition(*segment_keys), segment_keys, timeline.order, method
    ).select(
        *segment_keys,
        *(col(side).dropFields("beyond").alias(side) for side in ("lot", "sale")),
        "drawn",
        (col("left") + col("lot.beyond")).alias("left"),
    )


def match_lots(trades: pa.Table, block_starts: np.ndarray, method: str) -> LotMatches:
    """Match sales to lots using the signed ``shares`` of a batch of complete blocks.

    Each block is padded with a synthetic purchase of its opening balance and a synthetic sale of
    its closing balance. The position is then zero between blocks, so all of them can be matched
    in one pass.
    """
    moves, opening_shares = get_share_deltas(trades, block_starts)
    positions = running_sum(moves, block_starts, opening_shares)
    is_invalid = (positions < 0) | np.asarray(trades["shares"].is_null())
    invalid_counts = running_sum(is_invalid, block_starts)
    moves = np.where(invalid_counts > 0, 0, moves)
    closing_shares = opening_shares + np.add.reduceat(moves, block_starts)

    boundaries = np.column_stack(
        (block_starts, np.append(block_starts[1:], len(moves)))
    ).ravel()
    padded_moves = np.insert(
        moves, boundaries, np.column_stack((opening_shares, -closing_shares)).ravel()
    )
    row_indices = np.insert(np.arange(len(moves)), boundaries, NO_ROW)
    lots, sales, *quantities = (_match_lifo if method == LIFO else _match_fifo)(
        padded_moves
    )
    lots, sales = row_indices[lots.astype(int)], row_indices[sales.astype(int)]
    has_source_row = (lots != NO_ROW) | (sales != NO_ROW)
    return LotMatches(
        moves,
        *(column[has_source_row] for column in (lots, sales, *quantities)),
        flat_rows=np.flatnonzero((moves < 0) & (positions == 0)),
        oversells=np.flatnonzero(is_invalid & (invalid_counts == 1)),
    )


def _match_fifo(moves: np.ndarray) -> Sequence[np.ndarray]:
    """Match the n-th share sold to the n-th bought, splitting at every lot or sale boundary."""
    cum_bought = np.cumsum(np.maximum(moves, 0))
    cum_sold = np.cumsum(np.maximum(-moves, 0))
    boundaries = np.sort(np.concatenate((cum_bought, cum_sold)), kind="stable")
    allocated = np.diff(boundaries, prepend=0)
    boundaries = boundaries[allocated > 0]
    allocated = allocated[allocated > 0]
    lots = np.searchsorted(cum_bought, boundaries)
    sales = np.searchsorted(cum_sold, boundaries)
    return (
        lots,
        sales,
        allocated,
        cum_bought[lots] - boundaries,
        cum_sold[sales] - boundaries,
    )


def _match_lifo(moves: np.ndarray) -> Sequence[np.ndarray]:
    """Match each sale to the most recent open lots, using a stack."""
    open_lots, allocations = [], []
    for row_index, delta in enumerate(moves.tolist()):
        if delta > 0:
            open_lots.append((row_index, delta))
        while delta < 0:
            lot_index, lot_size = open_lots.pop()
            allocated = min(lot_size, -delta)
            delta += allocated
            allocations += lot_index, row_index, allocated, lot_size - allocated, -delta
            if lot_size > allocated:
                open_lots.append((lot_index, lot_size - allocated))
    return np.array(allocations, moves.dtype).reshape(-1, 5).T


def _build_match_segments(
    intervals: DataFrame, timeline: Timeline, method: str
) -> DataFrame:
    """Match block totals, emitting each match once for its lot block and once for its sale block."""
    block_totals = intervals.groupBy(*timeline.keys, BLOCK, "is_lot").agg(
        _signed_size(F.max("high") - F.min("low")).alias("shares"),
        struct(BLOCK, "is_lot", F.min("low").alias("base")).alias("trade"),
    )
    matches = _match_by_group(
        block_totals.repartition(*timeline.keys),
        timeline.keys,
        [BLOCK, "is_lot"],
        method,
    )

    def segment_bounds(side: str, offset_column: str) -> Column:
        low = col(f"{side}.base") + col(offset_column)
        return struct(
            col(f"{side}.{BLOCK}").alias(BLOCK),
            col(f"{side}.is_lot").alias("of_lots"),
            low.alias("segment_low"),
            (low + col("drawn")).alias("segment_high"),
        )

    return matches.select(
        *timeline.keys,
        lit(True).alias(SPLIT),
        *(col(f"{side}.{BLOCK}").alias(f"{side}_block") for side in ("lot", "sale")),
        inline(array(segment_bounds("lot", "left"), segment_bounds("sale", "pending"))),
    )


def _signed_size(size: Column) -> Column:
    return when(col("is_lot"), size).otherwise(-size)


def _match_by_group(
    moves: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], method: str
) -> DataFrame:
    """Match ``moves``, already partitioned by ``group_keys``, sorting by the ``order_by`` trade fields."""
    trade_schema = moves.schema["trade"].dataType
    output_schema = record(
        moves.select(*group_keys).schema,
        lot=trade_schema,
        sale=trade_schema,
        **dict.fromkeys(_QUANTITY_COLUMNS, SHARES_DECIMAL),
    )
    sort_columns = [f"trade.{name}" for name in order_by]
    return map_blocks(
        moves,
        group_keys,
        sort_columns,
        partial(_build_match_table, method),
        output_schema,
    )


def _build_match_table(
    method: str, trades: pa.Table, block_starts: np.ndarray
) -> pa.Table:
    matches = match_lots(trades, block_starts, method)
    zeros = np.zeros_like(matches.oversells)
    indices_by_side = {
        "lot": np.append(matches.lots, zeros + NO_ROW),
        "sale": np.append(matches.sales, matches.oversells),
    }
    result = trades.drop_columns("trade").take(np.maximum(*indices_by_side.values()))
    for name, indices in indices_by_side.items():
        nullable_indices = pa.array(indices, mask=indices == NO_ROW)
        result = result.append_column(name, trades["trade"].take(nullable_indices))
    for name, millionths in zip(
        _QUANTITY_COLUMNS, (matches.drawn, matches.left, matches.pending)
    ):
        result = result.append_column(
            name, from_millionths(np.append(millionths, zeros))
        )
    return result
