"""Weighted-average cost: a sale reduces every open lot by the same fraction.

Individual lots are not tracked. A *book* holds a share balance, its principal and the fees paid:

* A purchase opens the book and adds to all three.
* A sale scales the principal by the fraction of shares remaining, even if negative, and leaves
  the fees unchanged. If no shares remain, all balances reset to zero and the book closes.
* A sale on a closed book is ignored. For a sale on an open book with zero shares the fraction is
  undefined, so the cost is unknown from that row on. An invalid share count has the same effect.

Given the share balances, each row is a linear recurrence step: ``x -> retention * x + delta``.
These steps compose, so each block of a long history reduces to a single step, and chaining
those gives each block its opening balances.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, max_by, struct, when

from lotbook.functions.trades import (
    BUY,
    clean_value,
    is_type,
    lot_shares,
    moves_lots,
    zero_if_null,
    sign,
)
from lotbook.operators.blockwise import (
    BlockFunction,
    solve_linear_recurrence,
    from_millionths,
    map_blocks,
    get_opening_values,
    expand_to_rows,
    row_index_in_block,
    running_sum,
    get_share_deltas,
    with_running_totals,
)
from lotbook.operators.ignored_sales import find_ignored_sales
from lotbook.operators.relational import union_by_name
from lotbook.operators.timeline import (
    BLOCK,
    SPLIT,
    Timeline,
    preceding_frame,
    strict_running_sum,
)
from lotbook.schemas import BOOLEAN, LONG, DOUBLE, SHARES_DECIMAL, record
from lotbook.session import materialize

# Amount columns are named ``<component>_<suffix>``. This suffix marks a unit opening amount used
# to measure the fraction of the opening principal, and of the opening fees, that a block retains.
_PROBE = "probe"


def book_deltas(rates: dict[str, Column]) -> dict[str, Column]:
    """Return a ledger row's changes to its book, with amounts converted at each named rate."""
    side = when(moves_lots(), sign()).otherwise(0)
    is_buy = moves_lots() & is_type(BUY)
    deltas = {"side": side, "shares": lot_shares()}
    for suffix, rate in rates.items():
        deltas[f"principal_{suffix}"] = when(is_buy, clean_value() * rate).otherwise(
            0.0
        )
        deltas[f"book_fees_{suffix}"] = when(
            is_buy, zero_if_null("fees") * rate
        ).otherwise(0.0)
    return deltas


def book_cost(suffix: str) -> Column:
    """Return the cost (principal plus fees) of a book from :func:`compute_running_books`."""
    return col(f"principal_{suffix}") + col(f"book_fees_{suffix}")


def with_average_cost(df: DataFrame, timeline: Timeline, **totals: Column) -> DataFrame:
    """Add both ``cum_cost`` columns, ``line`` and running ``totals``.

    The rows must already have FX rates and be split into blocks.
    """
    rates = {"qc": lit(1.0), "gc": col("to_sgd")}
    books = compute_running_books(
        df, timeline, list(rates), book_deltas(rates) | totals, list(totals)
    )
    costs = (book_cost(suffix).alias(f"cum_cost_{suffix}") for suffix in rates)
    return books.select(*df.columns, *totals, *costs, "line")


def compute_running_books(
    df: DataFrame,
    timeline: Timeline,
    suffixes: Sequence[str],
    derived_columns: dict[str, Column] | None = None,
    totals: Sequence[str] = (),
    postprocess: BlockFunction | None = None,
) -> DataFrame:
    """Accumulate the :func:`book_deltas` columns into the state of the book after each row.

    Amounts become running balances, null where unknown. ``book_shares``, ``book_open`` and
    ``line`` replace ``side`` and ``shares``. All other columns pass through. Pass delta columns
    missing from ``df`` in ``derived_columns``, which keeps them out of the shuffle.

    The same pass converts the columns named in ``totals`` to running sums that stay null after the
    first null, and applies ``postprocess`` to each block.
    """
    amount_columns = _amount_columns(suffixes)
    derived_columns = derived_columns or {}
    deltas = df.withColumns(derived_columns)
    schema = record(
        deltas.drop("side", "shares", *amount_columns).schema,
        **dict.fromkeys(amount_columns, DOUBLE),
        book_shares=SHARES_DECIMAL,
        book_open=BOOLEAN,
        line=LONG,
    )
    blocks = df.repartition(*timeline.block_keys)
    if timeline.is_split:
        # Computing opening balances takes several passes, which only need the split histories.
        required_columns = [
            *timeline.block_keys,
            *timeline.order,
            "side",
            "shares",
            *amount_columns,
        ]
        deltas = materialize(deltas.filter(SPLIT).select(*required_columns, *totals))
        openings = _opening_books(
            deltas.select(*required_columns), timeline, amount_columns
        )
        blocks = timeline.join_blocks(blocks, openings)

    def process_blocks(table: pa.Table, starts: np.ndarray) -> pa.Table:
        balances = with_running_totals(
            _apply_book_deltas(amount_columns, table, starts), starts, totals
        )
        return postprocess(balances, starts) if postprocess else balances

    books = map_blocks(
        blocks,
        timeline.block_keys,
        timeline.order,
        process_blocks,
        schema,
        derived_columns,
    )
    running_sums = {name: strict_running_sum(col(name)) for name in totals}
    books = timeline.carry_over(books, deltas, **running_sums)
    return books.withColumn("line", timeline.line(col("line")))


def _amount_columns(suffixes: Sequence[str]) -> list[str]:
    return [
        f"{component}_{suffix}"
        for suffix in suffixes
        for component in ("principal", "book_fees")
    ]


def _opening_books(
    deltas: DataFrame, timeline: Timeline, amount_columns: list[str]
) -> DataFrame:
    """Compute the ``opening_`` shares, last side and amounts of each block in split histories."""
    # Opening shares are simple running sums unless a sale was ignored. That is rare, and the first
    # ignored sale is always detected, so only search for the rest when one is found.
    effects = _compute_block_effects(
        deltas, _opening_shares(deltas, timeline), timeline, amount_columns
    )
    if not effects.filter("ignored_a_sale").isEmpty():
        reversals = find_ignored_sales(deltas, timeline).withColumn(
            "shares", -col("shares")
        )
        openings = _opening_shares(union_by_name([deltas, reversals]), timeline)
        effects = _compute_block_effects(deltas, openings, timeline, amount_columns)
    schema = record(
        effects.select(*timeline.block_keys, "opening_shares", "opening_side").schema,
        **{f"opening_{name}": DOUBLE for name in amount_columns},
    )
    by_history = effects.repartition(*timeline.keys)
    return map_blocks(
        by_history,
        timeline.keys,
        [BLOCK],
        partial(_propagate_opening_amounts, amount_columns),
        schema,
    )


def _opening_shares(deltas: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the share balance and last side before each block, assuming no sale is ignored."""
    trade_sort_key = when(col("side") != 0, struct(*timeline.order))
    block_totals = deltas.groupBy(*timeline.block_keys).agg(
        F.sum("shares").alias("shares"),
        max_by("side", trade_sort_key).alias("last_side"),
    )
    preceding_blocks = preceding_frame(timeline.across_blocks)
    return block_totals.select(
        *timeline.block_keys,
        F.sum("shares").over(preceding_blocks).alias("opening_shares"),
        last("last_side", ignorenulls=True)
        .over(preceding_blocks)
        .alias("opening_side"),
    )


def _compute_block_effects(
    deltas: DataFrame,
    openings: DataFrame,
    timeline: Timeline,
    amount_columns: list[str],
) -> DataFrame:
    """Compute the amounts each block adds and the fractions of its opening amounts it retains."""
    probe_columns = _amount_columns([_PROBE])
    schema = record(
        openings.schema,
        **dict.fromkeys(amount_columns + probe_columns, DOUBLE),
        ignored_a_sale=BOOLEAN,
    )
    blocks = timeline.join_blocks(deltas.repartition(*timeline.block_keys), openings)
    for probe in probe_columns:
        blocks = blocks.withColumns({probe: lit(0.0), f"opening_{probe}": lit(1.0)})
    summarise = partial(_summarise_blocks, amount_columns + probe_columns)
    return materialize(
        map_blocks(blocks, timeline.block_keys, timeline.order, summarise, schema)
    )


def _apply_book_deltas(
    amount_columns: list[str], deltas: pa.Table, starts: np.ndarray
) -> pa.Table:
    """Convert the deltas of complete blocks to running book balances."""
    share_balances, is_open, retention, is_ignored = _compute_share_balances(
        deltas, starts
    )
    # Fees are retained in full or reset to zero, and become unknown when the principal does.
    retention_by_component = {
        "principal": retention,
        "book_fees": np.abs(np.sign(retention)),
    }
    books = deltas.drop_columns(amount_columns)
    for name in amount_columns:
        factors = retention_by_component[name.rpartition("_")[0]]
        increments = deltas[name].to_numpy().copy()
        increments[starts] += (
            factors[starts] * get_opening_values(deltas, starts, name).to_numpy()
        )
        balances = solve_linear_recurrence(factors, increments, starts)
        books = books.append_column(name, pa.array(balances, from_pandas=True))
    return (
        books.append_column("book_shares", from_millionths(share_balances))
        .append_column("book_open", pa.array(is_open))
        .append_column("ignored", pa.array(is_ignored))
        .append_column("line", pa.array(row_index_in_block(starts, len(deltas))))
    )


def _summarise_blocks(
    amount_columns: list[str], deltas: pa.Table, starts: np.ndarray
) -> pa.Table:
    """Return each block's closing balances and whether it contains an ignored sale."""
    books = _apply_book_deltas(amount_columns, deltas, starts)
    has_ignored_sale = np.logical_or.reduceat(books["ignored"].to_numpy(), starts)
    closing_books = books.take(np.append(starts[1:], len(books)) - 1)
    return closing_books.append_column("ignored_a_sale", pa.array(has_ignored_sale))


def _propagate_opening_amounts(
    amount_columns: list[str], effects: pa.Table, starts: np.ndarray
) -> pa.Table:
    """Carry closing amounts forward as the next block's opening amounts. Unknown ones stay NaN."""
    for name in amount_columns:
        retention = effects[f"{name.rpartition('_')[0]}_{_PROBE}"].to_numpy()
        opening_amounts = np.roll(
            solve_linear_recurrence(retention, effects[name].to_numpy(), starts), 1
        )
        opening_amounts[starts] = 0.0
        effects = effects.append_column(f"opening_{name}", pa.array(opening_amounts))
    return effects


def _compute_share_balances(
    deltas: pa.Table, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's share balance, open flag, retained principal fraction and ignored flag."""
    share_deltas, opening_shares = get_share_deltas(deltas, starts)
    sides = deltas["side"].to_numpy()
    opening_side = get_opening_values(deltas, starts, "side").to_numpy()
    n_rows, is_sale = len(deltas), sides < 0
    last_trade_idx = np.maximum.accumulate(np.where(sides != 0, np.arange(n_rows), -1))
    has_traded = last_trade_idx >= expand_to_rows(starts, starts, n_rows)
    last_trade_is_buy = (
        np.where(
            has_traded,
            sides[last_trade_idx],
            expand_to_rows(opening_side, starts, n_rows),
        )
        > 0
    )

    balances = running_sum(share_deltas, starts, opening_shares)
    was_open = np.roll((balances != 0) | last_trade_is_buy, 1)
    was_open[starts] = (opening_shares != 0) | (opening_side > 0)
    is_ignored = _flag_ignored_sales(
        np.flatnonzero(is_sale & ~was_open), sides, share_deltas, starts
    )
    if is_ignored.any():
        balances = running_sum(
            np.where(is_ignored, 0, share_deltas), starts, opening_shares
        )

    retention = np.ones(n_rows)
    sale_idx = np.flatnonzero(is_sale & ~is_ignored)
    prior_balances = (balances[sale_idx] - share_deltas[sale_idx]).astype(float)
    retention[sale_idx] = balances[sale_idx].astype(float) / np.where(
        prior_balances == 0, np.nan, prior_balances
    )
    retention[np.asarray(deltas["shares"].is_null())] = np.nan
    return balances, (balances != 0) | last_trade_is_buy, retention, is_ignored


def _flag_ignored_sales(
    candidates: np.ndarray,
    sides: np.ndarray,
    share_deltas: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Flag sales on a closed book, given the candidates found by assuming no sale is ignored.

    Running sums are correct up to a block's first candidate, so only the rest of it is replayed.
    """
    is_ignored = np.zeros(len(sides), dtype=bool)
    ends = np.append(starts[1:], len(sides))
    block_idx, first_idx = np.unique(
        np.searchsorted(ends, candidates, "right"), return_index=True
    )
    for start, end in zip(candidates[first_idx].tolist(), ends[block_idx].tolist()):
        balance, is_open = 0, False
        trades = zip(sides[start:end].tolist(), share_deltas[start:end].tolist())
        for row_idx, (side, share_delta) in enumerate(trades, start):
            if side < 0 and not is_open:
                is_ignored[row_idx] = True
            elif side:
                balance += share_delta
                is_open = side > 0 or balance != 0
    return is_ignored
