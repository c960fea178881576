"""Running totals and average cost per ticker, resumable from any stored row.

Each row holds the full state of its ticker's book, so a back-dated trade only requires replaying
the rows after it, seeded from the row before it. That seed row is either in the same quarter or
flagged ``ends_quarter``, so the other rows of earlier quarters can be skipped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, to_date, when

from lotbook.functions.clock import period_start
from lotbook.functions.trades import (
    DIVIDEND,
    TRADE_ORDER,
    cashflow,
    dirty_value,
    amount_for_type,
    signed_shares,
)
from lotbook.operators.average_cost import book_cost, book_deltas, compute_running_books
from lotbook.operators.relational import get_latest_per_key, union_by_name
from lotbook.operators.skew import join_lookup, push_down_key_filter
from lotbook.operators.timeline import Timeline
from lotbook.schemas import (
    BOOLEAN,
    LONG,
    DOUBLE,
    SHARES_DECIMAL,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from lotbook.session import materialize

_TRADE_SCHEMA = record(
    seq=LONG,
    date=TIMESTAMP_NTZ,
    ticker=STRING,
    type=STRING,
    quantity=DOUBLE,
    price=DOUBLE,
    fees=DOUBLE,
)
_TOTALS_SCHEMA = record(
    ledger_rows=LONG, cum_quantity=SHARES_DECIMAL, cashflow_qc=DOUBLE, income_qc=DOUBLE
)
_BOOK_SCHEMA = record(
    book_shares=SHARES_DECIMAL,
    book_open=BOOLEAN,
    principal_qc=DOUBLE,
    book_fees_qc=DOUBLE,
)
RUNNING_COSTS_SCHEMA = record(
    _TRADE_SCHEMA,
    _TOTALS_SCHEMA,
    _BOOK_SCHEMA,
    cum_cost_qc=DOUBLE,
    ends_quarter=BOOLEAN,
)


def compute_running_costs(ledger: DataFrame) -> DataFrame:
    """Compute the state of each ticker's book after every ledger row."""
    return _run(ledger.select(*_TRADE_SCHEMA.names), _increment_columns()).select(
        *RUNNING_COSTS_SCHEMA.names
    )


def get_first_arrivals(new_trades: DataFrame) -> DataFrame:
    """Return each ticker's earliest sort key (``first_arrival``) and new trade count (``arrivals``)."""
    first_arrival = F.min(struct(*TRADE_ORDER)).alias("first_arrival")
    return new_trades.groupBy("ticker").agg(first_arrival, count("*").alias("arrivals"))


def restate_costs(
    costs: DataFrame, new_trades: DataFrame, first_arrivals: DataFrame | None = None
) -> DataFrame:
    """Recompute running costs for ``new_trades`` and the stored rows that follow them.

    The row before each ticker's earliest new trade is included and flagged ``brought_forward``.
    A new trade that is already in ``costs`` is recomputed rather than double-counted. If ``costs``
    holds several versions of a row, the highest ``revision`` is used. Pass ``first_arrivals`` to
    reuse an existing result of :func:`get_first_arrivals`.
    """
    sort_key = struct(*TRADE_ORDER)
    first_arrivals = materialize(
        get_first_arrivals(new_trades) if first_arrivals is None else first_arrivals
    )
    replay_starts = first_arrivals.select("ticker", "first_arrival")
    affected_costs = join_lookup(
        push_down_key_filter(costs, first_arrivals, "ticker"),
        replay_starts,
        ["ticker"],
        "inner",
        bound=first_arrivals,
    )
    needs_replay = sort_key >= col("first_arrival")
    replay_trades = (
        union_by_name([affected_costs.filter(needs_replay), new_trades])
        .select(*_TRADE_SCHEMA.names)
        .distinct()
    )
    # Seed the replay with the preceding row, applying its full state as a single increment.
    is_earlier_quarter = to_date("date") < period_start("first_arrival.date", "quarter")
    seed_candidates = affected_costs.filter(
        ~needs_replay & (col("ends_quarter") | ~is_earlier_quarter.eqNullSafe(True))
    )
    seed_rows = get_latest_per_key(
        seed_candidates, ["ticker"], [*TRADE_ORDER, "revision"]
    )
    seed_state = struct(
        *_TOTALS_SCHEMA.names,
        col("book_open").cast("int").alias("side"),
        col("book_shares").alias("shares"),
        "principal_qc",
        "book_fees_qc",
    )
    replay_input = union_by_name(
        [
            seed_rows.select(*_TRADE_SCHEMA.names, seed_state.alias("brought_forward")),
            replay_trades,
        ]
    )
    brought_forward = col("brought_forward")
    increments = {
        name: when(brought_forward.isNull(), increment).otherwise(brought_forward[name])
        for name, increment in _increment_columns().items()
    }
    books = _run(
        materialize(replay_input),
        {**increments, "brought_forward": brought_forward.isNotNull()},
    )
    return books.select(*RUNNING_COSTS_SCHEMA.names, "brought_forward")


def compare_costs(costs: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the old and new quantity and cost for each restated row of ``costs``."""
    metrics = ("cum_quantity", "cum_cost_qc")

    def prefix_metrics(prefix: str) -> list[Column]:
        return [col(name).cast("double").alias(f"{prefix}_{name}") for name in metrics]

    old_costs = costs.select("seq", "ticker", "date", *prefix_metrics("old"))
    joined = old_costs.join(restated.select("seq", *prefix_metrics("new")), "seq")
    metric_columns = (
        f"{prefix}_{name}" for name in metrics for prefix in ("old", "new")
    )
    return joined.select("seq", "ticker", "date", *metric_columns)


def get_ticker_positions(costs: DataFrame) -> DataFrame:
    """Return each ticker's position, cost and realised profit from its latest row."""
    latest = costs.groupBy("ticker").agg(
        F.max("ledger_rows").alias("ledger_rows"),
        F.max("date").alias("last_date"),
        max_by("cum_quantity", "ledger_rows").cast("double").alias("quantity_signed"),
        *(
            max_by(name, "ledger_rows").alias(name)
            for name in ("cashflow_qc", "income_qc", "cum_cost_qc")
        ),
    )
    realised_pnl = col("cashflow_qc") + col("cum_cost_qc") - col("income_qc")
    return latest.withColumn("realised_pnl_qc", realised_pnl)


def _increment_columns() -> dict[str, Column]:
    return {
        "ledger_rows": lit(1).cast("long"),
        "cum_quantity": signed_shares(),
        "cashflow_qc": cashflow(),
        "income_qc": amount_for_type(DIVIDEND, dirty_value()),
        **book_deltas({"qc": lit(1.0)}),
    }


def _run(trades: DataFrame, increments: dict[str, Column]) -> DataFrame:
    timeline = Timeline.plan(trades, ["ticker"], TRADE_ORDER)
    derived_columns = {**increments, "ends_quarter": lit(False)}
    books = compute_running_books(
        timeline.cut(trades),
        timeline,
        ["qc"],
        derived_columns,
        _TOTALS_SCHEMA.names,
        _flag_quarter_ends,
    )
    return books.withColumn("cum_cost_qc", book_cost("qc"))


def _flag_quarter_ends(books: pa.Table, block_starts: np.ndarray) -> pa.Table:
    """Set ``ends_quarter`` on the last row of every quarter within each block."""
    months = books["date"].to_numpy().astype("datetime64[M]")
    next_row_months = np.roll(months, -1)
    next_row_months[block_starts - 1] = np.datetime64("NaT", "M")
    is_quarter_end = (
        months.astype(np.int64) // 3 != next_row_months.astype(np.int64) // 3
    )
    return books.drop_columns("ends_quarter").append_column(
        "ends_quarter", pa.array(is_quarter_end)
    )
