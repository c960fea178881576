"""Tests that only confirmed splits are applied and that adjusted positions stay exact."""

from datetime import date

import pytest

from lotbook.analytics.splits import SplitAdjuster, detect_splits
from lotbook.operators.fx import FxRates
from lotbook.queries import accounts
from lotbook.session import materialize
from tests.support.build import (
    make_bar,
    collect_column,
    day,
    make_flat_bars_df,
    make_df,
    make_trade,
    collect_sorted_tuples,
)

AS_OF = date(2024, 1, 31)
STORED_CLOSES = {
    "TWICE": [120, 120, 60, 60, 60, 20, 20],
    "REVERSE": [10, 10, 10, 30, 30, 30],
    "BONUS": [90, 93, 96, 62, 60, 60],
    "CRASH": [100, 100, 100, 13.4, 13.4, 13.4],
    "HALVED": [100, 100, 100, 50, 50, 50],
    "SPIKE": [10, 10, 100, 10, 10, 100],
    "DRIFT": [100, 100, 100, 66, 66, 66],
    "LEVEL": [5, 5, 5, 5, 5, 5],
}
FRESH_CLOSES = {
    "HALVED": STORED_CLOSES["HALVED"],
    "BONUS": [60, 62, 64, 62, 60, 60],
    "TWICE": [20] * 7,
}
# (symbol, effective day, new shares, old shares, status), in arrival order.
SPLIT_NOTICES = [
    ("TWICE", 3, 5, 1, "active"),
    ("TWICE", 3, 4, 2, "active"),
    ("REVERSE", 4, 1, 3, "cancelled"),
    ("REVERSE", 4, 1, 3, "active"),
    ("CRASH", 4, 7, 1, "active"),
    ("CRASH", 4, 7, 1, "cancelled"),
    ("DRIFT", 4, 3, 2, "proposed"),
    ("SPIKE", 2, 0, 1, "active"),
    ("SPIKE", 3, None, 1, "active"),
    ("LEVEL", 4, 2, 1, "active"),
    ("LEVEL", 40, 2, 1, "active"),
]
TRADES = {
    "TWICE": [(1, "Buy", 10, 120), (3, "Sell", 15, 60), (1, "Buy", None, None, None)],
    "REVERSE": [(1, "Buy", 100, 10, 5)] * 2
    + [(2, "Sell", 200, 10), (5, "Buy", 10, 30)],
    "CRASH": [(1, "Buy", 100, 100)],
    "BONUS": [(1, "Buy", 10, 90, 2), (4, "Buy", 8, 62), (5, "Sell", 10, 60)],
    "LEVEL": [(1, "Buy", 1, 4)],
}


def make_price_series_df(spark, closes):
    bar_args = [
        (day_number, close, symbol)
        for symbol in closes
        for day_number, close in enumerate(closes[symbol], 1)
    ]
    rows = [make_bar(*fields, volume=100) for fields in bar_args]
    return make_flat_bars_df(spark, rows)


@pytest.fixture(scope="module")
def found(spark):
    columns = ("symbol", "effective_date", "new_shares", "old_shares", "status")
    rows = [
        dict(zip(columns, (symbol, day(day_number), *rest)))
        for symbol, day_number, *rest in SPLIT_NOTICES
    ]
    actions_df = make_df(spark, "corporate_actions", rows)
    return materialize(
        detect_splits(
            make_price_series_df(spark, STORED_CLOSES),
            make_price_series_df(spark, FRESH_CLOSES),
            actions_df,
        )
    )


@pytest.fixture(scope="module")
def books(spark):
    rows = [
        make_trade(*fields, ticker=ticker)
        for ticker in TRADES
        for fields in TRADES[ticker]
    ]
    bars_df = make_price_series_df(spark, STORED_CLOSES)
    return make_df(spark, "ledger", rows), bars_df, FxRates.from_bars(bars_df)


def test_distinguishes_splits_from_spikes_crashes_and_invalid_notices(found):
    assert collect_sorted_tuples(
        found, "confirmed", "symbol", "day", "new_shares", "old_shares", "evidence"
    ) == [
        (False, "CRASH", date(2024, 1, 4), 7, 1, "price_step"),
        (False, "LEVEL", date(2024, 1, 4), 2, 1, "contradicted_notice"),
        (True, "BONUS", date(2024, 1, 4), 3, 2, "full_history"),
        (True, "LEVEL", date(2024, 2, 9), 2, 1, "notice"),
        (True, "REVERSE", date(2024, 1, 4), 1, 3, "notice"),
        (True, "TWICE", date(2024, 1, 3), 4, 2, "notice"),
        (True, "TWICE", date(2024, 1, 6), 3, 1, "full_history"),
    ]


def test_adjustment_preserves_reverse_split_closeout_and_price_crash_loss(found, books):
    positions_df = (
        SplitAdjuster(found, AS_OF).positions(*books).filter("ticker <> 'BONUS'")
    )
    columns = (
        "splits",
        "booked_quantity",
        "quantity_signed",
        "cum_cost_qc",
        "total_pnl_qc",
    )
    assert collect_sorted_tuples(positions_df, "ticker", *columns, "latest_px") == [
        ("CRASH", 0, 100, 100, 10_000, -8660, 13.4),
        ("LEVEL", 0, 1, 1, 4, 1, 5),
        ("REVERSE", 1, 10, 10, 300, -10, 30),
        ("TWICE", 2, -5, 15, 300, 0, 20),
    ]


def test_lot_matching_uses_split_adjusted_quantities(found, books):
    lots_df, oversold_df = SplitAdjuster(found, AS_OF).lots(*books)
    columns = ("ticker", "method", "remaining_quantity", "cost_qc", "unrealised_pnl_qc")
    assert oversold_df.isEmpty()
    assert collect_sorted_tuples(
        lots_df.filter("ticker IN ('BONUS', 'REVERSE')"), *columns
    ) == [
        ("BONUS", "FIFO", 5, 302, -2),
        ("BONUS", "FIFO", 8, 496, -16),
        ("BONUS", "LIFO", 13, 782, -2),
        ("REVERSE", "FIFO", 10, 300, 0),
        ("REVERSE", "LIFO", 10, 300, 0),
    ]


def test_prices_and_volumes_are_split_adjusted(found, books):
    adjusted_df = SplitAdjuster(found, AS_OF).prices(
        books[1].filter("symbol = 'TWICE'")
    )
    assert collect_column(adjusted_df, "close", "bar_id") == [20] * 7
    assert collect_column(adjusted_df, "volume", "bar_id") == [
        600,
        600,
        300,
        300,
        300,
        100,
        100,
    ]


def test_sample_data_adjustment_applies_splits_and_preserves_row_count(spark, snapshot):
    adjusted_df = accounts.split_adjusted_prices(spark, snapshot)
    assert (
        adjusted_df.count()
        == spark.read.parquet(f"{snapshot}/eod_prices.parquet").count()
    )
    assert not adjusted_df.filter("split_factor <> 1").isEmpty()
