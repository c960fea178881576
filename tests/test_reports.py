"""Tests for reports on a small dataset with hand-calculated expected values."""

from datetime import date

import pytest

from lotbook.operators.fx import FxRates, join_trade_fx_rates
from lotbook.queries.catalogue import QUERIES
from tests.support.build import (
    make_bar,
    collect_column,
    day,
    make_flat_bars_df,
    make_df,
    make_sheet_row,
    make_trade,
    collect_sorted_tuples,
    write_snapshot,
)
from tests.support.prefetch import prefetch_query_results

# Days 363 to 366 are 28 to 31 December 2024, and day 335 is 30 November.
NOV, DEC = date(2024, 11, 1), date(2024, 12, 1)
DEC_28, DEC_29, DEC_30, DEC_31 = (
    date(2024, 12, day_of_month) for day_of_month in range(28, 32)
)
LEDGER = [
    make_trade(day_num, *fields, "AAA", "USD", account="A")
    for day_num, *fields in [
        (363, "Buy", 10, 100, 2),
        (364, "Buy", 10, 120, 4),
        (365, "Sell", 15, 130, 3),
        (366, "Div", 5, 2, 1),
    ]
] + [
    # EUR has no FX rate. The last episode flips from long to short without closing at zero.
    make_trade(335, trade_type, quantity, price, 1, "EEE", "EUR", account="B")
    for trade_type, quantity, price in [
        ("Buy", 2, 10),
        ("Sell", 2, 13),
        ("Buy", 1, 10),
        ("Sell", 4, 12),
    ]
]
BARS = [
    *(
        make_bar(day_num, close, "USD/SGD", exchange="FX")
        for day_num, close in [(300, 2.0), (365, 1.5)]
    ),
    *(
        make_bar(day_num, close, "AAA", "USD")
        for day_num, close in [(363, 100), (364, 125), (366, 100)]
    ),
    *(
        make_bar(day_num, close, "BBB")
        for day_num, close in [(360, 8), (361, 6), (365, 8), (366, 7)]
    ),
]
SHEET = [
    make_sheet_row(
        date=f"12/{day_of_month}/2024 0:0:0",
        currency="USD",
        account="A",
        quantity="10",
        **fields,
    )
    for day_of_month, fields in [(28, dict(price="101", fees="2"))]
    + [(29, dict(price="120", fees="4"))] * 2
]

EXPECTED = {
    "realised_gains_fifo": (
        "sell_seq buy_seq quantity days_held proceeds_qc cost_qc gain_qc gain_gc",
        (3, 1, 10, 2, 1298, 1002, 296, 1298 * 1.5 - 1002 * 2),
        (3, 2, 5, 1, 649, 600, 49, 649 * 1.5 - 600 * 2),
        (6, 5, 2, 0, 25, 21, 4, None),
    ),
    "realised_gains_lifo": (
        "sell_seq buy_seq quantity proceeds_qc cost_qc gain_qc gain_gc",
        (3, 1, 5, 649, 500, 149, 649 * 1.5 - 500 * 2),
        (3, 2, 10, 1298, 1204, 94, 1298 * 1.5 - 1204 * 2),
        (6, 5, 2, 25, 21, 4, None),
    ),
    # The sale has net proceeds of 1,947 and a cost basis of three quarters of the 2,200 principal.
    "realised_pnl_by_month": (
        "ticker month sells realised_pnl_qc realised_pnl_gc income_qc income_gc",
        ("AAA", DEC, 1, 1947 - 1650, 1947 * 1.5 - 1650 * 2, 11, 16.5),
        ("EEE", NOV, 2, 4 + 47 - 40, None, 0, None),
    ),
    "holding_episodes": (
        "ticker episode opened_at closed_at trades peak_quantity cashflow_qc",
        ("AAA", 1, day(363), None, 3, 20, 1947 - 2206),
        ("EEE", 1, day(335), day(335), 2, 2, 4),
        ("EEE", 2, day(335), None, 2, 3, 36),
    ),
    "cash_flow_statement": (
        "account month investment_qc divestment_qc income_qc fees cashflow_gc balance_qc",
        ("A", DEC, 2206, 1953, 11, 10, 1958 * 1.5 - 2206 * 2, -248),
        ("B", NOV, 32, 76, 0, 4, None, 40),
    ),
    "dividend_yield": (
        "ticker payments income_qc prior_income_qc yield_on_cost current_yield",
        ("AAA", 1, 11, 0, 11 / 556, 11 / 500),
    ),
    "daily_position_values": (
        "ticker day quantity price market_value_gc cashflow_gc total_pnl_gc",
        ("AAA", DEC_28, 10, 100, 2000, -2004, -4),
        ("AAA", DEC_29, 20, 125, 5000, -2408, 588),
        ("AAA", DEC_30, 5, 125, 937.5, 2920.5, -554),
        ("AAA", DEC_31, 5, 100, 750, 16.5, -725),
        ("EEE", day(335).date(), -3, 0, None, None, None),
        *(
            ("EEE", day(day_num).date(), -3, 0, None, 0, None)
            for day_num in range(336, 367)
        ),
    ),
    "portfolio_daily_performance": (
        "day pnl_gc day_return growth",
        (DEC_28, -4, -4 / 2004, 2000 / 2004),
        (DEC_29, 592, 592 / 4408, 2000 / 2004 * 5000 / 4408),
        (DEC_30, -1142, -1142 / 5000, 2000 / 2004 * 3858 / 4408),
        (DEC_31, -171, -171 / 937.5, 2000 / 2004 * 3858 / 4408 * 766.5 / 937.5),
    ),
    # On the worst day, a share fell from 125 at an FX rate of 2 to 100 at 1.5, a 40% loss.
    "historical_value_at_risk": (
        "account market_value_gc var_99_gc shortfall_99_gc",
        ("A", 750, 300, 300),
    ),
    "max_drawdown": (
        "symbol max_drawdown peak_day trough_day recovery_day",
        ("AAA", 0.2, DEC_29, DEC_31, None),
        ("BBB", 0.25, day(360).date(), day(361).date(), DEC_30),
        ("USD/SGD", 0.25, day(300).date(), DEC_30, None),
    ),
    "missing_bar_gaps": (
        "symbol first_missing last_missing missing_days",
        ("AAA", DEC_30, DEC_30, 1),
        ("BBB", DEC_28, DEC_29, 2),
    ),
    "reconcile_sheet_with_ledger": (
        "date status sheet_rows ledger_rows sheet_value ledger_value",
        (day(363), "edited", 1, 1, 1012, 1002),
        (day(364), "missing_in_ledger", 2, 1, 2408, 1204),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    tables = {"ledger": LEDGER, "eod_prices": BARS, "ledger_raw": SHEET}
    yield from prefetch_query_results(
        request, spark, write_snapshot(tmp_path_factory.mktemp("small"), **tables)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(results, name):
    columns, *expected = EXPECTED[name]
    actual = sorted(
        zip(*results[name].result().select(columns.split()).to_pydict().values())
    )
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )
        for row in expected
    ]


def test_holdings_are_null_from_first_out_of_range_quantity(spark, tmp_path):
    rows = [
        make_trade(day_num, "Buy", quantity)
        for day_num, quantity in [(364, 2), (365, 1e33), (366, 1)]
    ]
    snapshot_dir = write_snapshot(tmp_path, ledger=rows)
    assert collect_column(
        QUERIES["running_quantity"](spark, snapshot_dir), "cum_quantity"
    ) == [2, None, None]
    daily_positions_df = QUERIES["daily_position_values"](spark, snapshot_dir)
    assert collect_column(daily_positions_df, "quantity", "day") == [2, None, None]
    assert collect_sorted_tuples(
        QUERIES["open_positions"](spark, snapshot_dir), "quantity_signed"
    ) == [(None,)]
    episodes_df = QUERIES["holding_episodes"](spark, snapshot_dir)
    assert collect_sorted_tuples(episodes_df, "episode", "trades", "peak_quantity") == [
        (1, 3, None)
    ]


def test_far_future_fx_quote_is_retained_without_forward_filling_every_day(
    spark, any_blocks
):
    future_day = (date(9999, 1, 1) - date(2023, 12, 31)).days
    quotes = [
        make_bar(day_num, close, "USD/SGD")
        for day_num, close in [(1, 1), (33, 2), (66, 3), (future_day, 4)]
    ]
    rates = FxRates.from_bars(make_flat_bars_df(spark, quotes))
    assert sum(len(row.days or []) for row in rates.load().collect()) <= 3 * 32
    expected = {
        0: None,
        1: 1,
        32: 1,
        33: 2,
        64: 2,
        65: 2,
        66: 3,
        98: 3,
        future_day - 1: 3,
        future_day + 9: 4,
    }
    ledger_df = make_df(
        spark,
        "ledger",
        [make_trade(day_num, "Buy", 1, currency="USD") for day_num in expected],
    )
    assert collect_column(join_trade_fx_rates(ledger_df, rates), "to_sgd") == list(
        expected.values()
    )
