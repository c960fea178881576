"""Test running cost and lot matching against hand-calculated cases and a brute-force reference."""

from collections import ChainMap
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from lotbook.operators.blockwise import solve_linear_recurrence
from lotbook.operators.cost_basis import (
    COST_METHODS,
    WEIGHTED_AVERAGE,
    compute_cost_basis,
    find_uncosted_histories,
)
from lotbook.operators.fx import FxRates, join_trade_fx_rates
from lotbook.operators.lots import FIFO, LIFO
from lotbook.operators.timeline import Timeline
from tests.support.brute_force import (
    generate_edge_case_ledger,
    match_lots,
    group_by_ticker,
)
from tests.support.build import (
    make_bar,
    collect_column,
    day,
    make_flat_bars_df,
    make_df,
    make_trade,
    collect_sorted_tuples,
)

# Each case has trades as (type, quantity, price, fees) and expected FIFO, LIFO and average costs.
HAND_CALCULATED_CASES = {
    "fee stays whole": ([("Buy", 10, 100, 10), ("Sell", 9, 1, 1)], [[1010, 110]] * 3),
    "decimal close": (
        [("Buy", 0.1, 10, 5), ("Buy", 0.2, 10, 7), ("Sell", 0.3, 1, 1)],
        [[6, 15, 0]] * 3,
    ),
    "two lots": (
        [("Buy", 10, 100, 2), ("Buy", 30, 120, 4), ("Sell", 20, 130, 3)],
        [[1002, 4606, 2404], [1002, 4606, 2206], [1002, 4606, 2306]],
    ),
    "oversell": (
        [("Buy", 10, 100, 2), ("Sell", 15, 1, 0), ("Buy", 9, 1, 0)],
        [[1002, None, None], [1002, None, None], [1002, -498, -489]],
    ),
    "sale on an empty book": (
        [("Sell", 5, 1, 0), ("Buy", 10, 100, 2)],
        [[None, None], [None, None], [0, 1002]],
    ),
    "sale on an open book without shares": (
        [("Buy", 1, 8), ("Sell", 2, 1), ("Buy", 1, 3), ("Sell", 1, 1), ("Buy", 2, 1)],
        [[8] + [None] * 4, [8] + [None] * 4, [8, -8, -5, None, None]],
    ),
    "rows that do not act": (
        [("Div", 1, 1, 1), ("Buy", 10, 100, 2), ("Sell", 0, 1, 1)]
        + [("buy", 1, 1, 1), ("Buy", -1, 1, 1)],
        [[0, 1002, 1002, 1002, 1002]] * 3,
    ),
    "null numbers": (
        [("Buy", 2, None, 3), ("Buy", None, 5, 5), ("Buy", 1, 4, None)],
        [[3, 3, 7]] * 3,
    ),
    "more shares than fit a long in millionths": (
        [("Buy", 4e15, 1, 0), ("Sell", 3e15, 1, 0)],
        [[4e15, 1e15]] * 3,
    ),
    "more money than fits a decimal": (
        [("Buy", 1e14, 1e13, 0)] * 29 + [("Sell", 28e14, 1, 0)],
        [[n * 1e27 for n in (*range(1, 30), 1)]] * 3,
    ),
    "more shares than can be counted": (
        [("Buy", 1, 5, 0), ("Div", 1e33, 1, 0), ("Buy", 1e33, 1, 0)]
        + [("Buy", 1, 1, 0)] * 20,
        [[5, 5] + [None] * 21] * 3,
    ),
    "a quantity of eight decimals": (
        [("Buy", 0.12345649, 95_000, 0)] * 20,
        [[n * 11_728.36655 for n in range(1, 21)]] * 3,
    ),
}


@pytest.fixture(scope="module")
def usd_bars(spark):
    return make_flat_bars_df(
        spark,
        [
            make_bar(day_number, 1.25 + day_number / 64, "USD/SGD")
            for day_number in range(-1, 140, 3)
        ],
    )


@pytest.fixture(scope="module")
def rates(usd_bars):
    return FxRates.from_bars(usd_bars)


def is_split(ledger_df):
    return Timeline.plan(ledger_df, ["ticker"], ["date", "seq"]).is_split


def compute_expected_lots(ledger_df, rates, method):
    """Compute the expected costs, lot matches and open lots for all tickers by brute force."""
    trades_with_fx = [
        row.asDict() for row in join_trade_fx_rates(ledger_df, rates).collect()
    ]
    results = [
        match_lots(history, method) for history in group_by_ticker(trades_with_fx)
    ]
    return [dict(ChainMap(*parts)) for parts in zip(*results)]


@pytest.mark.parametrize("method", COST_METHODS)
def test_costs_match_hand_calculated_cases(spark, rates, any_blocks, method):
    rows = [
        make_trade(1, *fields, ticker=case)
        for case, (trades, _) in HAND_CALCULATED_CASES.items()
        for fields in trades
    ]
    ledger_df = make_df(spark, "ledger", rows)
    assert is_split(ledger_df) == any_blocks
    cost_rows = compute_cost_basis(ledger_df, rates, method).orderBy("seq").collect()
    for case, (_, expected_by_method) in HAND_CALCULATED_CASES.items():
        actual = [row.cum_cost_qc for row in cost_rows if row.ticker == case]
        expected = expected_by_method[COST_METHODS.index(method)]
        assert [cost is None for cost in actual] == [
            cost is None for cost in expected
        ], case
        np.testing.assert_allclose(
            np.float64(actual), np.float64(expected), rtol=1e-12, err_msg=case
        )


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("method", COST_METHODS)
def test_costs_match_lot_by_lot_calculation(spark, rates, any_blocks, method, seed):
    ledger_df = make_df(spark, "ledger", generate_edge_case_ledger(seed))
    assert is_split(ledger_df) == any_blocks
    expected, _, _ = compute_expected_lots(ledger_df, rates, method)
    actual = compute_cost_basis(ledger_df, rates, method).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert (row.cum_cost_qc, row.cum_cost_gc) == pytest.approx(
            expected[row.seq], abs=1e-8
        ), row
        assert expected[row.seq][0] != 0 or row.cum_cost_qc == 0, row


def test_small_lot_keeps_precision_after_large_lot_is_sold(spark, rates):
    rows = [
        make_trade(1, "Buy", 1e9, 1234.567),
        make_trade(2, "Buy", 0.001, 1.1),
        make_trade(3, "Sell", 1e9),
    ]
    costs_df = compute_cost_basis(make_df(spark, "ledger", rows), rates, FIFO)
    assert collect_column(costs_df, "cum_cost_qc")[-1] == pytest.approx(
        0.0011, rel=1e-9
    )


def test_find_uncosted_histories_reports_ticker_and_start_date(spark, rates):
    rows = [make_trade(1, "Buy", 1), make_trade(2, "Sell", 2), make_trade(3, "Buy", 5)]
    rows.append(make_trade(1, "Buy", 1, ticker="BBB"))
    costs_df = compute_cost_basis(make_df(spark, "ledger", rows), rates, LIFO)
    assert collect_sorted_tuples(
        find_uncosted_histories(costs_df), "ticker", "since"
    ) == [("AAA", day(2))]


def test_null_accounts_are_grouped_together(spark, rates, any_blocks):
    rows = [
        make_trade(day_number, "Buy", 1, account=None if day_number % 3 else "X")
        for day_number in range(1, 13)
    ]
    costs_df = compute_cost_basis(
        make_df(spark, "ledger", rows), rates, WEIGHTED_AVERAGE, ["account", "ticker"]
    )
    assert collect_column(costs_df, "cum_cost_qc") == [
        1,
        2,
        1,
        3,
        4,
        2,
        5,
        6,
        3,
        7,
        8,
        4,
    ]


def test_rejects_unknown_cost_method(spark, rates):
    with pytest.raises(ValueError, match="unknown cost method 'fifo'"):
        compute_cost_basis(make_df(spark, "ledger", []), rates, "fifo")


@given(
    st.lists(
        st.tuples(
            st.floats(-1, 1) | st.just(np.nan), st.floats(-1e6, 1e6), st.booleans()
        ),
        min_size=1,
    )
)
def test_linear_recurrence_matches_sequential_loop(steps):
    multipliers, increments, resets = map(np.array, zip(*steps))
    resets[0] = True
    expected = []
    for multiplier, increment, reset in zip(multipliers, increments, resets):
        expected.append(increment if reset else multiplier * expected[-1] + increment)
    actual = solve_linear_recurrence(multipliers, increments, np.flatnonzero(resets))
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_linear_recurrence_is_stable_with_many_near_zero_multipliers():
    actual = solve_linear_recurrence(
        np.full(100_000, 1e-6), np.ones(100_000), np.array([0])
    )
    assert actual[-1] == pytest.approx(1 / (1 - 1e-6))
