"""The valuations used for P&L attribution reuse shared inputs and computations."""

from datetime import date
from unittest import mock

import pytest

from lotbook.operators import valuation
from lotbook.operators.skew import MIN_BLOCK_ROWS
from lotbook.operators.timeline import Timeline
from lotbook.plans import daily_run
from lotbook.queries.accounts import explain_pnl_change
from lotbook.sources.snapshot import Snapshot
from tests.support.build import (
    make_bar,
    make_flat_bars_df,
    make_df,
    make_sheet_row,
    make_trade,
    collect_sorted_tuples,
    write_snapshot,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan_nodes, count_table_scans


def test_valuations_on_old_bars_reuse_fx_rates(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path,
        ledger=[make_trade(1, "Buy", 10, 2.0)],
        ledger_raw=[make_sheet_row()],
        eod_prices=[make_bar(3, 3.0), make_bar(5, 4.0)],
    )
    with mock.patch.object(
        daily_run, "value_positions", wraps=daily_run.value_positions
    ) as valuation_spy:
        attribution_df = explain_pnl_change(
            spark, snapshot_dir, date(2024, 1, 5), date(2024, 1, 3)
        )
    rates = [
        call.kwargs.get("rates") or call.args[4]
        for call in valuation_spy.call_args_list
    ]
    assert (len(rates), len(set(map(id, rates)))) == (4, 3)
    amount_cols = (
        "opening_pnl_gc",
        "late_trades_gc",
        "price_effect_gc",
        "closing_pnl_gc",
    )
    assert collect_sorted_tuples(attribution_df, *amount_cols) == [(10, 4, 15, 29)]


@pytest.mark.parametrize("block_rows", ["50000", "3"], ids=["whole", "split"])
def test_only_closing_valuation_computes_cost_basis_and_intermediate_valuations_share_scan(
    spark, tmp_path, settings, block_rows
):
    settings({MIN_BLOCK_ROWS: block_rows})
    snapshot_dir = write_snapshot(
        tmp_path,
        ledger=[make_trade(i / 100 + 1, "Buy", 1, 2.0) for i in range(30)],
        ledger_raw=[make_sheet_row()],
        eod_prices=[make_bar(3, 3.0), make_bar(5, 4.0)],
    )
    with (
        mock.patch.object(
            valuation, "with_cost", wraps=valuation.with_cost
        ) as cost_spy,
        mock.patch.object(
            valuation, "latest_prices", wraps=valuation.latest_prices
        ) as prices_spy,
        mock.patch.object(Timeline, "plan", wraps=Timeline.plan) as plan_spy,
    ):
        attribution_df = explain_pnl_change(
            spark, snapshot_dir, date(2024, 1, 5), date(2024, 1, 3)
        )
    assert (cost_spy.call_count, prices_spy.call_count) == (1, 3)
    assert (
        sum(list(call.args[1]) == ["ticker"] for call in plan_spy.call_args_list) == 2
    )
    assert (
        count_table_scans(get_executed_plan_nodes(attribution_df), "ledger.parquet")
        == 3
    )
    amount_cols = (
        "opening_pnl_gc",
        "late_trades_gc",
        "price_effect_gc",
        "closing_pnl_gc",
    )
    assert collect_sorted_tuples(attribution_df, *amount_cols) == [(30, 4, 35, 69)]


def test_skipping_cost_basis_leaves_other_columns_unchanged(spark, any_blocks):
    rows = [
        make_trade(1 + i % 7, "Buy", 0.1 * i, 1.1, 0.3, currency="USD")
        for i in range(40)
    ]
    rows += [
        make_trade(2, "Sell", 5, 2.0, ticker="SHORT"),
        make_trade(2, "Buy", 1e30, ticker="WILD"),
        make_trade(2, "Div", None, None, None, currency=None),
        make_trade(2, None, 1, ticker=None, security_name=None),
        make_trade(2, "Buy", 1, date=None),
        *[make_trade(3, "Buy", 1, ticker="TWICE", seq=99)] * 2,
    ]
    ledger_df = make_df(spark, "ledger", rows)
    bars_df = make_flat_bars_df(
        spark, [make_bar(1, 1.3, "USD/SGD"), make_bar(3, 3.0, currency="USD")]
    )
    with_cost_df = valuation.value_positions(ledger_df, bars_df, date(2024, 1, 6))
    without_cost_df = valuation.value_positions(
        ledger_df, bars_df, date(2024, 1, 6), costed=False
    )
    cost_cols = [
        name for name in with_cost_df.columns if "cost" in name or "realised" in name
    ]
    assert set(collect_sorted_tuples(without_cost_df, *cost_cols)) == {(None,) * 6}
    assert_same_rows(without_cost_df.drop(*cost_cols), with_cost_df.drop(*cost_cols))


def test_amounts_are_summed_in_date_order_when_cost_basis_is_skipped(spark, tmp_path):
    rows = [
        make_trade(3, "Div", 1, 1.0),
        make_trade(1, "Buy", 1, 1e17),
        make_trade(2, "Sell", 1, 1e17),
    ]
    data = Snapshot(
        spark,
        write_snapshot(tmp_path, ledger=rows, eod_prices=[make_bar(1, 1, "USD/SGD")]),
    )
    without_cost_df = valuation.value_positions(
        data.ledger, data.bars, date(2024, 1, 6), costed=False
    )
    assert collect_sorted_tuples(without_cost_df, "total_pnl_gc") == [(1,)]
