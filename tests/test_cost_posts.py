"""Test that posting trades avoids unnecessary reads and still finds each ticker's latest row."""

from unittest import mock

from lotbook.operators.running_costs import get_ticker_positions
from lotbook.plans.cost_table import CostTable
from tests.support.build import make_df, make_trade, collect_sorted_tuples
from tests.support.compare import assert_same_rows


def test_positions_from_quarter_end_rows_match_all_rows(spark, tmp_path, any_blocks):
    initial_rows = [
        make_trade(day_number, "Buy", 2, day_number, fees=1.0)
        for day_number in range(1, 300, 10)
    ]
    initial_rows += [
        make_trade(1, "Buy", 1, ticker=None),
        make_trade(1, "Buy", 3, ticker="UNDATED", date=None),
    ]
    late_rows = [
        make_trade(185, "Sell", 3, seq=901),
        make_trade(2, "Sell", None, None, None, ticker=None, seq=902),
        *[make_trade(5, "Buy", 1, ticker="TWICE", seq=904)] * 2,
    ]
    undated_rows = [make_trade(1, None, 4, ticker="BLANK", date=None, seq=903)]
    baseline_table, ends_only_table = (
        CostTable(spark, f"{tmp_path}/{name}") for name in ("whole", "lean")
    )
    for rows in (initial_rows, undated_rows, late_rows):
        trades_df = make_df(spark, "ledger", rows)
        changed_df, quarter_ends_df = baseline_table.post(
            trades_df
        ), ends_only_table.post(trades_df, ends_only=True)
        assert not [
            file for file in quarter_ends_df.inputFiles() if "part=2024Q" in file
        ]
        assert_same_rows(
            get_ticker_positions(quarter_ends_df), get_ticker_positions(changed_df)
        )
    row_counts = collect_sorted_tuples(
        get_ticker_positions(quarter_ends_df), "ticker", "ledger_rows"
    )
    assert row_counts == [(None, 2), ("AAA", 31), ("TWICE", 1)]


def test_written_rows_are_counted_without_rescanning(spark, tmp_path):
    initial_rows = [make_trade(day_number, "Buy", 1) for day_number in range(1, 11)]
    late_rows = [make_trade(7.5, "Sell", 1, seq=901)]
    batches = [
        make_df(spark, "ledger", trades) for trades in ([], initial_rows, late_rows, [])
    ]
    counts = []
    with mock.patch.object(type(batches[0]), "count", side_effect=AssertionError):
        for name, batches_to_post in (
            ("begun empty", batches[:2]),
            ("begun full", batches[1:]),
        ):
            for trades_df in batches_to_post:
                CostTable(spark, f"{tmp_path}/{name}").post(trades_df)
                properties = CostTable(spark, f"{tmp_path}/{name}").table.properties
                counts.append((properties["current"], properties["superseded"]))
    assert counts == [(0, 0), (10, 1), (10, 0), (11, 4), (11, 5)]
