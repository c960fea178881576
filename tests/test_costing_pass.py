"""Test that holdings and average costs are computed in a single pass over each trade history."""

import numpy as np
import pyarrow as pa
import pytest

from lotbook.operators import blockwise
from lotbook.operators.cost_basis import COST_METHODS
from lotbook.operators.enrichment import enrich_ledger
from lotbook.sources.snapshot import Snapshot
from tests.support.build import collect_column, make_trade, write_snapshot


def test_enrichment_scans_ledger_once_without_window_sort(
    spark, tmp_path, any_blocks, capsys
):
    rows = [make_trade(day_number, "Buy", 1) for day_number in range(1, 31)]
    snapshot = Snapshot(spark, write_snapshot(tmp_path, ledger=rows))
    enrich_ledger(snapshot.ledger, snapshot.rates).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert not [
        line for line in plan.splitlines() if "Window" in line and "seq#" in line
    ]


@pytest.mark.parametrize("method", COST_METHODS)
def test_cumulative_quantity_is_exact_until_overflow(
    spark, tmp_path, any_blocks, method
):
    quantities = [0.1] * 7 + [1e30] + [0.1] * 4
    rows = [
        make_trade(day_number, "Buy", quantity)
        for day_number, quantity in enumerate(quantities)
    ]
    rows.append(make_trade(1, "Sell", 2, ticker="BBB"))
    snapshot = Snapshot(spark, write_snapshot(tmp_path, ledger=rows))
    enriched_df = enrich_ledger(
        snapshot.ledger, snapshot.rates, method
    ).localCheckpoint()
    expected = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7] + [None] * 5
    assert collect_column(enriched_df, "cum_quantity") == [*expected, -2]
    assert (
        collect_column(enriched_df, "lagged_cum_quantity")
        == [None, *expected[:6]] + [None] * 6
    )


def test_large_running_total_causes_no_precision_loss_in_next_block():
    table = pa.table({"cash": [1e20, None, 1.0, 0.25, 0.5]})
    totals = blockwise.with_running_totals(table, np.array([0, 3]), ["cash"])
    assert totals["cash"].to_pylist() == [1e20, None, None, 0.25, 0.75]


@pytest.mark.parametrize("rows", [3, 1_500_000], ids=["in memory", "on disk"])
def test_buffer_results_consumes_all_input_before_yielding(rows):
    table = pa.table({"id": np.arange(rows)})
    results = iter([table, table])
    batches = blockwise.buffer_results(results, table.schema)
    first_batch = next(batches)
    assert next(results, None) is None
    assert pa.Table.from_batches([first_batch, *batches]).equals(
        pa.concat_tables([table, table])
    )
