"""Incremental loads read and write data roughly in proportion to the size of the change."""

import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql.functions import array

from lotbook.functions.periods import Periods
from lotbook.operators.running_costs import compute_running_costs
from lotbook.operators.securities import ids_to_dataframe
from lotbook.plans.cost_table import CostTable
from lotbook.plans.ledger_sync import sync_ledger
from lotbook.plans.price_loads import backfill_prices, ingest_daily_prices
from lotbook.sources.stores import AUDIT, PriceStore
from tests.support.build import (
    make_bar,
    make_df,
    make_payload,
    make_sheet_row,
    make_trade,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import unreadable


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Price store with three symbols and two bars each in 2023 and 2024, one adopted file per symbol."""
    monkeypatch.setattr(PriceStore, "BARS_PER_FILE", 2)
    bars = [
        make_bar(day_num, 1.0, symbol)
        for symbol in ("AAA", "BBB", "CCC")
        for day_num in (-9, -8, 40, 41)
    ]
    bars_df = make_df(spark, "eod_prices", bars).coalesce(1)
    bars_df.write.option("maxRecordsPerFile", 4).parquet(f"{tmp_path}/old bars")
    price_store = PriceStore(spark, f"{tmp_path}/my prices")
    price_store.adopt(f"{tmp_path}/old bars")
    return price_store


def test_period_filter_selects_only_rows_with_matching_label(spark):
    timestamps = [
        (2022, 12, 31, 23),
        (2023, 1, 1),
        (2023, 10, 31),
        (2023, 11, 1),
        (2023, 12, 31),
    ]
    timestamps.append((2024, 1, 1))
    df = spark.createDataFrame(
        [(None,), *((datetime(*ts),) for ts in timestamps)], "at timestamp_ntz"
    )
    periods = Periods("at", 202311)
    labels = "undated 2022 2023 202311 202312 202401".split()
    label_subsets = [[], labels[::2], labels[1:4], *([label] for label in labels)]
    actual = df.select(
        periods.label, array(*map(periods.select, label_subsets))
    ).collect()
    assert {label for label, _ in actual} == set(labels)
    for label, selected in actual:
        assert list(map(bool, selected)) == [
            label in subset for subset in label_subsets
        ]


def test_period_filter_is_pushed_down_to_adopted_files(store, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    store.bars(["202402"]).explain()
    pushdown_pattern = r"PushedFilters: .*OrEqual\(timestamp,2024-02-01.*LessThan\(timestamp,2024-03-01"
    assert re.search(pushdown_pattern, capsys.readouterr().out)


def test_second_daily_load_counts_all_bars_without_reading_old_partitions(
    spark, store, tmp_path
):
    def run_daily_load(fetched):
        payloads_df = make_df(
            spark,
            "chart_payloads",
            [make_payload(fetched=fetched, closes={41 + fetched: 2})],
        )
        return ingest_daily_prices(
            payloads_df, ids_to_dataframe(spark, ["AAA"]), store.table.location
        ).table

    store.compact()
    run_daily_load(1)
    with unreadable(tmp_path.glob("**/part=2023/*.parquet")):
        audit_df = run_daily_load(2).last_note(AUDIT)
    counts = collect_sorted_tuples(audit_df, "symbol", "bars_before", "bars_after")
    assert counts == [("AAA", 5, 6), ("BBB", 4, 4), ("CCC", 4, 4)]


@pytest.mark.parametrize("own_files", [False, True])
def test_backfill_does_not_rewrite_files_of_other_symbols(spark, store, own_files):
    if own_files:
        store.compact()
    files_before = set(store.table.read().inputFiles())
    payloads_df = make_df(
        spark, "chart_payloads", [make_payload("BBB", "30y", closes={40: 5.0})]
    )
    backfill_prices(payloads_df, ids_to_dataframe(spark, ["BBB"]), store.table.location)
    bars_df = PriceStore(spark, store.table.location).bars()
    assert (
        collect_sorted_tuples(bars_df, "symbol", "close")
        == [("AAA", 1)] * 4 + [("BBB", 5)] + [("CCC", 1)] * 4
    )
    assert (
        spark.read.parquet(f"{store.table.location}/data-*/*").count()
        == 12 * own_files + 1
    )
    assert len(files_before & set(bars_df.inputFiles())) == len(files_before) * 2 / 3


def test_sync_reads_only_affected_month_partitions(spark, tmp_path):
    def run_sync(export_id, *months):
        rows = [
            make_sheet_row(export_id, date=f"{month}/{export_id}/2024 0:0:0")
            for month in months
        ]
        return sync_ledger(make_df(spark, "ledger_raw", rows), str(tmp_path))

    run_sync(1, 1, 2, 3)
    with unreadable(tmp_path.glob("data-*/part=202402/*.parquet")):
        ledger = run_sync(2, 1, 3)
    assert collect_sorted_tuples(ledger.read(), "seq") == [
        (seq,) for seq in range(1, 6)
    ]


def test_backdated_trade_writes_only_restated_rows(spark, tmp_path):
    initial_trades = [
        make_trade(day_num, "Buy", 1, day_num, ticker=f"T{day_num % 40}")
        for day_num in range(1, 401)
    ]
    late_trades = [
        make_trade(-50, "Buy", 1, ticker="X", seq=901),
        make_trade(290, "Sell", 2, ticker="T1", seq=902),
    ]
    cost_table = CostTable(spark, str(tmp_path))
    cost_table.post(make_df(spark, "ledger", initial_trades))
    assert cost_table.post(make_df(spark, "ledger", late_trades)).count() == 4
    assert spark.read.parquet(f"{tmp_path}/data-*/*").count() == 400 + 5

    cost_table.post(make_df(spark, "ledger", late_trades))
    expected = compute_running_costs(
        make_df(spark, "ledger", initial_trades + late_trades)
    ).toArrow()
    assert_same_rows(cost_table.read(), expected)
    cost_table.compact()
    assert_same_rows(cost_table.table.read().drop("revision"), expected)


def test_costs_are_written_without_range_repartitioning(spark, tmp_path, any_blocks):
    initial_trades = [
        make_trade(day_num, "Buy", 2, day_num, fees=1.0)
        for day_num in range(1, 300, 10)
    ]
    late_trades = [
        make_trade(185, "Sell", 3, seq=901),
        make_trade(1, "Div", 1, ticker="X", seq=902),
    ]
    initial_df, late_df = (
        make_df(spark, "ledger", trades) for trades in (initial_trades, late_trades)
    )
    cost_table = CostTable(spark, str(tmp_path))
    with mock.patch.object(
        type(initial_df), "repartitionByRange", side_effect=AssertionError
    ):
        cost_table.post(initial_df)
        assert collect_sorted_tuples(cost_table.post(late_df), "seq") == [
            (seq,) for seq in (*range(20, 31), 901, 902)
        ]
    expected_df = compute_running_costs(initial_df.union(late_df))
    assert_same_rows(
        cost_table.read().drop("ends_quarter"), expected_df.drop("ends_quarter")
    )
    quarter_end_seqs = {
        seq
        for (seq,) in collect_sorted_tuples(
            cost_table.read().filter("ends_quarter"), "seq"
        )
    }
    assert (
        quarter_end_seqs >= {10, 19, 28, 30, 902}
        if any_blocks
        else quarter_end_seqs == {10, 19, 28, 30, 902}
    )
