"""Tests for batch loads: stored rows, rejected rows and recovery after failures."""

from datetime import date

import pytest

from lotbook.operators.securities import ids_to_dataframe, select_refresh_targets
from lotbook.operators.sheet import LOAD_KEY
from lotbook.plans import daily_run
from lotbook.plans.ledger_sync import (
    RETIRED,
    apply_corrections,
    export_journal,
    sync_ledger,
)
from lotbook.plans.price_loads import backfill_prices, ingest_daily_prices
from lotbook.plans.security_master import refresh_securities
from lotbook.queries.workspace import copy_ledger, copy_master, copy_prices, copy_stores
from lotbook.sources.snapshot import Snapshot
from lotbook.sources.stores import (
    AUDIT,
    QUARANTINE,
    PriceStore,
    ledger_table,
    master_table,
)
from tests.support.build import (
    make_bar,
    day,
    make_df,
    make_payload,
    make_security,
    make_sheet_row,
    make_trade,
    collect_sorted_tuples,
    write_snapshot,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import InjectedFailure, stop_at_commit

STORED_TIME = "1/2/2024 0:0:0"
SHEET = [
    make_sheet_row(1, date=STORED_TIME, price="99"),
    make_sheet_row(1, ticker="new"),
    make_sheet_row(1, ticker="new"),
    make_sheet_row(1, ticker="FIX", price="1,5"),
    make_sheet_row(2, ticker="new", quantity="7"),
    make_sheet_row(2, ticker="FIX", price="1.5"),
]
# The invalid response bodies are synthetic test data.
PAYLOADS = [
    *(
        make_payload(symbol, "1d")
        for symbol in ("AAA", "new", "FIX", "CCC", "UNTRADED")
    ),
    make_payload("FIX", "1d", fetched=2, body="Try again later"),
    make_payload("AAA", fetched=2, closes={40: None, 41: 13.0}),
    make_payload("AAA", fetched=1, closes={39: 11.0, 41: 12.0}),
    make_payload("new", closes={41: 3.0}),
    make_payload("FIX", body="{}"),
    make_payload("UNTRADED", closes={41: 1.0}),
    make_payload("AAA", "30y", fetched=5, closes={41: 20.0, 41.5: 21.0}),
    make_payload("CCC", "30y", body=None),
]
BARS = [
    make_bar(-400, 1.0),
    make_bar(40, 8.0),
    make_bar(40, 9.0),
    make_bar(40, 7.0, exchange=None),
    make_bar(5, 2.0, "CCC"),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("snapshot"),
        ledger=[
            make_trade(2, "Buy", 5, seq=2**40),
            make_trade(2, "Buy", 1, ticker="CCC", seq=7),
        ],
        ledger_raw=SHEET,
        chart_payloads=PAYLOADS,
        eod_prices=BARS,
        securities=[
            make_security(3, "AAA"),
            make_security(1, "AAA"),
            make_security(5, "GONE"),
        ],
    )
    return Snapshot(spark, snapshot_dir)


@pytest.fixture(scope="module")
def ids(spark):
    return ids_to_dataframe(spark, ["AAA", "CCC", "FIX", "SILENT", "new"])


def test_sync_appends_each_new_key_from_first_valid_export(data):
    location = copy_ledger(data)
    ledger = sync_ledger(data.sheet, location)
    appended_df = ledger.read().filter("row_id IS NOT NULL")
    assert collect_sorted_tuples(appended_df, "seq", "row_id") == [
        (2**40 + 1, 2),
        (2**40 + 2, 3),
        (2**40 + 3, 6),
    ]
    count_cols = (
        "source_rows",
        "rejected_rows",
        "inserted_rows",
        "skipped_rows",
        "stored_before",
    )
    assert collect_sorted_tuples(ledger.recorded(AUDIT), *count_cols) == [
        (2, 0, 1, 1, 4),
        (4, 1, 2, 1, 2),
    ]

    resynced_ledger = sync_ledger(data.sheet, location)
    assert (resynced_ledger.version, resynced_ledger.read().count()) == (
        ledger.version,
        5,
    )
    quarantined = collect_sorted_tuples(
        resynced_ledger.recorded(QUARANTINE), "row_id", "reject_reason", "price"
    )
    assert quarantined == [(4, "bad_number", "1,5")]


@pytest.mark.parametrize("log", [QUARANTINE, AUDIT])
def test_trades_are_not_visible_until_both_logs_are_committed(spark, tmp_path, log):
    sheet_df = make_df(
        spark, "ledger_raw", [make_sheet_row(), make_sheet_row(date="no date")]
    )
    with stop_at_commit(f"{tmp_path}/{log}"), pytest.raises(InjectedFailure):
        sync_ledger(sheet_df, str(tmp_path))
    assert ledger_table(spark, str(tmp_path)).read().isEmpty()
    assert sync_ledger(sheet_df, str(tmp_path)).read().count() == 1


def test_sync_with_extended_key_inserts_later_fills(spark, tmp_path):
    rows = [
        make_sheet_row(1),
        make_sheet_row(2),
        make_sheet_row(2, quantity=None),
        make_sheet_row(3, quantity=None),
    ]
    for row_count in (3, 4):
        sheet_df = make_df(spark, "ledger_raw", rows[:row_count])
        ledger = sync_ledger(sheet_df, str(tmp_path), key=(*LOAD_KEY, "quantity"))
        assert collect_sorted_tuples(ledger.read(), "row_id") == [(1,), (3,)]


def test_master_refresh_preserves_existing_keys_and_quarantines_failed_ids(data, ids):
    location = copy_master(data)
    for _ in range(2):
        master = refresh_securities(data.payloads, ids, location)
        assert collect_sorted_tuples(master.read(), "sec_ik", "sec_id") == [
            (1, "AAA"),
            (6, "CCC"),
            (7, "NEW"),
        ]
        quarantined = collect_sorted_tuples(
            master.recorded(QUARANTINE), "requested_id", "reject_reason"
        )
        assert quarantined == [("FIX", "bad_json"), ("SILENT", "no_response")]


def test_upsert_replaces_matching_bars_and_rewrites_only_affected_partition(data, ids):
    location = copy_prices(data)
    store = ingest_daily_prices(data.payloads, ids, location)
    assert collect_sorted_tuples(
        store.bars(), "symbol", "timestamp", "exchange_name", "close"
    ) == [
        ("AAA", day(-400), "XSG", 1),
        ("AAA", day(39), "XSG", 11),
        ("AAA", day(40), None, 7),
        ("AAA", day(40), "XSG", None),
        ("AAA", day(41), "XSG", 13),
        ("CCC", day(5), "XSG", 2),
        ("NEW", day(41), "XSG", 3),
    ]
    rewritten_files = set(store.table.read().inputFiles()) - set(
        data.bar_documents.inputFiles()
    )
    assert rewritten_files and all("202402" in path for path in rewritten_files)
    audit_rows = collect_sorted_tuples(
        store.table.recorded(AUDIT), "symbol", "bars_before", "bars_after"
    )
    assert audit_rows == [("AAA", 1, 1), ("AAA", 3, 4), ("CCC", 1, 1), ("NEW", 0, 1)]
    assert collect_sorted_tuples(store.table.recorded(QUARANTINE), "reject_reason") == [
        ("no_result",)
    ]
    assert (
        ingest_daily_prices(data.payloads, ids, location).table.version
        == store.table.version
    )


def test_backfill_replaces_only_histories_with_valid_response(spark, data, ids):
    location = copy_prices(data)
    report_df = backfill_prices(data.payloads, ids, location).filter(
        "status <> 'no_response'"
    )
    assert collect_sorted_tuples(
        report_df, "requested_id", "status", "bars_before", "bars_after"
    ) == [
        ("AAA", "replaced", 4, 2),
        ("CCC", "rejected", None, None),
    ]
    bars_df = PriceStore(spark, location).bars()
    assert collect_sorted_tuples(bars_df, "symbol", "close") == [
        ("AAA", 20),
        ("AAA", 21),
        ("CCC", 2),
    ]

    upserted_df = ingest_daily_prices(data.payloads, ids, location).bars()
    assert collect_sorted_tuples(upserted_df.filter("symbol = 'AAA'"), "close") == [
        (None,),
        (11,),
        (13,),
    ]


def test_backfilled_bars_are_sorted_by_symbol_and_timestamp(spark, tmp_path):
    closes = {i * 7 % 20 + 1: 1.0 for i in range(20)}
    payloads = [make_payload(symbol, "30y", closes=closes) for symbol in ("BBB", "AAA")]
    ids_df = ids_to_dataframe(spark, ["AAA", "BBB"])
    backfill_prices(make_df(spark, "chart_payloads", payloads), ids_df, str(tmp_path))
    [path] = PriceStore(spark, str(tmp_path)).table.read().inputFiles()
    stored_keys = [
        (row.metadata.symbol, row.timestamp)
        for row in spark.read.parquet(path).collect()
    ]
    assert stored_keys == [
        (symbol, day(day_num)) for symbol in ("AAA", "BBB") for day_num in range(1, 21)
    ]


def test_deduplication_is_atomic_and_idempotent(spark, data):
    location = copy_prices(data)
    with stop_at_commit(location), pytest.raises(InjectedFailure):
        PriceStore(spark, location).deduplicate()
    assert PriceStore(spark, location).bars().count() == len(BARS)
    for _ in range(2):
        store = PriceStore(spark, location)
        store.deduplicate()
        assert collect_sorted_tuples(store.bars(), "bar_id") == [(1,), (3,), (4,), (5,)]
        assert store.table.version == 2
    audit_rows = collect_sorted_tuples(
        store.table.recorded(AUDIT), "bars_before", "bars_after"
    )
    assert audit_rows == [(1, 1), (1, 1), (3, 2)]


@pytest.mark.parametrize("job", ["upsert", "backfill", "deduplicate"])
def test_audit_log_is_unaffected_by_failures_before_and_after_commit(
    spark, data, ids, job
):
    location = copy_prices(data)
    run_job, expected = {
        "upsert": (
            lambda: ingest_daily_prices(data.payloads, ids, location),
            [("AAA", 1, 1), ("AAA", 3, 4), ("CCC", 1, 1), ("NEW", 0, 1)],
        ),
        "backfill": (
            lambda: backfill_prices(data.payloads, ids, location),
            [("AAA", 1, 0), ("AAA", 3, 2), ("CCC", 1, 1)],
        ),
        "deduplicate": (
            lambda: PriceStore(spark, location).deduplicate(),
            [("AAA", 1, 1), ("AAA", 3, 2), ("CCC", 1, 1)],
        ),
    }[job]
    for after_commit in (False, True):
        with stop_at_commit(location, after_commit), pytest.raises(InjectedFailure):
            run_job()
    run_job()
    audit_df = PriceStore(spark, location).table.recorded(AUDIT)
    assert (
        collect_sorted_tuples(audit_df, "symbol", "bars_before", "bars_after")
        == expected
    )


def test_corrections_retire_edited_rows_idempotently(spark, data):
    rows = [
        *SHEET,
        make_sheet_row(2, date=STORED_TIME, price="99"),
        make_sheet_row(2, ticker="new"),
    ]
    sheet_df = make_df(spark, "ledger_raw", rows)
    location = copy_ledger(data)
    sync_ledger(sheet_df, location)
    with stop_at_commit(location), pytest.raises(InjectedFailure):
        apply_corrections(sheet_df, location)
    version = apply_corrections(sheet_df, location).version
    ledger = apply_corrections(sheet_df, location)
    assert ledger.version == version
    assert collect_sorted_tuples(ledger.recorded(RETIRED), "seq") == [
        (2**40,),
        (2**40 + 2,),
    ]
    assert collect_sorted_tuples(
        ledger.read().filter("seq > 7"), "seq", "ticker", "quantity", "price"
    ) == [
        (2**40 + 1, "new", 5, 2),
        (2**40 + 3, "FIX", 5, 1.5),
        (2**40 + 4, "new", 7, 2),
        (2**40 + 5, "AAA", 5, 99),
    ]


def test_out_of_range_quantity_affects_only_its_own_ticker(spark, data, caplog):
    rows = [make_sheet_row(quantity="1E+33"), make_sheet_row(date="1/3/2024 0:0:0")]
    sheet_df = make_df(spark, "ledger_raw", rows)
    stores = copy_stores(data)
    positions_df = daily_run.nightly_close(
        sheet_df, data.payloads, stores, date(2024, 12, 31)
    )
    columns = ("ticker", "quantity_signed", "cum_cost_qc", "total_pnl_qc")
    assert collect_sorted_tuples(positions_df, *columns) == [
        ("AAA", None, None, None),
        ("CCC", 1, 1, 1),
    ]
    assert "uncountable" in caplog.text and "['AAA']" in caplog.text


def test_refresh_targets_default_to_all_securities_when_no_ids_are_given(spark, data):
    null_requests_df = make_df(spark, "refresh_requests", [{"requested_id": None}])
    targets_df = select_refresh_targets(data.securities, null_requests_df)
    assert collect_sorted_tuples(targets_df, "requested_id") == [("AAA",), ("GONE",)]


def test_nightly_close_recovers_from_failure_at_every_stage(spark, data):
    def run_close(stores):
        return daily_run.nightly_close(
            data.sheet, data.payloads, stores, date(2024, 12, 31)
        )

    baseline_stores = copy_stores(data)
    stores = copy_stores(data)
    for location, after_commit in [
        (stores.ledger, False),
        (stores.ledger, True),
        (stores.master, True),
        (stores.prices, False),
        (stores.prices, True),
    ]:
        with stop_at_commit(location, after_commit), pytest.raises(InjectedFailure):
            run_close(stores)
    assert_same_rows(run_close(stores), run_close(baseline_stores))
    for open_table, name in ((ledger_table, "ledger"), (master_table, "master")):
        actual, expected = (
            open_table(spark, getattr(s, name)) for s in (stores, baseline_stores)
        )
        assert_same_rows(actual.read(), expected.read())
        assert_same_rows(actual.recorded(QUARANTINE), expected.recorded(QUARANTINE))


def test_market_data_feed_retries_failed_run_once(data, monkeypatch):
    monkeypatch.setattr(daily_run, "RETRY_DELAY_SECONDS", 0)
    stores = copy_stores(data)
    with stop_at_commit(stores.prices, error=OSError):
        summary_df = daily_run.run_market_data_feed(data.payloads, data.ledger, stores)
    assert collect_sorted_tuples(summary_df, "symbol", "sec_ik", "bars") == [
        ("AAA", 1, 5),
        ("CCC", 6, 1),
    ]


def test_journal_positions_increase_across_files_in_name_order(
    spark, tmp_path, tiny_blocks, settings, monkeypatch
):
    monkeypatch.setattr("lotbook.plans.ledger_sync.FILES_PER_VOLUME", 2)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ledger_df = make_df(
        spark, "ledger", [make_trade(seq * 37 % 11, "Buy", 1) for seq in range(200)]
    )
    files = sorted(export_journal(ledger_df, f"{tmp_path}/journal").inputFiles())
    rows = [row for path in files for row in spark.read.parquet(path).collect()]
    assert len(files) > len({path.rpartition("/")[0] for path in files}) > 1
    assert [row.position for row in rows] == list(range(1, 201))
    assert rows == sorted(rows, key=lambda row: (row.date, row.seq))
