"""Tests that streaming results are unaffected by micro-batch boundaries and batch replays."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from lotbook.operators.fx import FxRates
from lotbook.operators.running_costs import compute_running_costs, get_ticker_positions
from lotbook.operators.securities import ids_to_dataframe
from lotbook.operators.valuation import get_open_holdings
from lotbook.plans.cost_table import CostTable
from lotbook.plans.ledger_sync import sync_ledger
from lotbook.queries import streams
from lotbook.queries.check_sql import check_sql
from lotbook.sources.stores import (
    QUARANTINE,
    PriceStore,
    StoreLocations,
    ledger_table,
    master_table,
)
from lotbook.streaming import quotes, trades
from lotbook.streaming.feed import stream_market_data
from lotbook.streaming.runner import StreamConfig, read_file_stream
from lotbook.streaming.worksheets import stream_worksheet_files
from tests.support.brute_force import generate_edge_case_ledger
from tests.support.build import (
    SCHEMAS,
    make_bar,
    day,
    make_flat_bars_df,
    make_df,
    make_payload,
    make_sheet_row,
    make_trade,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.faults import stop_at_commit, unreadable

# Synthetic response body from an overloaded service.
RETRY_MESSAGE = "Try again later"


class StreamHarness:
    """Writes input batches one at a time and runs the stream from its checkpoint after each."""

    def __init__(self, spark, folder, table, stream):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.location = f"{folder}/table"
        self.stream = partial(stream, location=self.location)
        self.landed = 0

    def deliver(self, rows, crash=False):
        """Write ``rows`` and run the stream. With ``crash``, fail just after the commit to force a replay."""
        id_column = SCHEMAS[self.table].names[0]
        rows_with_ids = [
            {id_column: row_id, **row}
            for row_id, row in enumerate(rows, start=self.landed + 1)
        ]
        self.landed += len(rows)
        make_df(self.spark, self.table, rows_with_ids).write.mode("append").parquet(
            f"{self.folder}/in"
        )
        if crash:
            with stop_at_commit(self.location, after=True), pytest.raises(
                StreamingQueryException
            ):
                self._run()
        self._run()

    def _run(self):
        source_df = read_file_stream(
            self.spark, f"{self.folder}/in", SCHEMAS[self.table]
        )
        self.stream(
            source_df, StreamConfig(f"{self.folder}/progress")
        ).awaitTermination()


def test_export_rows_with_same_key_can_span_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "ledger_raw", trades.stream_ledger)
    harness.deliver([make_sheet_row(1), make_sheet_row(1, date="")], crash=True)
    harness.deliver(
        [make_sheet_row(1), make_sheet_row(2), make_sheet_row(2, date="1/1/1999 0:0:0")]
    )
    ledger = ledger_table(spark, harness.location)
    assert collect_sorted_tuples(ledger.read(), "seq", "row_id") == [
        (1, 1),
        (2, 3),
        (3, 5),
    ]
    assert collect_sorted_tuples(ledger.recorded(QUARANTINE), "row_id") == [(2,)]


def test_positions_match_full_recompute_after_backdated_trades(
    spark, tmp_path, any_blocks
):
    rows = sorted(
        generate_edge_case_ledger(seed=4, rows=600), key=lambda row: row["seq"]
    )
    harness = StreamHarness(spark, tmp_path, "ledger", trades.stream_positions)
    harness.deliver(rows[:200] + rows[260:400])
    harness.deliver(rows[200:260] + rows[500:], crash=True)
    harness.deliver(rows[400:500])
    expected_df = compute_running_costs(make_df(spark, "ledger", rows))
    actual_df = CostTable(spark, f"{harness.location}/costs").read()
    # Ignore ends_quarter: it also flags each block's last row, and block boundaries depend on sampling.
    assert_same_rows(actual_df.drop("ends_quarter"), expected_df.drop("ends_quarter"))
    assert_same_rows(
        trades.positions_table(spark, harness.location).read(),
        get_ticker_positions(expected_df),
    )


def test_turnover_aggregates_late_trade_by_trade_date(spark, tmp_path):
    rates = FxRates.from_bars(make_flat_bars_df(spark, [make_bar(1, 2.0, "USD/SGD")]))
    harness = StreamHarness(
        spark, tmp_path, "ledger", partial(trades.stream_daily_turnover, rates=rates)
    )
    harness.deliver(
        [
            make_trade(1, "Buy", 2, 3, 1, currency="USD"),
            make_trade(900, "Div", 1, currency=None),
        ]
    )
    harness.deliver([make_trade(1.5, "Buy", 1, 4, None, currency="USD")], crash=True)
    turnover_df = trades.turnover_table(spark, harness.location).read()
    assert collect_sorted_tuples(
        turnover_df, "type", "trades", "value_qc", "value_gc", "fees_gc"
    ) == [
        ("Buy", 2, 10, 20, 2),
        ("Div", 1, 1, None, None),
    ]


def test_late_response_only_backfills_days_missing_from_newer_responses(
    spark, tmp_path
):
    stream = partial(quotes.stream_prices, ids=ids_to_dataframe(spark, ["AAA"]))
    harness = StreamHarness(spark, tmp_path, "chart_payloads", stream)
    harness.deliver([make_payload(fetched=2, closes={2: None, 3: 30.0})], crash=True)
    harness.deliver([make_payload(fetched=1, closes={-5: 1.0, 2: 2.0, 3: 3.0})])
    bars_df = PriceStore(spark, harness.location).bars()
    assert collect_sorted_tuples(bars_df, "timestamp", "close") == [
        (day(-5), 1),
        (day(2), None),
        (day(3), 30),
    ]


def test_removed_security_is_restored_with_same_surrogate_key(spark, tmp_path):
    stream = partial(
        quotes.stream_securities, ids=ids_to_dataframe(spark, ["AAA", "MMM", "zzz"])
    )
    harness = StreamHarness(spark, tmp_path, "chart_payloads", stream)

    def collect_keys():
        return collect_sorted_tuples(
            master_table(spark, harness.location).read(), "sec_ik", "requested_id"
        )

    harness.deliver([make_payload("zzz", "1d"), make_payload("MMM", "1d")], crash=True)
    assert collect_keys() == [(1, "MMM"), (2, "zzz")]
    harness.deliver(
        [
            make_payload("zzz", "1d", 3, body=RETRY_MESSAGE),
            make_payload("MMM", "1d", 3, body=RETRY_MESSAGE),
        ]
    )
    assert collect_keys() == []
    harness.deliver(
        [
            make_payload("AAA", "1d"),
            make_payload("MMM", "1d", 2),
            make_payload("zzz", "1d", 4),
        ]
    )
    assert collect_keys() == [(2, "zzz"), (3, "AAA")]


def test_streamed_master_matches_batch_refresh_except_for_new_keys(spark, snapshot):
    actual = (
        streams.stream_securities(spark, snapshot).toArrow().sort_by("requested_id")
    )
    expected = run_sql(check_sql("new_master"), snapshot).sort_by("requested_id")
    assert_same_rows(
        actual.drop_columns("sec_ik"), expected.drop_columns(["sec_ik", "symbol"])
    )
    max_existing_key = run_sql("SELECT max(sec_ik) FROM securities", snapshot)[0][
        0
    ].as_py()
    actual_keys = actual["sec_ik"].to_pylist()
    expected_keys = expected["sec_ik"].to_pylist()
    assert len(set(actual_keys)) == len(actual_keys)
    assert all(
        key == expected_key or min(key, expected_key) > max_existing_key
        for key, expected_key in zip(actual_keys, expected_keys)
    )


def test_new_fx_rate_revalues_holdings_and_null_falls_back_to_previous_rate(
    spark, tmp_path
):
    as_of = date(2024, 1, 10)
    stored_bars = [make_bar(1, 10, currency="USD"), make_bar(1, 1.5, "USD/SGD")]
    stream = partial(
        quotes.stream_market_values,
        ids=ids_to_dataframe(spark, ["AAA", "SGD=X"]),
        holdings=get_open_holdings(
            make_df(spark, "ledger", [make_trade(1, "Buy", 2, currency="USD")]), as_of
        ),
        bar_documents=make_df(spark, "eod_prices", stored_bars),
        as_of=as_of,
    )
    harness = StreamHarness(spark, tmp_path, "chart_payloads", stream)
    for fetched, close, expected_value in ((2, 2.0, 40), (1, 3.0, 40), (3, None, 30)):
        harness.deliver(
            [make_payload("SGD=X", fetched=fetched, closes={9: close, 11: 7.0})]
        )
        market_values_df = quotes.market_values_table(spark, harness.location).read()
        assert collect_sorted_tuples(market_values_df, "market_value_gc") == [
            (expected_value,)
        ]


def test_late_responses_split_and_remove_outages(spark, tmp_path, any_blocks):
    harness = StreamHarness(
        spark, tmp_path, "chart_payloads", quotes.stream_feed_outages
    )

    def collect_outages():
        table = quotes.outages_table(spark, harness.location)
        return collect_sorted_tuples(
            table.read(), "first_failed_at", "failures", "recovered_at"
        )

    harness.deliver(
        [
            make_payload(fetched=fetched, body=RETRY_MESSAGE)
            for fetched in (1, 2, 2, 4, 5)
        ],
        crash=True,
    )
    assert collect_outages() == [(day(201), 4, None)]
    harness.deliver([make_payload(fetched=3)])
    assert collect_outages() == [(day(201), 2, day(203)), (day(204), 2, None)]
    harness.deliver([make_payload(fetched=6, body=RETRY_MESSAGE)], crash=True)
    assert collect_outages() == [(day(201), 2, day(203)), (day(204), 3, None)]
    harness.deliver([make_payload(fetched=2), make_payload(fetched=5)])
    assert collect_outages() == []


def test_extends_outage_without_reading_earlier_month_partitions(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "chart_payloads", quotes.stream_feed_outages
    )
    harness.deliver(
        [make_payload(fetched=fetched, body=RETRY_MESSAGE) for fetched in (1, 2, 4)]
        + [make_payload(fetched=3)]
    )
    with unreadable(tmp_path.glob("table/**/part=202407/*.parquet")):
        harness.deliver(
            [make_payload(fetched=50, body=RETRY_MESSAGE), make_payload(fetched=90)]
        )
    outages_df = quotes.outages_table(spark, harness.location).read()
    assert collect_sorted_tuples(
        outages_df, "first_failed_at", "last_failed_at", "failures", "recovered_at"
    ) == [
        (day(201), day(202), 2, day(203)),
        (day(204), day(250), 2, day(290)),
    ]


def test_running_feed_backfills_payloads_received_before_tickers_first_trade(
    spark, tmp_path
):
    stores = StoreLocations.under(str(tmp_path))
    landing_dir = f"{tmp_path}/in"

    def write_payloads(*rows):
        make_df(spark, "chart_payloads", rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )

    sync_ledger(make_df(spark, "ledger_raw", [make_sheet_row()]), stores.ledger)
    write_payloads(
        make_payload(),
        make_payload("NEW", "1d"),
        make_payload("NEW", closes={2: 7.0}),
        make_payload("LAST"),
    )
    payloads_df = read_file_stream(spark, landing_dir, SCHEMAS["chart_payloads"])
    query = stream_market_data(
        payloads_df, StreamConfig(f"{tmp_path}/progress", "1 second"), stores
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(
            PriceStore(spark, stores.prices).bars(), "symbol"
        ) == [("AAA",)]
        sync_ledger(
            make_df(spark, "ledger_raw", [make_sheet_row(2, ticker="NEW")]),
            stores.ledger,
        )
        write_payloads(make_payload("NEW", fetched=2, closes={3: 8.0}, payload_id=9))
        query.processAllAvailable()
    finally:
        query.stop()
    bars_df = PriceStore(spark, stores.prices).bars()
    assert collect_sorted_tuples(bars_df, "symbol", "close") == [
        ("AAA", 1),
        ("NEW", 7),
        ("NEW", 8),
    ]
    assert collect_sorted_tuples(
        master_table(spark, stores.master).read(), "sec_id"
    ) == [("NEW",)]

    sync_ledger(
        make_df(spark, "ledger_raw", [make_sheet_row(3, ticker="LAST")]), stores.ledger
    )
    stream_market_data(
        payloads_df, StreamConfig(f"{tmp_path}/progress"), stores
    ).awaitTermination()
    assert ("LAST",) in collect_sorted_tuples(
        PriceStore(spark, stores.prices).bars(), "symbol"
    )


def test_raw_exports_load_in_path_order_and_invalid_file_blocks_until_fixed(
    spark, tmp_path
):
    landing_dir = tmp_path / "my exports"
    location = f"{tmp_path}/ledger"

    def write_export(relative_path, *tickers, price_column="price"):
        lines = [f"{ticker},1/2/2024 0:0:0,Buy,A,SGD,1,2,0\n" for ticker in tickers]
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        header = (
            f"ticker,date,type,security_name,currency,quantity,{price_column},fees\n"
        )
        (landing_dir / relative_path).write_text("".join([header, *lines]))

    def run_stream():
        config = StreamConfig(f"{tmp_path}/progress")
        stream_worksheet_files(
            spark, str(landing_dir), config, location
        ).awaitTermination()
        return collect_sorted_tuples(
            ledger_table(spark, location).read(), "seq", "ticker"
        )

    write_export("day 2/b.csv", "C", "D", price_column="mistyped")
    write_export("day 2/a.csv", "A", "C", "")
    write_export("day 1.csv", "B", "A")
    with pytest.raises(StreamingQueryException, match="b.csv lacks the columns price"):
        run_stream()
    assert not ledger_table(spark, location).version
    write_export("day 2/b.csv", "C", "D")
    with stop_at_commit(location, after=True), pytest.raises(StreamingQueryException):
        run_stream()
    assert run_stream() == list(enumerate("BACCD", 1))
    [rejected_row] = ledger_table(spark, location).recorded(QUARANTINE).collect()
    assert (
        rejected_row.file.endswith("a.csv")
        and rejected_row.reject_reason == "missing_key"
    )
