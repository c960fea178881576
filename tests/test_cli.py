"""End-to-end CLI tests, from landing file ingestion to valuation."""

import pytest

from lotbook.cli import main
from lotbook.sources.files import write_landing_files
from tests.support.build import (
    make_bar,
    make_df,
    make_payload,
    make_sheet_row,
    make_trade,
    collect_sorted_tuples,
    write_snapshot,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command and reads its output. ``@`` expands to ``tmp_path``."""
    sheet_df = make_df(spark, "ledger_raw", [make_sheet_row()])
    responses = [
        make_payload(requested_range="1d"),
        make_payload(requested_range="30y", closes={1: 3.0}),
        make_payload(closes={5: 4.0}),
    ]
    write_landing_files(sheet_df, f"{tmp_path}/sheet", "csv")
    write_landing_files(
        make_df(spark, "chart_payloads", responses), f"{tmp_path}/responses", "json"
    )

    def run_command(command_line: str):
        args = [arg.replace("@", str(tmp_path)) for arg in command_line.split()]
        main([*args, "--output", f"{tmp_path}/{args[0]}-result"])
        return spark.read.parquet(f"{tmp_path}/{args[0]}-result")

    return run_command


def test_builds_stores_from_scratch(run):
    assert collect_sorted_tuples(
        run("sync --sheet @/sheet --stores @/s"), "inserted_rows"
    ) == [(1,)]
    assert collect_sorted_tuples(
        run("bootstrap --responses @/responses --stores @/s"), "bars"
    ) == [(2,)]
    backfill_df = run("backfill --responses @/responses --stores @/s")
    assert collect_sorted_tuples(backfill_df, "requested_id", "bars_after") == [
        ("AAA", 1)
    ]
    assert collect_sorted_tuples(
        run("feed --responses @/responses --stores @/s"), "bars"
    ) == [(2,)]
    valuation_df = run(
        "value --stores @/s --as-of 2024-01-04 --method FIFO --open-only"
    )
    assert collect_sorted_tuples(valuation_df, "cum_cost_qc", "market_value_qc") == [
        (11, 15)
    ]


def test_close_runs_on_migrated_stores(run, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path / "old",
        ledger=[make_trade(1, "Buy", 1)],
        eod_prices=[make_bar(1, 2.0)],
    )
    assert collect_sorted_tuples(
        run("query latest_prices --snapshot @/old"), "latest_px"
    ) == [(2,)]
    main(["migrate", "--snapshot", snapshot_dir, "--stores", f"{tmp_path}/s"])
    close_df = run(
        "close --sheet @/sheet --responses @/responses --stores @/s --as-of 2024-01-31"
    )
    assert collect_sorted_tuples(close_df, "quantity_signed", "market_value_qc") == [
        (6, 24)
    ]


def test_follow_commands_ingest_landing_files(spark, run, tmp_path):
    write_landing_files(
        make_df(spark, "ledger_raw", [make_sheet_row()]), f"{tmp_path}/exports", "json"
    )
    for command, source_flag in (
        ("follow-sheet", "--sheet"),
        ("follow-prices", "--responses"),
    ):
        landing_dir = tmp_path / (
            "exports" if source_flag == "--sheet" else "responses"
        )
        path_args = ["--stores", f"{tmp_path}/s", "--progress", f"{tmp_path}/{command}"]
        main([command, source_flag, str(landing_dir), *path_args])
    assert collect_sorted_tuples(
        run("value --stores @/s --as-of 2024-01-31"), "market_value_qc"
    ) == [(20,)]


def test_corrects_rows_ingested_from_csv_without_metadata_columns(spark, run, tmp_path):
    wrong_price_df = make_df(spark, "ledger_raw", [make_sheet_row(price="20")]).drop(
        "row_id", "exported_at"
    )
    write_landing_files(wrong_price_df, f"{tmp_path}/plain", "csv")
    path_args = ["--stores", f"{tmp_path}/s", "--progress", f"{tmp_path}/progress"]
    main(["follow-sheet", "--bare", "--sheet", f"{tmp_path}/plain", *path_args])
    assert collect_sorted_tuples(
        run("correct --sheet @/sheet --stores @/s"), "price"
    ) == [(20,)]


def test_value_raises_for_missing_store(run):
    with pytest.raises(FileNotFoundError, match="no table at"):
        run("value --stores @/mistyped --as-of 2024-01-04")
