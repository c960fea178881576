"""Tests for worksheet cell parsing and CSV/JSON round trips."""

import itertools
import os
from datetime import datetime

import pytest

from lotbook.operators.sheet import derive_seq, parse_sheet
from lotbook.plans.ledger_sync import sync_ledger
from lotbook.sources.files import (
    SHEET_FORMATS,
    write_landing_files,
    read_downloads,
    read_sheet,
)
from tests.support.build import (
    collect_column,
    make_df,
    make_sheet_row,
    make_trade,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows

# The malformed cells in this file are synthetic test data.
VALID_DATES = {
    "1/2/2024 9:5:7": datetime(2024, 1, 2, 9, 5, 7),
    "  02/29/2024 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
    "3/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
}
INVALID_DATES = [
    *(
        "02/29/2023 00:00:00",
        "13/1/2024 00:00:00",
        "1/2/2024 24:00:00",
        "1/2/2024 1:1:60",
    ),
    *(
        "1/2/24 1:1:1",
        "1/2/2024",
        "1/2/2024  1:1:1",
        "1/2/2024 1:1:1 PM",
        "1/2/2024 1:1:1\n",
    ),
    *(
        "2024-01-02 01:01:01",
        "\t1/2/2024 1:1:1",
        "１/2/2024 1:1:1",
        "0/0/2024 1:1:1",
        "date",
    ),
]
VALID_NUMBERS = {
    " 5 ": 5,
    "+1.2E+03": 1200,
    "-.5": -0.5,
    "5.": 5,
    "007": 7,
    "  ": None,
    None: None,
}
INVALID_NUMBERS = [
    *("1,200", "12d", "12f", "NaN", "Infinity", "1e999"),
    *("0x10", "$5", ".", "5\n", "\t", "１２"),
]
EDGE_CASE_STRINGS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        "C:\\old\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
    ),
    *("  padded  ", "0700", "控股 ✔", "#1", "", None, "null", "\ttab"),
    *map(
        "".join, itertools.product(["", "a", ",", '"', "\\", "\n", "\r", " "], repeat=3)
    ),
]


def make_typed_sheet_df(spark, rows):
    return parse_sheet(make_df(spark, "ledger_raw", rows))


def test_date_parsing(spark):
    parsed_df = make_typed_sheet_df(
        spark, [make_sheet_row(date=text) for text in [*VALID_DATES, *INVALID_DATES]]
    )
    assert collect_column(parsed_df, "date", "row_id") == [*VALID_DATES.values()] + [
        None
    ] * len(INVALID_DATES)
    assert set(
        collect_column(parsed_df, "reject_reason", "row_id")[len(VALID_DATES) :]
    ) == {"bad_date"}


def test_number_parsing(spark):
    parsed_df = make_typed_sheet_df(
        spark,
        [make_sheet_row(fees=text) for text in [*VALID_NUMBERS, *INVALID_NUMBERS]],
    )
    assert collect_column(parsed_df, "fees", "row_id")[: len(VALID_NUMBERS)] == list(
        VALID_NUMBERS.values()
    )
    expected_reasons = [None] * len(VALID_NUMBERS) + ["bad_number"] * len(
        INVALID_NUMBERS
    )
    assert collect_column(parsed_df, "reject_reason", "row_id") == expected_reasons


def test_rejected_rows_have_first_reject_reason_and_null_fields(spark):
    rows = [
        make_sheet_row(ticker=" ", date="x", price="x"),
        make_sheet_row(date="x", price="x"),
        make_sheet_row(ticker=" aaa ", type="Rights", currency=""),
    ]
    assert collect_sorted_tuples(
        make_typed_sheet_df(spark, rows),
        "row_id",
        "reject_reason",
        "ticker",
        "currency",
    ) == [
        (1, "missing_key", None, None),
        (2, "bad_date", None, None),
        (3, None, " aaa ", None),
    ]


@pytest.mark.parametrize("file_format", SHEET_FORMATS)
def test_file_round_trip_preserves_cell_values(spark, tmp_path, file_format):
    exported_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        make_sheet_row(
            exported_at=exported_at, date=text, ticker=text, account=text, notes=text
        )
        for text in EDGE_CASE_STRINGS
    ]
    sheet_df = make_df(spark, "ledger_raw", rows)
    landing_dir = str(tmp_path / "my exports")
    write_landing_files(
        sheet_df.select(*reversed(sheet_df.columns)), landing_dir, file_format
    )
    assert_same_rows(
        read_sheet(spark, landing_dir, file_format), sheet_df.drop("notes")
    )


def test_reads_csv_files_with_different_column_layouts(spark, tmp_path):
    other_columns = "date,type,security_name,currency,quantity,price,fees,account"
    (tmp_path / "a.csv").write_text(
        f"row_id,exported_at,ticker,{other_columns}\n1,2024-01-01,AAA,,,,,,,,\n"
    )
    (tmp_path / "b [copy].csv").write_bytes(
        f"\ufeffexported_at,x,row_id,x,{other_columns},ticker\r\n2024-01-02,,2,,,,,,,,,,BBB\r\n".encode()
    )
    assert collect_column(
        read_sheet(spark, str(tmp_path), "csv"), "ticker", "row_id"
    ) == ["AAA", "BBB"]


@pytest.mark.parametrize("file_format", SHEET_FORMATS)
def test_reports_missing_column_even_after_valid_file(spark, tmp_path, file_format):
    sheet_df = make_df(spark, "ledger_raw", [make_sheet_row()] * 9)
    write_landing_files(sheet_df, f"{tmp_path}/x", file_format)
    write_landing_files(
        sheet_df.limit(1).drop("price"), f"{tmp_path}/faulty", file_format
    )
    (tmp_path / "x" / "second").write_bytes(
        next(tmp_path.glob("faulty/part-*")).read_bytes()
    )
    with pytest.raises(ValueError, match="second lacks the columns price"):
        read_sheet(spark, f"{tmp_path}/x", file_format)


def test_loading_raw_downloads_is_idempotent(spark, tmp_path):
    header = "date,type,security_name,ticker,currency,quantity,price,fees\n"
    aaa_line, bbb_line = (
        f"1/2/2024 0:0:0,Buy,A,{ticker},SGD,1,1,0\n" for ticker in ("AAA", "BBB")
    )
    (tmp_path / "in").mkdir()
    for export_number, lines in enumerate(
        [aaa_line * 2, bbb_line + aaa_line * 3], start=1
    ):
        path = tmp_path / "in" / f"{9 - export_number}.csv"
        path.write_text(header + lines)
        os.utime(path, (0, 86_400 * export_number))
        sheet_df = read_downloads(spark, f"{tmp_path}/in", "csv")
        ledger_df = sync_ledger(sheet_df, f"{tmp_path}/ledger").read()
    assert collect_sorted_tuples(
        ledger_df, "seq", "ticker", "exported_at", "row_id"
    ) == [
        (1, "AAA", datetime(1970, 1, 2), 1),
        (2, "AAA", datetime(1970, 1, 2), 2),
        (3, "BBB", datetime(1970, 1, 3), 1),
    ]


def test_derive_seq_orders_same_day_buys_before_sells(spark, any_blocks):
    rows = [
        make_trade(2, trade_type, 1) for trade_type in ("Sell", "Div", "Buy") * 4
    ] + [make_trade(1, "Sell", 1)]
    ledger_df = derive_seq(make_df(spark, "ledger", rows).drop("seq", "account"))
    assert collect_column(ledger_df, "seq") == list(range(1, 14))
    assert (
        collect_column(ledger_df, "type")
        == ["Sell"] + ["Buy"] * 4 + ["Div"] * 4 + ["Sell"] * 4
    )
