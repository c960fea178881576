"""Test that correcting a few rows does not shuffle the rest of the ledger."""

from lotbook.plans.ledger_sync import RETIRED, apply_corrections
from lotbook.sources.table import Table
from tests.support.build import make_df, make_sheet_row, collect_sorted_tuples


def test_unchanged_rows_are_rewritten_without_shuffle(
    spark, tmp_path, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_replace = Table.replace

    def explain_and_replace(table, df, partitions):
        df.explain()
        original_replace(table, df, partitions)

    monkeypatch.setattr(Table, "replace", explain_and_replace)
    rows = [
        make_sheet_row(1),
        make_sheet_row(1, ticker="BBB"),
        make_sheet_row(2, quantity="6"),
    ]
    ledger = apply_corrections(make_df(spark, "ledger_raw", rows), str(tmp_path))
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Exchange hashpartitioning" not in plan
    assert collect_sorted_tuples(ledger.read(), "seq", "ticker", "quantity") == [
        (2, "BBB", 5),
        (3, "AAA", 6),
    ]
    assert collect_sorted_tuples(ledger.recorded(RETIRED), "seq") == [(1,)]
