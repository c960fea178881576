"""Queries that load, export and validate the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotbook.analytics import identity, ledger_checks
from lotbook.operators import sheet
from lotbook.operators.relational import union_by_name
from lotbook.operators.running_costs import compare_costs
from lotbook.plans import ledger_sync
from lotbook.plans.cost_table import post_trades
from lotbook.queries import VALUATION_DAY
from lotbook.queries.workspace import copy_ledger
from lotbook.schemas import LEDGER_SCHEMA, TRADE_SCHEMA
from lotbook.session import materialize, scratch_folder
from lotbook.sources.files import SHEET_FORMATS, write_landing_files, read_sheet
from lotbook.sources.snapshot import Snapshot


def validate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worksheet row with typed values or a reject reason."""
    parsed_rows = sheet.parse_sheet(Snapshot(spark, folder).sheet)
    return parsed_rows.select("row_id", "reject_reason", *TRADE_SCHEMA.names)


def sync_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Append new worksheet trades and return the updated ledger."""
    snapshot = Snapshot(spark, folder)
    return (
        ledger_sync.sync_ledger(snapshot.sheet, copy_ledger(snapshot))
        .read()
        .select(*LEDGER_SCHEMA.names)
    )


def load_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the worksheet from CSV and JSON Lines into two new ledgers and return their union."""
    exports = Snapshot(spark, folder).sheet

    def load_ledger(file_format: str) -> DataFrame:
        root = scratch_folder(spark, f"{file_format}-ledger")
        write_landing_files(exports, f"{root}/landed", file_format)
        raw_rows = read_sheet(spark, f"{root}/landed", file_format)
        ledger = ledger_sync.sync_ledger(raw_rows, f"{root}/ledger").read()
        return ledger.select(
            lit(file_format).alias("file_format"), "row_id", *TRADE_SCHEMA.names
        )

    return union_by_name(map(load_ledger, SHEET_FORMATS))


def ledger_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows a load would reject, insert and skip for each export."""
    snapshot = Snapshot(spark, folder)
    return sheet.build_load_audit(
        _classify_sheet_rows(snapshot), snapshot.ledger.count()
    )


def export_ledger_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger as a numbered chronological journal."""
    ledger = Snapshot(spark, folder).ledger
    return ledger_sync.export_journal(ledger, scratch_folder(spark, "journal"))


def restate_costs_after_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Compare old and new quantity and cost for existing rows that follow a backdated trade."""
    snapshot = Snapshot(spark, folder)
    location = scratch_folder(spark, "costs")
    _, last_seq = sheet.get_ledger_stats(snapshot.ledger)
    new_trades = sheet.assign_trade_seq(
        materialize(sheet.get_ledger_delta(_classify_sheet_rows(snapshot))), last_seq
    )
    old_costs = post_trades(snapshot.ledger, location)
    new_costs = post_trades(materialize(new_trades), location)
    return compare_costs(old_costs, new_costs)


def reconcile_sheet_with_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Find edits and late fills in the latest export that a ledger sync will never ingest."""
    snapshot = Snapshot(spark, folder)
    classified_rows = materialize(_classify_sheet_rows(snapshot))
    is_latest_export = (
        col("exported_at") == snapshot.sheet.agg(F.max("exported_at")).scalar()
    )
    synced_ledger = union_by_name(
        [snapshot.ledger, sheet.get_ledger_delta(classified_rows)]
    )
    return ledger_checks.reconcile_sheet_with_ledger(
        sheet.filter_valid_rows(classified_rows).filter(is_latest_export), synced_ledger
    )


def apply_sheet_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply worksheet edits and late fills, and return both current and retired ledger rows."""
    snapshot = Snapshot(spark, folder)
    ledger = ledger_sync.apply_corrections(snapshot.sheet, copy_ledger(snapshot))
    state = when(col("corrected_at").isNull(), "kept").otherwise("corrected")
    retired_rows = ledger.recorded(ledger_sync.RETIRED).withColumn(
        "state", lit("retired")
    )
    stored_seq = when(col("row_id").isNull(), col("seq")).alias("stored_seq")
    all_rows = union_by_name([ledger.read().withColumn("state", state), retired_rows])
    return all_rows.select("state", stored_seq, *TRADE_SCHEMA.names)


def sheet_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades added or removed between consecutive worksheet exports."""
    return ledger_checks.sheet_changes(sheet.parse_sheet(Snapshot(spark, folder).sheet))


def ledger_integrity_checks(
    spark: SparkSession, folder: str, as_of: date = VALUATION_DAY
) -> DataFrame:
    """Find ledger rows that would break or distort accounting calculations."""
    return ledger_checks.ledger_integrity_checks(Snapshot(spark, folder).ledger, as_of)


def off_market_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades priced far enough from the close to suggest a data entry error."""
    snapshot = Snapshot(spark, folder)
    return ledger_checks.off_market_trades(snapshot.ledger, snapshot.bars)


def dividend_quantity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find dividends whose booked share quantity differs from the account's holding."""
    return ledger_checks.dividend_quantity_check(Snapshot(spark, folder).ledger)


def security_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tickers that are linked by shared security names."""
    return identity.security_identity_groups(Snapshot(spark, folder).ledger)


def _classify_sheet_rows(snapshot: Snapshot) -> DataFrame:
    return sheet.preview_load(snapshot.sheet, snapshot.ledger)
