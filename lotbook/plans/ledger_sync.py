"""Load worksheet exports into the ledger, apply corrections, and export the ledger as a journal."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, lpad, spark_partition_id

from lotbook.analytics.ledger_checks import reconcile_sheet_with_ledger
from lotbook.functions.trades import TRADE_ORDER
from lotbook.operators.relational import join_null_safe, union_by_name
from lotbook.operators.sheet import (
    LOAD_KEY,
    LOAD_ORDER,
    REJECTED,
    filter_valid_rows,
    classify_rows,
    get_ledger_delta,
    get_ledger_stats,
    build_load_audit,
    assign_trade_seq,
    parse_sheet,
)
from lotbook.operators.skew import join_lookup
from lotbook.operators.timeline import running_row_number, running, sort_and_number
from lotbook.schemas import TIMESTAMP_NTZ, TRADE_SCHEMA
from lotbook.session import run_concurrently, materialize, repartition_for_parsing
from lotbook.sources.stores import AUDIT, QUARANTINE, ledger_table
from lotbook.sources.table import Table

RETIRED, UNCORRECTED = "retired", "uncorrected"
# Spark pads part file numbers to five digits, so more files than this would not sort by name.
FILES_PER_VOLUME = 100_000


def sync_ledger(
    sheet: DataFrame, location: str, key: Sequence[str] = LOAD_KEY
) -> Table:
    """Append the sheet's new trades to the ledger at ``location``, creating it if needed.

    A trade is new if its ``key`` is not in the ledger. Rejected rows are quarantined with their
    raw cells and, if available, their source ``file``. Row counts are audited for each export.
    Trades are committed last and atomically, so the job is safe to rerun after an interruption.
    """
    ledger = ledger_table(sheet.sparkSession, location)
    parsed = materialize(parse_sheet(repartition_for_parsing(sheet)))
    existing = ledger.read(ledger.partitions_of(parsed) if "date" in key else None)
    classified, (existing_count, last_seq) = run_concurrently(
        ledger.spark,
        lambda: materialize(classify_rows(parsed, existing, key)),
        partial(_get_cached_ledger_stats, ledger),
    )

    def quarantine() -> None:
        rejected = classified.filter(col("outcome") == REJECTED)
        quarantine_rows = rejected.select(*LOAD_ORDER, "reject_reason", "cells.*")
        ledger.record(QUARANTINE, quarantine_rows, LOAD_ORDER, "exported_at")

    def write_audit() -> None:
        audit = build_load_audit(classified, existing_count)
        ledger.record(AUDIT, audit, audit.columns, "exported_at")

    def stage_trades() -> tuple[int, dict]:
        delta = get_ledger_delta(classified).withColumn(
            "corrected_at", lit(None).cast(TIMESTAMP_NTZ)
        )
        count = delta.count()
        return count, ledger.stage(assign_trade_seq(delta, last_seq)) if count else {}

    (insert_count, staged), *_ = run_concurrently(
        ledger.spark, stage_trades, quarantine, write_audit
    )
    if insert_count or not ledger.version:
        ledger.properties["extent"] = (
            existing_count + insert_count,
            last_seq + insert_count,
        )
        ledger.append_staged(staged)
    return ledger


def apply_corrections(sheet: DataFrame, location: str) -> Table:
    """Sync the ledger, then apply edits and late-arriving fills from the latest export.

    Within a key, identical ledger and sheet rows are matched one-to-one, lowest ``seq`` first.
    Unmatched ledger rows move to the ``retired`` log and unmatched sheet rows are appended, all in
    one commit. Keys with more rows in the ledger than in the sheet are only logged as
    ``uncorrected``, because the export may be partial.
    """
    ledger = sync_ledger(sheet, location)
    is_latest = col("exported_at") == sheet.agg(F.max("exported_at")).scalar()
    latest_export = materialize(filter_valid_rows(parse_sheet(sheet.filter(is_latest))))
    existing = ledger.read(ledger.partitions_of(latest_export))
    mismatches = materialize(reconcile_sheet_with_ledger(latest_export, existing))
    is_partial = col("status") == "extra_in_ledger"
    log_key = [*LOAD_KEY, "sheet_rows", "ledger_rows"]
    ledger.record(UNCORRECTED, mismatches.filter(is_partial), log_key, "date")

    changed_keys = materialize(mismatches.filter(~is_partial).select(*LOAD_KEY))
    partitions = ledger.partitions_of(changed_keys)
    if not partitions and ledger.properties.get("has_corrections"):
        return ledger

    def number_duplicates(rows: DataFrame, order_col: str) -> DataFrame:
        affected = materialize(join_lookup(rows, changed_keys, LOAD_KEY, "semi"))
        return materialize(
            running(
                affected, TRADE_SCHEMA.names, [order_col], copy=running_row_number()
            )
        )

    old = number_duplicates(ledger.read(partitions), "seq")
    new = number_duplicates(latest_export, "row_id")
    retired = materialize(
        join_null_safe(old, new, [*TRADE_SCHEMA.names, "copy"], "anti").drop("copy")
    )
    added = materialize(
        join_null_safe(new, old, [*TRADE_SCHEMA.names, "copy"], "anti").drop("copy")
    )
    (row_count, last_seq), added_count = _get_cached_ledger_stats(ledger), added.count()
    # A null exported_at closes the key to later syncs, so they cannot reinsert retired rows.
    corrected = assign_trade_seq(added, last_seq).withColumnRenamed(
        "exported_at", "corrected_at"
    )
    unchanged = join_lookup(
        ledger.read(partitions), retired.select("seq"), ["seq"], "anti"
    )
    stats = (row_count + added_count - retired.count(), last_seq + added_count)
    ledger.properties.update(extent=stats, has_corrections=True)
    ledger.note(RETIRED, retired)
    ledger.replace(union_by_name([unchanged, corrected]), partitions)
    return ledger


def export_journal(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger to a new directory in date order, numbered from 1, and read it back.

    Output is partitioned into numbered volumes. Sorting files by path gives ``position`` order.
    """
    journal = sort_and_number(ledger, [], TRADE_ORDER).select(
        "position", *ledger.columns
    )
    volume = lpad(floor(spark_partition_id() / FILES_PER_VOLUME), 10, "0")
    output = journal.withColumn("volume", volume).sortWithinPartitions(
        "volume", "position"
    )
    output.write.partitionBy("volume").parquet(path)
    return ledger.sparkSession.read.schema(journal.schema).parquet(
        path, recursiveFileLookup=True
    )


def _get_cached_ledger_stats(ledger: Table) -> tuple[int, int]:
    return ledger.properties.get("extent") or get_ledger_stats(ledger.read())
