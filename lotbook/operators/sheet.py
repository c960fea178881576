"""Parse worksheet exports into ledger rows and identify the new rows to insert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lotbook.functions.cells import is_blank, parse_number, parse_text, parse_trade_time
from lotbook.functions.periods import Periods
from lotbook.functions.trades import sign
from lotbook.operators.relational import join_null_safe
from lotbook.operators.skew import join_lookup
from lotbook.operators.timeline import running_row_number, running, total
from lotbook.schemas import (
    LEDGER_SCHEMA,
    LONG,
    DOUBLE,
    SHEET_ORIGIN_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    TRADE_SCHEMA,
    record,
)
from lotbook.session import materialize

# Trades are deduplicated on these columns alone, so edits and later fills are never loaded.
LOAD_KEY = ("date", "ticker", "type", "security_name")
LOAD_ORDER = ("exported_at", "row_id")
REJECTED = "rejected"
INSERTED = "inserted"
SKIPPED = "skipped"

_PARSERS = {TIMESTAMP_NTZ: parse_trade_time, DOUBLE: parse_number, STRING: parse_text}


def parse_sheet(sheet: DataFrame) -> DataFrame:
    """Parse cells into typed columns. Invalid rows get a ``reject_reason`` and null values.

    Every row keeps its ``row_id`` and ``exported_at``. Rejected rows also keep their raw ``cells``.
    """
    source_file = col("file") if "file" in sheet.columns else lit(None).cast(STRING)
    parsed = sheet.select(
        *SHEET_ORIGIN_SCHEMA.names,
        struct(*TRADE_SCHEMA.names, source_file.alias("file")).alias("cells"),
        *(
            _PARSERS[field.dataType](col(field.name)).alias(field.name)
            for field in TRADE_SCHEMA
        ),
    )
    invalid_number_flags = (
        col(field.name).isNull() & ~is_blank(col("cells")[field.name])
        for field in TRADE_SCHEMA
        if field.dataType == DOUBLE
    )
    reject_reason = (
        when(
            greatest(*(is_blank(col("cells")[name]) for name in LOAD_KEY)),
            "missing_key",
        )
        .when(col("date").isNull(), "bad_date")
        .when(greatest(*invalid_number_flags), "bad_number")
    )
    is_valid = col("reject_reason").isNull()
    return parsed.withColumn("reject_reason", reject_reason).select(
        *SHEET_ORIGIN_SCHEMA.names,
        "reject_reason",
        *(when(is_valid, col(name)).alias(name) for name in TRADE_SCHEMA.names),
        when(~is_valid, col("cells")).alias("cells"),
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed.filter(col("reject_reason").isNull()).drop("reject_reason", "cells")


def classify_rows(
    parsed: DataFrame, ledger: DataFrame, key_columns: Sequence[str] = LOAD_KEY
) -> DataFrame:
    """Add the load ``outcome`` of each parsed row: rejected, inserted or skipped.

    A key missing from the ledger is loaded from the earliest export that contains it, and all of
    that export's rows with the key are inserted. If the ledger records ``exported_at`` and
    ``row_id``, this also holds when an export arrives in several batches or is loaded twice.
    """
    key_columns = list(key_columns)
    parsed = materialize(parsed)
    first_exports = (
        filter_valid_rows(parsed)
        .groupBy(*key_columns)
        .agg(F.min("exported_at").alias("claim"))
    )
    incoming_keys = materialize(first_exports.withColumn("is_open", lit(True)))
    existing_rows = _find_stored_by_keys(ledger, incoming_keys, key_columns)
    all_have_origin = count("exported_at") == count("*")
    existing_keys = existing_rows.groupBy(*key_columns).agg(
        lit(True).alias("is_stored"),
        when(all_have_origin, F.min("exported_at")).alias("owner"),
    )
    source_export = when(col("is_stored"), col("owner")).otherwise(col("claim"))
    insertable_keys = join_null_safe(
        incoming_keys, existing_keys, key_columns, "left"
    ).select(*key_columns, source_export.alias("exported_at"), "is_open")
    loaded_rows = existing_rows.select(
        *LOAD_ORDER, lit(True).alias("is_loaded")
    ).dropna()
    outcome = (
        when(col("reject_reason").isNotNull(), REJECTED)
        .when(col("is_open") & col("is_loaded").isNull(), INSERTED)
        .otherwise(SKIPPED)
    )
    with_key_status = join_lookup(
        parsed, insertable_keys, [*key_columns, "exported_at"], bound=incoming_keys
    )
    with_load_status = with_key_status.join(loaded_rows, list(LOAD_ORDER), "left")
    return with_load_status.select(*parsed.columns, outcome.alias("outcome"))


def preview_load(sheet: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parse and classify a sheet's rows, pruning the ledger to the months they cover."""
    parsed = materialize(parse_sheet(sheet))
    months = Periods("date")
    return classify_rows(parsed, ledger.filter(months.select(months.among(parsed))))


def get_ledger_delta(classified: DataFrame) -> DataFrame:
    """Return the rows to insert, with their origin columns and parsed values."""
    return classified.filter(col("outcome") == INSERTED).select(
        *LOAD_ORDER, *TRADE_SCHEMA.names
    )


def assign_trade_seq(new_trades: DataFrame, last_seq: int) -> DataFrame:
    """Assign consecutive ``seq`` values after ``last_seq`` to new trades, in export order."""
    numbered = running(new_trades, [], LOAD_ORDER, seq=running_row_number())
    return numbered.withColumn("seq", col("seq") + last_seq)


def derive_seq(trades: DataFrame) -> DataFrame:
    """Build a ledger from typed trades with no known arrival order, e.g. from another system.

    Within a timestamp, purchases sort first and sales last, so that no sale precedes the
    purchase that covers it. The other columns break the remaining ties.
    """
    tiebreakers = [name for name in TRADE_SCHEMA.names if name != "date"]
    with_sort_keys = materialize(
        trades.to(TRADE_SCHEMA).withColumns(
            {"turn": -sign(), "copy": monotonically_increasing_id()}
        )
    )
    return running(
        with_sort_keys,
        [],
        ["date", "turn", *tiebreakers, "copy"],
        seq=running_row_number(),
    ).select(*LEDGER_SCHEMA.names)


def get_ledger_stats(ledger: DataFrame) -> tuple[int, int]:
    """Return the ledger's row count and maximum ``seq``, which is 0 for an empty ledger."""
    row_count, last_seq = ledger.agg(count("*"), F.max("seq")).first()
    return row_count, last_seq or 0


def build_load_audit(classified: DataFrame, initial_row_count: int) -> DataFrame:
    """Return each export's row counts by outcome and the ledger's row count before its load."""
    counts = classified.groupBy("exported_at").agg(
        count("*").alias("source_rows"),
        *(
            count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
            for outcome in (REJECTED, INSERTED, SKIPPED)
        ),
    )
    running_totals = running(
        counts, [], ["exported_at"], inserted=total(col("inserted_rows"))
    )
    stored_before = col("inserted") - col("inserted_rows") + initial_row_count
    return running_totals.select(*counts.columns, stored_before.alias("stored_before"))


def _find_stored_by_keys(
    ledger: DataFrame, incoming_keys: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the key, origin and ``seq`` columns of the ledger rows that match ``incoming_keys``."""
    with_origin = ledger.to(
        record(incoming_keys.select(*key_columns).schema, SHEET_ORIGIN_SCHEMA, seq=LONG)
    )
    return materialize(join_lookup(with_origin, incoming_keys, key_columns, "semi"))
