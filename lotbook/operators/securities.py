"""Build the security master: select ids, extract their attributes and assign surrogate keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.clock import to_legacy_hhhh
from lotbook.functions.symbols import stored_symbol
from lotbook.operators.relational import get_latest_per_key, union_by_name
from lotbook.operators.responses import FETCH_ORDER, SESSION_BOUNDS, session_codes
from lotbook.operators.timeline import (
    Timeline,
    running_row_number,
    previous_value,
    running,
)
from lotbook.schemas import ATTRIBUTE_FIELDS, SECURITIES_SCHEMA
from lotbook.session import materialize

# Session bounds that the legacy master formats as HHHH (the hour repeated) instead of HHMM.
_LEGACY_BOUNDS = ("reg_start", "reg_end", "pre_start")
DESCRIPTION_COLUMNS = tuple(
    name for name in SECURITIES_SCHEMA.names if name != "sec_ik"
)


def ids_to_dataframe(spark: SparkSession, ids: Iterable[str]) -> DataFrame:
    """Convert a small list of ids to a DataFrame with a ``requested_id`` column."""
    id_array = lit(list(ids)).cast("array<string>")
    return spark.tvf.explode(id_array).toDF("requested_id")


def ticker_universe(
    ledger: DataFrame, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Return the distinct ``requested_id`` values of all traded tickers and configured FX pairs."""
    tickers = ledger.select(col("ticker").alias("requested_id"))
    return tickers.unionByName(
        ids_to_dataframe(ledger.sparkSession, conventions.fx_symbols)
    ).distinct()


def select_refresh_targets(
    securities: DataFrame, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Return the distinct requested ids, or every id in the master if none are requested."""
    if requested_ids is not None:
        ids = requested_ids.select("requested_id").dropna()
        if not ids.isEmpty():
            return ids.distinct()
    return securities.select(col("sec_id").alias("requested_id")).distinct()


def describe_securities(
    responses: DataFrame, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Convert each id's latest response to a master row without a surrogate key.

    Rows from invalid responses have a ``reject_reason``.
    """
    legacy_bounds = _LEGACY_BOUNDS if conventions.legacy_session_codes else ()
    session_columns = {
        f"{name}_time_utc8": to_legacy_hhhh(code) if name in legacy_bounds else code
        for name, code in session_codes(conventions).items()
    }
    securities = responses.withColumns(
        {
            **session_columns,
            "sec_id": col("symbol"),
            "cur_ind": lit(1),
            "reject_reason": col("session_problem"),
        }
    ).select("requested_id", *FETCH_ORDER, "reject_reason", *DESCRIPTION_COLUMNS)
    return get_latest_per_key(securities, ["requested_id"], FETCH_ORDER)


def get_issued_keys(master: DataFrame) -> DataFrame:
    """Return every ``sec_ik`` in the master with the ``requested_id`` it was issued to.

    The service may return a symbol that differs from the requested id, so ``requested_id`` is
    preferred when the master has it. Otherwise such an id would get a new key on every run.
    """
    id_columns = [name for name in ("requested_id", "sec_id") if name in master.columns]
    return master.select(coalesce(*id_columns).alias("requested_id"), "sec_ik")


def assign_security_keys(securities: DataFrame, issued_keys: DataFrame) -> DataFrame:
    """Add ``sec_ik``: existing ids keep their lowest key, and new ids get the next keys in id order."""
    min_keys = issued_keys.groupBy("requested_id").agg(F.min("sec_ik").alias("sec_ik"))
    joined = materialize(securities.join(min_keys, "requested_id", "left"))
    max_key = issued_keys.agg(F.max("sec_ik")).first()[0] or 0
    is_new = col("sec_ik").isNull()
    numbered = running(
        joined.filter(is_new), [], ["requested_id"], number=running_row_number()
    )
    new_securities = numbered.withColumn("sec_ik", col("number") + max_key).drop(
        "number"
    )
    return joined.filter(~is_new).unionByName(new_securities)


def extract_trading_sessions(
    responses: DataFrame, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Extract each id's trading hours from its latest response with valid sessions.

    Times are always HHMM, never the legacy HHHH format.
    """
    sessions = (
        responses.filter(col("session_problem").isNull())
        .withColumns(session_codes(conventions))
        .select("requested_id", "exchange_name", *SESSION_BOUNDS, *FETCH_ORDER)
    )
    return (
        get_latest_per_key(sessions, ["requested_id"], FETCH_ORDER)
        .drop(*FETCH_ORDER)
        .withColumn("crosses_midnight", col("reg_end") < col("reg_start"))
    )


def build_security_versions(responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the attributes that the master overwrites.

    Returns one row per id and period of unchanged attributes.
    """
    attributes = struct(col("symbol").alias("sec_id"), *ATTRIBUTE_FIELDS).alias(
        "attributes"
    )
    snapshots = responses.filter(col("meta_problem").isNull()).select(
        "requested_id", *FETCH_ORDER, attributes
    )
    snapshots = materialize(
        get_latest_per_key(snapshots, ["requested_id", "fetched_at"], ["payload_id"])
    )
    timeline = Timeline.plan(snapshots, ["requested_id"], ["fetched_at"])
    with_previous = timeline.running(
        timeline.cut(snapshots), earlier=previous_value(col("attributes"))
    )
    changes = timeline.running(
        with_previous.filter(~col("attributes").eqNullSafe(col("earlier"))),
        version=running_row_number(),
    )
    end_times = changes.select(
        "requested_id",
        (col("version") - 1).alias("version"),
        col("fetched_at").alias("valid_to"),
    )
    return changes.join(end_times, ["requested_id", "version"], "left").select(
        "requested_id",
        col("version").cast("int"),
        "attributes.*",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().cast("int").alias("cur_ind"),
    )


def summarize_market_data(
    master: DataFrame, bars: DataFrame, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Return the surrogate key and bar statistics for each symbol in the master or price store."""
    symbol = stored_symbol(col("sec_id"), conventions.fx_symbols).alias("symbol")
    combined = union_by_name(
        [master.select(symbol, "sec_ik"), bars.select("symbol", "timestamp", "close")]
    )
    return combined.groupBy("symbol").agg(
        F.min("sec_ik").alias("sec_ik"),
        count("timestamp").alias("bars"),
        F.max("timestamp").alias("last_bar"),
        avg("close").alias("mean_close"),
    )


def summarize_stores(
    ledger: DataFrame,
    master: DataFrame,
    bars: DataFrame,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Return per-store row counts, last bar time and mean close for each symbol in any store."""

    def normalize_symbol(column_name: str) -> Column:
        return stored_symbol(col(column_name), conventions.fx_symbols).alias("symbol")

    sources = [
        ledger.select(normalize_symbol("ticker"), "seq"),
        master.select(normalize_symbol("sec_id"), "sec_ik"),
        bars.select("symbol", "timestamp", "close"),
    ]
    by_symbol = union_by_name(sources).groupBy("symbol")
    return by_symbol.agg(
        count("seq").alias("ledger_rows"),
        count("sec_ik").alias("master_rows"),
        count("timestamp").alias("bars"),
        F.max("timestamp").alias("last_bar"),
        avg("close").alias("mean_close"),
    )
