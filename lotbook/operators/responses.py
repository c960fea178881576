"""Parse and validate the quote service's chart responses."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    least,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.clock import to_hhmm, epoch_to_day, local_time
from lotbook.functions.symbols import stored_symbol
from lotbook.operators.bars import BAR_COLUMNS, metadata_columns
from lotbook.operators.relational import get_latest_per_key
from lotbook.operators.skew import join_lookup
from lotbook.schemas import CHART_BODY_SCHEMA, LONG, QUOTE_SCHEMA, STRING, record
from lotbook.session import repartition_for_parsing

# The ranges requested for the security master, the daily load and a full history.
MASTER_RANGE = "1d"
DAILY_RANGE = "5d"
HISTORY_RANGE = "30y"
FETCH_ORDER = ("fetched_at", "payload_id")
ENVELOPE_COLUMNS = ("payload_id", "requested_id", "requested_range", "fetched_at")

# Maps each session bound's column name to its field path in a response's trading periods.
SESSION_BOUNDS = {
    "reg_start": "regular.start",
    "reg_end": "regular.end",
    "pre_start": "pre.start",
    "pre_end": "pre.end",
    "post_start": "post.start",
    "post_end": "post.end",
}

# Epochs past this limit overflow a timestamp. Such a response is well-formed but cannot be loaded.
TIME_OUT_OF_RANGE = "time_out_of_range"
_MAX_EPOCH_SECONDS = 9 * 10**12
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_FRAMED_BODY_SCHEMA = record(
    parts=ArrayType(record(CHART_BODY_SCHEMA, end_of_body=LONG)), malformed=STRING
)


def decode_responses(
    payloads: DataFrame,
    requested_range: str | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Parse each body once, optionally filtering by range and ids. Duplicate deliveries are kept.

    Returns:
        The envelope columns, the raw ``symbol``, the attributes, ``periods``, ``times`` and
        ``quotes``, and a reject reason for each use: ``meta_problem`` (attributes),
        ``session_problem`` (security master) and ``bars_problem`` (prices).
    """
    if requested_range is not None:
        payloads = payloads.filter(col("requested_range") == requested_range)
    if ids is not None:
        payloads = filter_by_requested_ids(payloads, ids)
    # The JSON parser stops after one value, so append an end marker to detect trailing text.
    # The marker is the body's own hash, so the trailing text cannot spoof it.
    suffix = concat(lit(',{"end_of_body":'), "marker", lit("}]}"))
    framed_body = concat(lit('{"parts":['), "body", suffix)
    # Parse inside a generator so that downstream filters do not re-evaluate from_json.
    parts = inline_outer(
        array(from_json(framed_body, _FRAMED_BODY_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    with_marker = repartition_for_parsing(payloads).withColumn(
        "marker", xxhash64("body")
    )
    parsed = with_marker.select(*ENVELOPE_COLUMNS, "marker", parts)
    body = get("parts", 0)
    is_single_object = (
        col("malformed").isNull()
        & (size("parts") == 2)
        & body.isNotNull()
        & (get("parts", 1)["end_of_body"] == col("marker"))
    )
    results = parsed.select(
        *ENVELOPE_COLUMNS,
        is_single_object.eqNullSafe(True).alias("is_json"),
        when(is_single_object, get(body["chart"]["result"], 0)).alias("result"),
    )
    meta_problem = (
        when(~col("is_json"), "bad_json")
        .when(col("result").isNull(), "no_result")
        .when(col("result.meta.symbol").isNull(), "no_symbol")
    )
    return (
        results.withColumns(
            {
                **metadata_columns(col("result.meta")),
                "periods": col("result.meta.currentTradingPeriod"),
                "times": col("result.timestamp"),
                "quotes": get("result.indicators.quote", 0),
                "meta_problem": meta_problem,
            }
        )
        .withColumns(
            {"session_problem": _session_problem(), "bars_problem": _bars_problem()}
        )
        .drop("is_json", "result")
    )


def filter_by_requested_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``requested_id`` is in ``ids``."""
    return join_lookup(df, ids, ["requested_id"], "semi")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the decoded responses that can be loaded as bars."""
    return responses.filter(col("bars_problem").isNull())


def get_rejected_responses(
    responses: DataFrame, reason_column: str = "bars_problem"
) -> DataFrame:
    """Return the envelope and ``reject_reason`` of each distinct response with ``reason_column`` set."""
    rejected = responses.filter(col(reason_column).isNotNull())
    return rejected.select(
        *ENVELOPE_COLUMNS, col(reason_column).alias("reject_reason")
    ).distinct()


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response's reject reason, or its bar count if it is valid.

    Only the structure is validated. A load also rejects out-of-range timestamps.
    """
    reject_reason = nullif(col("bars_problem"), lit(TIME_OUT_OF_RANGE))
    return responses.select(
        "payload_id",
        "requested_id",
        reject_reason.alias("reject_reason"),
        "symbol",
        when(reject_reason.isNull(), size("times"))
        .otherwise(0)
        .cast("long")
        .alias("bar_count"),
    ).distinct()


def explode_bars(
    responses: DataFrame, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Explode each valid response into one bar per timestamp, with its ``origin``.

    Daily bars take precedence over full-history bars, and both over imported bars. Ties between
    fetched bars are broken by fetch time, payload id and array position.
    """
    bars = filter_valid_responses(responses).select(
        "*", posexplode("times").alias("pos", "epoch")
    )
    is_daily = col("requested_range") == DAILY_RANGE
    return bars.withColumns(
        {
            "symbol": stored_symbol(col("symbol"), conventions.fx_symbols),
            "timestamp": epoch_to_day(col("epoch"), conventions.time_zone),
            **{name: get(f"quotes.{name}", "pos") for name in QUOTE_SCHEMA.names},
            "origin": struct(is_daily.alias("daily"), *FETCH_ORDER, "pos"),
            "bar_id": lit(None).cast("long"),
        }
    ).select("bar_id", *BAR_COLUMNS, "origin", fetch_precedence().alias("precedence"))


def fetch_precedence() -> Column:
    """Return the sort key that ranks fetched and imported bars by precedence."""
    return struct("origin", "bar_id")


def get_latest_histories(
    responses: DataFrame, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Return the bars of each stored symbol's latest valid response, keeping duplicate days."""
    with_symbol = filter_valid_responses(responses).withColumn(
        "bar_symbol", stored_symbol(col("symbol"), conventions.fx_symbols)
    )
    return explode_bars(
        get_latest_per_key(with_symbol, ["bar_symbol"], FETCH_ORDER), conventions
    )


def session_codes(conventions: Conventions = SINGAPORE) -> dict[str, Column]:
    """Return a decoded response's six session bounds as HHMM codes in the configured time zone."""

    def to_time_code(epoch: Column) -> Column:
        valid_epoch = when(
            epoch.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), epoch
        )
        return to_hhmm(local_time(valid_epoch, conventions.time_zone))

    return {
        name: to_time_code(col(f"periods.{path}"))
        for name, path in SESSION_BOUNDS.items()
    }


@cache
def _session_problem() -> Column:
    bounds = array(*(f"periods.{path}" for path in SESSION_BOUNDS.values()))
    reject_reason = when(_min_epoch(bounds).isNull(), "no_sessions")
    return coalesce(
        "meta_problem", reject_reason.when(_is_out_of_range(bounds), TIME_OUT_OF_RANGE)
    )


@cache
def _bars_problem() -> Column:
    def size_or_zero(column_name: str) -> Column:
        return coalesce(array_size(column_name), lit(0))

    times = col("times")
    min_quote_count = least(
        *(size_or_zero(f"quotes.{name}") for name in QUOTE_SCHEMA.names)
    )
    reject_reason = (
        when(_min_epoch(times).isNull(), "no_timestamps")
        .when(min_quote_count < size_or_zero("times"), "short_quotes")
        .when(_is_out_of_range(times), TIME_OUT_OF_RANGE)
    )
    return coalesce("meta_problem", reject_reason)


def _min_epoch(epochs: Column) -> Column:
    """Return the minimum epoch, or null if any element is null.

    ``sort_array`` puts nulls first and, unlike a higher-order function, supports code generation.
    """
    return get(sort_array(epochs), 0)


def _is_out_of_range(epochs: Column) -> Column:
    return (array_min(epochs) < -_MAX_EPOCH_SECONDS) | (
        array_max(epochs) > _MAX_EPOCH_SECONDS
    )
