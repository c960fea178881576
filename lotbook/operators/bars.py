"""Select daily price bars and upsert fetched bars into the price store.

Bars are stored with nested ``metadata`` and flattened for processing. Flattened bars have a
``precedence`` column used to deduplicate bars for the same day: the highest value is kept.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
)

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.clock import is_on_or_before, within
from lotbook.operators.relational import (
    join_null_safe,
    get_latest_per_key,
    union_by_name,
)
from lotbook.operators.skew import join_lookup
from lotbook.schemas import ATTRIBUTE_FIELDS, BAR_METADATA_SCHEMA, QUOTE_SCHEMA
from lotbook.session import materialize, estimate_task_count

SERIES = ("symbol", "currency")
INSTRUMENT = (*SERIES, "exchange_name", "instrument_type")
BAR_KEY = (*INSTRUMENT, "timestamp")
BAR_COLUMNS = ("symbol", "timestamp", *QUOTE_SCHEMA.names, *ATTRIBUTE_FIELDS)

_METADATA_FIELDS = {"symbol": "symbol", **ATTRIBUTE_FIELDS}


def metadata_columns(metadata: Column) -> dict[str, Column]:
    """Extract symbol and attribute columns from a bar's ``metadata`` or a response's ``meta``."""
    return {name: metadata[field] for name, field in _METADATA_FIELDS.items()}


def flatten_bars(bars: DataFrame, precedence: Column | None = None) -> DataFrame:
    """Flatten ``metadata`` into columns. By default, the last inserted bar takes precedence."""
    precedence = col("bar_id") if precedence is None else precedence
    columns = {**metadata_columns(col("metadata")), "precedence": precedence}
    return bars.withColumns(columns).drop("metadata")


def nest_bars(bars: DataFrame) -> DataFrame:
    """Rebuild the ``metadata`` struct, reversing :func:`flatten_bars`."""
    field_to_col = {field: name for name, field in _METADATA_FIELDS.items()}
    metadata = struct(
        *(col(field_to_col[field]).alias(field) for field in BAR_METADATA_SCHEMA.names)
    )
    return bars.withColumn("metadata", metadata).drop(*_METADATA_FIELDS, "precedence")


def is_fx(conventions: Conventions = SINGAPORE) -> Column:
    """Return a predicate that matches bars for the configured FX pairs."""
    return col("symbol").isin(*conventions.fx_symbols.values())


def without_fx(bars: DataFrame, conventions: Conventions = SINGAPORE) -> DataFrame:
    """Return security bars, excluding FX pairs and bars with a null symbol."""
    return bars.filter(~is_fx(conventions))


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``symbol``."""
    return df.select("symbol").dropna().distinct()


def filter_bars(
    bars: DataFrame, symbols: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter bars to the given symbols and inclusive date range."""
    in_range = bars.filter(within("timestamp", start_date, end_date))
    return join_lookup(in_range, distinct_symbols(symbols), ["symbol"], "semi")


def latest_prices(bars: DataFrame, as_of: date) -> DataFrame:
    """Return the latest bar's date and close per symbol and currency, even if the close is null."""
    return (
        bars.filter(is_on_or_before("timestamp", as_of))
        .groupBy(*SERIES)
        .agg(
            F.max("timestamp").alias("latest_px_date"), last_close().alias("latest_px")
        )
    )


def last_close() -> Column:
    """Return an aggregate for the close of a group's latest bar, breaking ties by precedence."""
    return max_by("close", struct("timestamp", "precedence"))


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return one positive ``close`` per ``day`` for each non-null symbol and currency.

    Each series has at most one row per calendar day regardless of duplicate bars, which bounds
    the size of window partitions over a series.
    """
    return (
        bars.filter(col("close") > 0)
        .dropna(subset=list(SERIES))
        .groupBy(*SERIES, to_date("timestamp").alias("day"))
        .agg(max_by("close", "precedence").alias("close"))
    )


def closes_by_series(bars: DataFrame) -> DataFrame:
    """Return :func:`daily_closes`, partitioned for per-series window functions.

    The partition count scales with the number of bars because each task sorts its rows in memory.
    """
    closes = daily_closes(bars)
    num_partitions = estimate_task_count(bars.sparkSession, bars.count())
    return closes.repartition(num_partitions, *SERIES) if num_partitions > 1 else closes


def lookback_bars(bars: DataFrame, lookback: str, as_of: date) -> DataFrame:
    """Limit each symbol's history to its last N bars (``5d``) or calendar years (``30y``)."""
    parsed = re.fullmatch(r"([1-9][0-9]*)([dy])", lookback)
    if parsed is None:
        raise ValueError(
            f"a look-back is a number of days or years, such as 5d, not {lookback!r}"
        )
    length = int(parsed[1])
    history = bars.filter(is_on_or_before("timestamp", as_of))
    if parsed[2] == "y":
        start = add_months(lit(as_of), -12 * length).cast("timestamp_ntz")
        return history.filter(col("timestamp") > start)
    # Spark also applies the rank limit before the shuffle, so long histories aren't fully shuffled.
    newest_first = Window.partitionBy("symbol").orderBy(
        desc("timestamp"), desc("precedence")
    )
    ranked = history.withColumn("age", row_number().over(newest_first))
    return ranked.filter(col("age") <= length).drop("age")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the entire highest-precedence row for each instrument and day."""
    return get_latest_per_key(bars, BAR_KEY, ["precedence"])


def find_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Return instrument/day keys with multiple bars, and their highest precedence as ``best``."""
    key_counts = bars.groupBy(*BAR_KEY).agg(
        count("*").alias("bars"), F.max("precedence").alias("best")
    )
    return key_counts.filter(col("bars") > 1).drop("bars")


def drop_superseded_bars(bars: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep only the highest-precedence bar per duplicate key, leaving other keys untouched."""
    return join_lookup(
        bars, duplicate_keys, BAR_KEY, "anti", col("precedence") < col("best")
    )


def select_bars_to_upsert(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate fetched bars, skipping any whose stored daily bar has equal or higher precedence."""
    stored_precedence = (
        stored.filter(col("origin.daily"))
        .groupBy(*BAR_KEY)
        .agg(F.max("precedence").alias("stored_precedence"))
    )
    is_stale = col("stored_precedence") >= col("precedence")
    return join_null_safe(
        deduplicate_bars(fetched), stored_precedence, BAR_KEY, "anti", is_stale
    )


def upsert_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, replacing all stored bars with a matching key."""
    unchanged = join_lookup(stored, updates.select(*BAR_KEY), BAR_KEY, "anti")
    return unchanged.unionByName(updates)


def replace_histories(stored: DataFrame, histories: DataFrame) -> DataFrame:
    """Overwrite the full stored history of each symbol in ``histories``."""
    unchanged = join_lookup(stored, distinct_symbols(histories), ["symbol"], "anti")
    return unchanged.unionByName(histories)


def count_bars(
    previous_counts: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Count bars per instrument before and after a rewrite, given the previous ``bars`` counts."""
    counts = union_by_name(
        [
            previous_counts.select(*INSTRUMENT, col("bars").alias("before"), "bars"),
            removed.select(*INSTRUMENT, lit(0).alias("before"), lit(-1).alias("bars")),
            added.select(*INSTRUMENT, lit(0).alias("before"), lit(1).alias("bars")),
        ]
    )
    return counts.groupBy(*INSTRUMENT).agg(
        F.sum("before").alias("bars_before"), F.sum("bars").alias("bars_after")
    )


def audit_upsert(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Preview an upsert per instrument: bar counts before and after, days inserted and replaced."""
    fetched_keys = materialize(fetched.select(*BAR_KEY).distinct())
    match_counts = (
        join_lookup(stored, fetched_keys, BAR_KEY, "semi").groupBy(*BAR_KEY).count()
    )
    counts = union_by_name(
        [
            stored.select(*INSTRUMENT, lit(1).alias("stored")),
            fetched_keys.select(*INSTRUMENT, lit(1).alias("fetched")),
            match_counts.select(*INSTRUMENT, col("count").alias("replaced")),
        ]
    )
    replaced_count = coalesce(F.sum("replaced"), lit(0))
    return counts.groupBy(*INSTRUMENT).agg(
        count("stored").alias("bars_before"),
        (count("stored") - replaced_count + count("fetched")).alias("bars_after"),
        (count("fetched") - count("replaced")).alias("days_inserted"),
        count("replaced").alias("days_replaced"),
    )
