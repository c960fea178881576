"""Data quality checks for the price store and its market data feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.symbols import stored_symbol
from lotbook.operators.bars import BAR_KEY, INSTRUMENT, SERIES, distinct_symbols
from lotbook.operators.relational import label_rows, union_by_name
from lotbook.operators.responses import FETCH_ORDER, filter_valid_responses
from lotbook.operators.securities import ids_to_dataframe
from lotbook.operators.skew import join_lookup
from lotbook.operators.timeline import (
    running_row_number,
    previous_value,
    running,
    total,
)
from lotbook.schemas import QUOTE_SCHEMA
from lotbook.session import materialize

# A single failed fetch does not count as an outage.
MIN_OUTAGE_FAILURES = 2


def feed_coverage(
    ledger: DataFrame,
    securities: DataFrame,
    bars: DataFrame,
    daily_responses: DataFrame,
    conventions: Conventions = SINGAPORE,
) -> DataFrame:
    """Report each required id's coverage in the security master, price store and feed."""
    traded_ids = ledger.select(col("ticker").alias("requested_id"), lit(1).alias("row"))
    required_ids = (
        union_by_name(
            [traded_ids, ids_to_dataframe(ledger.sparkSession, conventions.fx_symbols)]
        )
        .groupBy(col("requested_id").alias("id"))
        .agg(count("row").alias("ledger_rows"))
        .withColumn("symbol", stored_symbol(col("id"), conventions.fx_symbols))
    )
    security_keys = securities.groupBy(col("sec_id").alias("id")).agg(
        F.min("sec_ik").alias("sec_ik")
    )
    bar_counts = bars.groupBy("symbol").agg(count("*").alias("stored_bars"))
    latest_fetches = (
        filter_valid_responses(daily_responses)
        .groupBy(col("requested_id").alias("id"))
        .agg(F.max("fetched_at").alias("last_usable_fetch"))
    )
    return (
        required_ids.join(security_keys, "id", "left")
        .join(latest_fetches, "id", "left")
        .join(bar_counts, "symbol", "left")
        .fillna({"stored_bars": 0})
        .select("id", "ledger_rows", "sec_ik", "stored_bars", "last_usable_fetch")
    )


def bar_quality_checks(bars: DataFrame) -> DataFrame:
    """Return one row per bar and ``issue``: null or invalid values, duplicates or price jumps."""
    price_cols = ("open", "high", "low", "close")
    row_checks = {
        "null_value": greatest(*(col(name).isNull() for name in QUOTE_SCHEMA.names)),
        "nonpositive_price": least(*price_cols) <= 0,
        "negative_volume": col("volume") < 0,
        "bad_range": (greatest(*price_cols) > col("high"))
        | (least(*price_cols) < col("low")),
    }
    day_key = [*SERIES, "timestamp"]
    daily_bars = materialize(
        bars.groupBy(*day_key).agg(
            F.max("precedence").alias("best"),
            count("*").alias("copies"),
            *(max_by(name, "precedence").alias(name) for name in ("bar_id", "close")),
        )
    )
    duplicate_keys = daily_bars.filter(col("copies") > 1).select(*day_key, "best")
    is_superseded = col("precedence") < col("best")
    superseded = join_lookup(bars, duplicate_keys, day_key, "semi", is_superseded)
    close = col("close")
    previous_close = lag("close").over(Window.partitionBy(*SERIES).orderBy("timestamp"))
    jumps = (
        daily_bars.filter(close > 0)
        .withColumn(
            "jumps", (close > previous_close * 2) | (close < previous_close / 2)
        )
        .filter("jumps")
    )
    issue_dfs = [
        label_rows(bars, "issue", row_checks),
        superseded.withColumn("issue", lit("superseded")),
        jumps.withColumn("issue", lit("jump")),
    ]
    return union_by_name(
        df.select("bar_id", "issue", "symbol", "timestamp") for df in issue_dfs
    )


def missing_bar_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive exchange trading days on which a symbol has no close."""
    observed_days = (
        bars.dropna(subset=["symbol", "exchange_name", "close"])
        .select("symbol", "exchange_name", to_date("timestamp").alias("day"))
        .distinct()
    )
    by_exchange = Window.partitionBy("exchange_name").orderBy("day")
    calendar = materialize(
        observed_days.select("exchange_name", "day")
        .distinct()
        .withColumns(
            {
                "number": row_number().over(by_exchange),
                "last_missing": lag("day").over(by_exchange),
                "first_missing": lead("day").over(by_exchange),
            }
        )
    )
    gap_starts = calendar.select(
        "exchange_name",
        col("day").alias("earlier_day"),
        col("number").alias("earlier_number"),
        "first_missing",
    )
    by_symbol = Window.partitionBy("symbol", "exchange_name").orderBy("day")
    missing_days = (col("number") - col("earlier_number") - 1).cast("long")
    day_pairs = observed_days.withColumn("earlier_day", lag("day").over(by_symbol))
    candidates = day_pairs.filter(datediff("day", "earlier_day") > 1)
    with_gap_end = join_lookup(
        candidates, calendar.drop("first_missing"), ["exchange_name", "day"], "inner"
    )
    gaps = with_gap_end.filter(col("earlier_day") < col("last_missing"))
    return join_lookup(
        gaps, gap_starts, ["exchange_name", "earlier_day"], "inner"
    ).select(
        "symbol",
        "exchange_name",
        "first_missing",
        "last_missing",
        missing_days.alias("missing_days"),
    )


def bar_revisions(fetched_bars: DataFrame) -> DataFrame:
    """Find bars whose close changed between consecutive fetches."""
    observations = materialize(
        fetched_bars.select(*BAR_KEY, "close", "origin.*")
        .groupBy(*BAR_KEY, *FETCH_ORDER)
        .agg(max_by("close", "pos").alias("close"))
    )
    close_struct = struct("close")
    with_previous = running(
        observations,
        BAR_KEY,
        FETCH_ORDER,
        number=running_row_number(),
        earlier=previous_value(close_struct),
    )
    revised_at = when(col("earlier") != close_struct, col("fetched_at"))
    return (
        with_previous.groupBy("symbol", "timestamp", *INSTRUMENT[1:])
        .agg(
            count("*").alias("observations"),
            count(revised_at).alias("revisions"),
            min_by("close", "number").alias("first_close"),
            max_by("close", "number").alias("last_close"),
            F.max(revised_at).alias("last_revised_at"),
        )
        .filter(col("revisions") > 0)
    )


def history_drift(histories: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Compare each symbol's stored closes with a freshly fetched full history."""
    fresh_closes = materialize(_closes_by_symbol(histories, "fresh"))
    matched_bars = join_lookup(
        stored_bars, distinct_symbols(fresh_closes), ["symbol"], "semi"
    )
    joined = fresh_closes.join(
        _closes_by_symbol(matched_bars, "stored"), ["symbol", "timestamp"], "full"
    )
    is_in_both = col("is_fresh") & col("is_stored")
    new_close = col("fresh")
    old_close = col("stored")
    ratio = when((new_close > 0) & (old_close > 0), old_close / new_close)
    return joined.groupBy("symbol").agg(
        count_if(is_in_both).alias("days_both"),
        count_if(col("is_stored").isNull()).alias("days_only_fresh"),
        count_if(col("is_fresh").isNull()).alias("days_only_stored"),
        count_if(is_in_both & ~new_close.eqNullSafe(old_close)).alias("days_different"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
    )


def fetch_attempts(responses: DataFrame) -> DataFrame:
    """Return one row per id and fetch time, with ``succeeded`` true if any response is valid."""
    return responses.groupBy("requested_id", "fetched_at").agg(
        bool_or(col("bars_problem").isNull()).alias("succeeded")
    )


def failure_runs(attempts: DataFrame, under_way: DataFrame) -> DataFrame:
    """Find runs of consecutive failed attempts per id. ``attempts`` may contain duplicates.

    ``under_way`` holds open runs that directly precede their id's attempts, which may extend them.
    """
    succeeded = col("succeeded")
    fetched_at = col("fetched_at")
    deduped = attempts.groupBy("requested_id", fetched_at).agg(
        bool_or(succeeded).alias("succeeded")
    )
    new_attempts = deduped.withColumns(
        {"first_failed_at": fetched_at, "failures": lit(1)}
    )
    open_runs = under_way.withColumnRenamed("last_failed_at", "fetched_at")
    events = materialize(
        union_by_name([new_attempts, open_runs.withColumn("succeeded", lit(False))])
    )
    with_success_count = running(
        events, ["requested_id"], ["fetched_at"], wins=total(succeeded.cast("int"))
    )
    # A run of failures and the success that ends it have the same number of prior successes.
    prior_successes = (col("wins") - succeeded.cast("int")).alias("earlier_wins")
    return (
        with_success_count.groupBy("requested_id", prior_successes)
        .agg(
            F.min(when(~succeeded, col("first_failed_at"))).alias("first_failed_at"),
            F.max(when(~succeeded, fetched_at)).alias("last_failed_at"),
            F.sum(when(~succeeded, col("failures"))).alias("failures"),
            F.min(when(succeeded, fetched_at)).alias("recovered_at"),
        )
        .dropna(subset="failures")
        .drop("earlier_wins")
    )


def _closes_by_symbol(bars: DataFrame, side: str) -> DataFrame:
    return bars.groupBy("symbol", "timestamp").agg(
        max_by("close", "precedence").alias(side), lit(True).alias(f"is_{side}")
    )
