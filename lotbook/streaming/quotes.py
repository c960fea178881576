"""Streaming jobs for quote responses, which are ordered by fetch time rather than arrival time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lotbook.analytics.feed_checks import (
    MIN_OUTAGE_FAILURES,
    failure_runs,
    fetch_attempts,
)
from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.clock import is_on_or_before
from lotbook.functions.periods import UNDATED, Periods, month_number
from lotbook.operators.bars import (
    SERIES,
    flatten_bars,
    select_bars_to_upsert,
    is_fx,
    nest_bars,
    upsert_bars,
    without_fx,
)
from lotbook.operators.fx import FxRates
from lotbook.operators.relational import get_latest_per_key, union_by_name
from lotbook.operators.responses import (
    DAILY_RANGE,
    decode_responses,
    explode_bars,
    fetch_precedence,
)
from lotbook.operators.skew import join_lookup
from lotbook.operators.valuation import mark_to_market
from lotbook.plans.price_loads import ingest_daily_prices
from lotbook.plans.security_master import update_securities
from lotbook.schemas import BOOLEAN, LONG, DOUBLE, STRING, TIMESTAMP_NTZ, record
from lotbook.session import materialize
from lotbook.sources.stores import STORED_BARS_SCHEMA
from lotbook.sources.table import Table
from lotbook.streaming.runner import StreamConfig

_ATTEMPTS_SCHEMA = record(
    requested_id=STRING, fetched_at=TIMESTAMP_NTZ, succeeded=BOOLEAN
)
_OUTAGES_SCHEMA = record(
    requested_id=STRING,
    first_failed_at=TIMESTAMP_NTZ,
    last_failed_at=TIMESTAMP_NTZ,
    failures=LONG,
    recovered_at=TIMESTAMP_NTZ,
)
_MARKET_VALUES_SCHEMA = record(
    ticker=STRING,
    currency=STRING,
    quantity_signed=DOUBLE,
    latest_px_date=TIMESTAMP_NTZ,
    latest_px=DOUBLE,
    to_sgd=DOUBLE,
    market_value_qc=DOUBLE,
    market_value_gc=DOUBLE,
)


def stream_prices(
    payloads: DataFrame,
    config: StreamConfig,
    ids: DataFrame,
    location: str,
    conventions: Conventions = SINGAPORE,
) -> StreamingQuery:
    """Incrementally upsert the daily bars for ``ids``, reading only the affected months."""
    return config.start(
        payloads,
        lambda batch_df: ingest_daily_prices(
            batch_df, ids, location, conventions, audit=False
        ),
    )


def stream_securities(
    payloads: DataFrame,
    config: StreamConfig,
    ids: DataFrame,
    location: str,
    conventions: Conventions = SINGAPORE,
) -> StreamingQuery:
    """Incrementally update the security master to match a full refresh, with stable keys."""
    return config.start(
        payloads,
        lambda batch_df: update_securities(batch_df, ids, location, conventions),
    )


def market_values_table(spark: SparkSession, location: str) -> Table:
    """Return the output table of :func:`stream_market_values`."""
    return Table(spark, location, _MARKET_VALUES_SCHEMA)


def stream_market_values(
    payloads: DataFrame,
    config: StreamConfig,
    ids: DataFrame,
    holdings: DataFrame,
    bar_documents: DataFrame,
    as_of: date,
    location: str,
    conventions: Conventions = SINGAPORE,
) -> StreamingQuery:
    """Revalue ``holdings`` as new prices or FX rates arrive, starting from the stored bars.

    The price history is read once. After that the state holds only the *marks*: the latest bar of
    each series, plus all FX bars, since an older rate is the fallback if a newer close becomes null.
    """

    def select_marks(bars: DataFrame) -> DataFrame:
        bars = bars.filter(is_on_or_before("timestamp", as_of))
        latest_bars = get_latest_per_key(
            without_fx(bars, conventions), SERIES, ["timestamp", "precedence"]
        )
        return latest_bars.unionByName(bars.filter(is_fx(conventions)))

    def revalue_holdings(batch_df: DataFrame) -> None:
        marks_table = Table(
            batch_df.sparkSession, f"{location}/marks", STORED_BARS_SCHEMA
        )
        if not marks_table.version:
            history = flatten_bars(
                union_by_name([marks_table.read(), bar_documents]), fetch_precedence()
            )
            marks_table.replace(nest_bars(select_marks(history)))
        existing_bars = flatten_bars(marks_table.read(), fetch_precedence())
        incoming_bars = explode_bars(
            decode_responses(batch_df, DAILY_RANGE, ids), conventions
        )
        bars_to_upsert = materialize(
            select_bars_to_upsert(incoming_bars, existing_bars)
        )
        marks_table.replace(
            nest_bars(select_marks(upsert_bars(existing_bars, bars_to_upsert)))
        )

        bars = flatten_bars(marks_table.read(), fetch_precedence())
        market_values = mark_to_market(
            holdings, bars, FxRates.from_bars(bars, conventions), as_of
        )
        market_values_table(batch_df.sparkSession, location).replace(market_values)

    return config.start(payloads, revalue_holdings)


def outages_table(spark: SparkSession, location: str) -> Table:
    """Return the output table of :func:`stream_feed_outages`."""
    return Table(spark, location, _OUTAGES_SCHEMA, Periods("recovered_at"))


def stream_feed_outages(
    payloads: DataFrame, config: StreamConfig, location: str
) -> StreamingQuery:
    """Maintain a table of feed outages: runs of consecutive failed daily fetches.

    A late-arriving response can extend, split or remove an outage, so all attempts and failure
    runs are stored, partitioned by month. A batch reads and rewrites only the months from its
    earliest attempt onward, or from the start of a run that a late attempt falls into.
    """

    def detect_outages(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        keys = ["requested_id"]
        new_attempts = materialize(
            fetch_attempts(decode_responses(batch_df, DAILY_RANGE))
        )
        attempts_table = Table(
            spark, f"{location}/attempts", _ATTEMPTS_SCHEMA, Periods("fetched_at")
        )
        attempts_table.append(new_attempts)
        earliest_attempts = materialize(
            new_attempts.groupBy(*keys).agg(F.min("fetched_at").alias("since"))
        )
        runs_table = outages_table(spark, f"{location}/runs")
        output_table = outages_table(spark, location)
        affected_partitions = _month_partitions_since(
            earliest_attempts, runs_table.partitions | output_table.partitions
        )

        existing_runs = materialize(
            join_lookup(runs_table.read(affected_partitions), earliest_attempts, keys)
        )
        since = col("since")
        is_unaffected = since.isNull() | (col("recovered_at") < since).eqNullSafe(True)
        needs_replay = col("last_failed_at") >= since
        runs_to_replay = existing_runs.filter(needs_replay).withColumn(
            "since", col("first_failed_at")
        )
        start_times = (
            union_by_name([earliest_attempts, runs_to_replay])
            .groupBy(*keys)
            .agg(F.min(since).alias("since"))
        )
        start_times = materialize(start_times)
        attempts = attempts_table.read(
            _month_partitions_since(start_times, attempts_table.partitions)
        )
        recent_attempts = join_lookup(
            attempts, start_times, keys, "semi", col("fetched_at") >= since
        )
        recomputed_runs = failure_runs(
            recent_attempts,
            under_way=existing_runs.filter(~is_unaffected & ~needs_replay),
        )
        runs_table.replace(
            union_by_name([existing_runs.filter(is_unaffected), recomputed_runs]),
            affected_partitions,
        )

        affected_partitions |= _month_partitions_since(
            earliest_attempts, runs_table.partitions
        )
        is_outage = col("failures") >= MIN_OUTAGE_FAILURES
        output_table.replace(
            runs_table.read(affected_partitions).filter(is_outage), affected_partitions
        )

    return config.start(payloads, detect_outages)


def _month_partitions_since(start_times: DataFrame, labels: set[str]) -> set[str]:
    """Return the partitions from the earliest ``since`` month onward, plus the undated one."""
    first_month = start_times.agg(month_number(F.min("since"))).first()[0]
    return {
        label
        for label in labels
        if label == UNDATED or (first_month and int(label) >= first_month)
    }
