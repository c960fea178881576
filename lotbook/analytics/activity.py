"""Trading activity reports by session, trade size, period and ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from lotbook.functions.clock import to_hhmm, period_start, is_in_session
from lotbook.functions.trades import (
    BUY,
    SELL,
    clean_value,
    is_priced_trade,
    is_type,
    zero_if_null,
)

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Distinct counts are exact up to 2**14, and have a standard error of 0.8% above that.
HLL_LG_CONFIG_K = 14


def trades_by_session(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate trade count, value and fees by exchange, currency and trading session."""
    # Pre-aggregate by minute of day so heavily traded tickers do not skew the join.
    by_minute = (
        ledger.filter(is_type(BUY, SELL))
        .groupBy(
            col("ticker").alias("requested_id"),
            "currency",
            to_hhmm("date").alias("clock"),
            (col("date") == to_date("date").cast("timestamp_ntz")).alias("untimed"),
        )
        .agg(
            count("*").alias("trades"),
            F.sum(clean_value()).alias("value_qc"),
            F.sum(zero_if_null("fees")).alias("fees"),
        )
    )

    def is_during(period: str) -> Column:
        return is_in_session(col("clock"), col(f"{period}_start"), col(f"{period}_end"))

    session = (
        when(col("reg_start").isNull(), "unknown")
        .when(col("untimed"), "untimed")
        .when(is_during("reg"), "regular")
        .when(is_during("pre"), "pre")
        .when(is_during("post"), "post")
        .otherwise("closed")
    )
    return (
        by_minute.join(sessions, "requested_id", "left")
        .groupBy("exchange_name", "currency", session.alias("session"))
        .agg(*(F.sum(name).alias(name) for name in ("trades", "value_qc", "fees")))
    )


def trade_size_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trade value per month and currency."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        clean_value(), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        ledger.filter(is_priced_trade())
        .groupBy(period_start("date", "month").alias("month"), "currency")
        .agg(
            count("*").alias("trades"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def rolling_active_counts(ledger: DataFrame, window_days: int = 30) -> DataFrame:
    """Count trades and approximate distinct tickers and holdings over each day's trailing window.

    Builds theta sketches once per day and merges them per window, so each trade is read only once.
    """
    key_hashes = {
        "tickers": xxhash64("ticker"),
        "holdings": xxhash64(col("account").isNull(), "account", "ticker"),
    }
    daily_sketches = (
        ledger.filter(is_type(BUY, SELL))
        .groupBy(to_date("date").alias("traded"))
        .agg(
            count("*").alias("trades"),
            *(
                theta_sketch_agg(expr, HLL_LG_CONFIG_K).alias(name)
                for name, expr in key_hashes.items()
            ),
        )
    )
    window_ends = sequence("traded", date_add("traded", window_days - 1))
    return (
        daily_sketches.withColumn("day", explode(window_ends))
        .groupBy("day")
        .agg(
            F.max("traded").alias("last_traded"),
            F.sum("trades").alias("trades"),
            *(
                theta_sketch_estimate(theta_union_agg(name, HLL_LG_CONFIG_K)).alias(
                    name
                )
                for name in key_hashes
            ),
        )
        .filter(col("last_traded") == col("day"))
        .drop("last_traded")
    )


def most_traded_tickers(ledger: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return tickers that account for at least ``min_percent`` of a quarter's trades.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    ticker_counts = (
        ledger.filter(is_type(BUY, SELL) & col("date").isNotNull())
        .groupBy(period_start("date", "quarter").alias("quarter"), "ticker")
        .agg(count("*").alias("trades"))
    )
    quarter_totals = ticker_counts.groupBy("quarter").agg(
        F.sum("trades").alias("quarter_trades")
    )
    # Safe to broadcast: there is only one row per calendar quarter.
    return ticker_counts.join(broadcast(quarter_totals), "quarter").filter(
        col("trades") * 100 >= col("quarter_trades") * min_percent
    )
