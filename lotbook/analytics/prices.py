"""Returns and statistics of price series.

Bars are first reduced to one per series and day, so window sizes are bounded by the number of days.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from lotbook.functions.clock import period_start
from lotbook.operators.bars import SERIES, closes_by_series
from lotbook.operators.fx import FxRates
from lotbook.operators.timeline import cumulative_frame
from lotbook.schemas import QUOTE_SCHEMA

TRADING_DAYS_PER_YEAR = 252


def local_currency_returns(bars: DataFrame) -> DataFrame:
    """Return daily closes with ``return_qc`` since the previous close, regardless of date gaps."""
    return closes_by_series(bars).withColumn("return_qc", _change("close"))


def daily_returns(bars: DataFrame, rates: FxRates) -> DataFrame:
    """Compute the close and return per series and day, in the quote and reporting currencies."""
    converted = rates.attach(closes_by_series(bars), col("day")).select(
        *SERIES, "day", "close", (col("close") * col("to_sgd")).alias("close_gc")
    )
    return converted.withColumns(
        {
            "return_qc": _change("close"),
            "return_gc": _change("close_gc"),
            "gap_days": datediff("day", lag("day").over(_by_day())),
        }
    )


def rolling_price_statistics(bars: DataFrame) -> DataFrame:
    """Compute the 20-bar moving average and annualised volatility, and the 52-week high and low."""
    window_20 = _by_day().rowsBetween(-19, 0)
    row_number = F.row_number().over(_by_day())
    volatility = stddev_samp("return_qc").over(window_20) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    stats = local_currency_returns(bars).select(
        *SERIES,
        "day",
        "close",
        when(row_number >= 20, avg("close").over(window_20)).alias("mean_close_20"),
        when(row_number > 20, volatility).alias("volatility_20"),
    )
    return trailing_range(stats, 52 * 7).withColumnsRenamed(
        {"high": "high_52w", "low": "low_52w"}
    )


def trailing_range(closes: DataFrame, window_days: int) -> DataFrame:
    """Add the rolling ``high`` and ``low`` close over the ``window_days`` ending on each row's day.

    Spark would rescan a sliding frame for every row. Instead, split the calendar into blocks of
    ``window_days``, so each frame is a suffix of one block plus a prefix of the next (van Herk,
    1992). Each close is copied into the next block, and two running windows compute the suffix and
    prefix extrema.
    """
    epoch_day = unix_date("day")
    is_copy = col("_is_copy")
    by_block = Window.partitionBy(
        *SERIES, floor(epoch_day / window_days) + is_copy.cast("int")
    )
    suffix_window = cumulative_frame(
        by_block.orderBy(pmod(epoch_day, window_days).desc(), is_copy)
    )
    prefix_window = cumulative_frame(by_block.orderBy("day"))
    copied_close = when(is_copy, col("close"))
    suffix_extrema = {
        "high": F.max(copied_close).over(suffix_window),
        "low": F.min(copied_close).over(suffix_window),
    }
    frame_extrema = {
        "high": greatest("high", F.max("close").over(prefix_window)),
        "low": least("low", F.min("close").over(prefix_window)),
    }
    duplicated = closes.withColumn("_is_copy", explode(lit([False, True])))
    return (
        duplicated.withColumns(suffix_extrema)
        .filter(~is_copy)
        .withColumns(frame_extrema)
        .drop("_is_copy")
    )


def daily_quotes(bars: DataFrame) -> DataFrame:
    """Return OHLCV values from the highest-precedence bar per series and ``day``, keeping nulls."""
    return bars.groupBy(*SERIES, to_date("timestamp").alias("day")).agg(
        *(max_by(name, "precedence").alias(name) for name in QUOTE_SCHEMA.names)
    )


def resample_bars(
    bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to longer periods, ignoring null values."""
    periods = array(
        *(
            struct(
                lit(grain).alias("grain"),
                period_start("day", grain).alias("period_start"),
            )
            for grain in grains
        )
    )

    def day_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), col("day"))

    # Repartition by series: the first shuffle spreads days across partitions, so partial
    # aggregation by period would barely reduce the data.
    return (
        daily_quotes(bars)
        .repartition(*SERIES)
        .select("*", inline(periods))
        .groupBy("grain", *SERIES, "period_start")
        .agg(
            min_by("open", day_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", day_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("days"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery dates."""
    # Negate the day so that ties on close resolve to the earliest date.
    candidate = struct("close", (-unix_date("day")).alias("seniority"), "day")
    peaks = closes_by_series(bars).withColumn(
        "peak", F.max(candidate).over(cumulative_frame(_by_day()))
    )
    drawdown = struct((col("close") / col("peak.close")).alias("ratio"), "day", "peak")
    troughs = peaks.withColumn(
        "trough", F.min(drawdown).over(Window.partitionBy(*SERIES))
    )
    is_recovered = (col("day") > col("trough.day")) & (
        col("close") >= col("trough.peak.close")
    )
    dates = {
        "peak_day": col("trough.peak.day"),
        "trough_day": col("trough.day"),
        "recovery_day": when(is_recovered, col("day")),
    }
    return troughs.groupBy(*SERIES).agg(
        (1 - F.min("trough.ratio")).alias("max_drawdown"),
        *(
            F.min(when(col("trough.ratio") < 1, day)).alias(name)
            for name, day in dates.items()
        ),
    )


def _by_day() -> WindowSpec:
    return Window.partitionBy(*SERIES).orderBy("day")


def _change(price_column: str) -> Column:
    return try_divide(price_column, lag(price_column).over(_by_day())) - 1
