"""Forward-fill sparse rows across calendar days or months.

The input has at most one row per key and period, so the number of periods bounds the size of
each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_sub, explode, lead, least

from lotbook.functions.clock import calendar_days, calendar_months


def forward_fill_days(
    df: DataFrame, keys: Sequence[str], end_date: Column
) -> DataFrame:
    """Forward-fill each row by ``day`` until the key's next row, but not past ``end_date``.

    The original day is preserved as ``source_day``.
    """
    days = calendar_days(col("day"), col("_until"))
    return _forward_fill(
        df.withColumn("source_day", col("day")), keys, "day", end_date, days
    )


def forward_fill_months(
    df: DataFrame, keys: Sequence[str], end_date: Column
) -> DataFrame:
    """Forward-fill each row by ``month`` until the key's next row, but not past ``end_date``."""
    return _forward_fill(
        df, keys, "month", end_date, calendar_months(col("month"), col("_until"))
    )


def _forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    end_date: Column,
    periods: Column,
) -> DataFrame:
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    intervals = df.withColumn("_until", least(date_sub(next_period, 1), end_date))
    return intervals.withColumn(period_col, explode(periods)).drop("_until")
