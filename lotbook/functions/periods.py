"""Label rows by calendar period and build period filters that support predicate pushdown."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when, year

UNDATED = "undated"


def month_number(time_col: Column | str) -> Column:
    """Return the month as a YYYYMM integer, e.g. 202412."""
    return year(time_col) * 100 + F.month(time_col)


@dataclass(frozen=True)
class Periods:
    """Calendar periods of a ``time`` column: yearly before ``monthly_from``, then monthly."""

    time: str
    monthly_from: int = 0

    @property
    def label(self) -> Column:
        """The row's period label: ``202412``, ``2023``, or ``UNDATED`` for a null timestamp."""
        month = month_number(self.time)
        period = when(month >= self.monthly_from, month).otherwise(year(self.time))
        return coalesce(period.cast("string"), lit(UNDATED))

    def label_of(self, month: int | None) -> str:
        """Return the period label for a YYYYMM month."""
        if month is None:
            return UNDATED
        return str(month if month >= self.monthly_from else month // 100)

    def among(self, df: DataFrame) -> set[str]:
        """Collect the distinct period labels in ``df``."""
        months = df.select(month_number(self.time)).distinct().collect()
        return {self.label_of(month) for (month,) in months}

    def select(self, labels: Collection[str]) -> Column:
        """Build a filter for the given periods from range predicates on the time column."""
        bounds = [self._months(int(label)) for label in labels if label != UNDATED]
        starts = {start for start, _ in bounds}
        ends = {end for _, end in bounds}
        range_predicates = [
            f"({self.time} >= {_midnight(start)} AND {self.time} < {_midnight(end)})"
            for start, end in zip(sorted(starts - ends), sorted(ends - starts))
        ]
        null_predicate = f"{self.time} IS NULL" if UNDATED in labels else "false"
        return expr(" OR ".join([null_predicate, *range_predicates]))

    def _months(self, period: int) -> tuple[int, int]:
        """Return the period's start month (inclusive) and end month (exclusive) as YYYYMM."""
        if period >= self.monthly_from:
            return period, period + (1 if period % 100 < 12 else 89)
        return period * 100 + 1, min(period * 100 + 101, max(self.monthly_from, 1))


def _midnight(month: int) -> str:
    return f"make_timestamp_ntz({month // 100}, {month % 100}, 1, 0, 0, 0)"
