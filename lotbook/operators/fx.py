"""Derive daily exchange rates by forward-filling the last known close of each FX pair."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.functions.clock import calendar_days
from lotbook.functions.symbols import base_currency
from lotbook.operators.bars import is_fx
from lotbook.operators.relational import join_null_safe
from lotbook.operators.skew import get_broadcast_threshold, salted_join
from lotbook.session import materialize

# Maximum number of days a quote is forward-filled. Later days fall back to a range join.
FORWARD_FILL_DAYS = 32
_DAILY_RATE_BYTES = 64


@dataclass(frozen=True)
class FxRates:
    """Exchange rates into the reporting currency, looked up by currency and day.

    ``quotes`` has one row per configured pair and quoted day, regardless of price store size.
    Quotes are materialized and sized once. If they fit within the broadcast threshold, as decades
    of quotes do, joining rates never shuffles the input rows.
    """

    quotes: DataFrame
    conventions: Conventions
    reporting_currency: str

    @classmethod
    def from_bars(
        cls, bars: DataFrame, conventions: Conventions = SINGAPORE
    ) -> "FxRates":
        """Build rates from flattened bars, using each pair's last non-null close per day."""
        quotes = (
            bars.filter(is_fx(conventions) & col("close").isNotNull())
            .groupBy(
                base_currency("symbol").alias("base"), to_date("timestamp").alias("day")
            )
            .agg(max_by("close", "precedence").alias("rate"))
            .withColumn(
                "next_day", lead("day").over(Window.partitionBy("base").orderBy("day"))
            )
        )
        return cls(quotes, conventions, conventions.home_currency)

    def reported_in(self, currency: str) -> "FxRates":
        """Return a copy that converts to ``currency`` using cross rates from the same quotes."""
        return replace(self, reporting_currency=currency)

    def load(self) -> DataFrame:
        """Eagerly materialize and return the quotes, which are otherwise loaded on first use."""
        return self._spread_quotes[0]

    def attach(self, df: DataFrame, day: Column | date) -> DataFrame:
        """Add ``to_sgd``, the rate for each row's ``currency`` on ``day``, and its ``rate_day``.

        The rate is null if the currency has no FX pair or ``day`` precedes the pair's first quote.
        """
        currency = col("currency")
        joined = self._look_up(df, currency, day, "_own")
        rate = col("_own.rate")
        if self.reporting_currency != self.conventions.home_currency:
            joined = self._look_up(
                joined, lit(self.reporting_currency), day, "_reporting"
            )
            rate = when(currency == self.reporting_currency, 1.0).otherwise(
                try_divide(rate, col("_reporting.rate"))
            )
        rate_day = col("_own.day").alias("rate_day")
        return joined.select(*df.columns, rate.alias("to_sgd"), rate_day)

    @cached_property
    def _spread_quotes(self) -> tuple[DataFrame, bool]:
        """Quotes with their forward-fill ``days``, and whether they can be broadcast once exploded."""
        end_date = least(
            date_sub("next_day", 1), date_add("day", FORWARD_FILL_DAYS - 1)
        )
        days = when(col("next_day").isNotNull(), calendar_days(col("day"), end_date))
        quotes = materialize(self.quotes.withColumn("days", days))
        num_daily_rows = quotes.agg(F.sum(array_size("days"))).first()[0] or 0
        return quotes, num_daily_rows * _DAILY_RATE_BYTES <= get_broadcast_threshold(
            quotes.sparkSession
        )

    def _look_up(
        self, df: DataFrame, currency: Column, day: Column | date, output_col: str
    ) -> DataFrame:
        """Add the effective home-currency quote as a struct of ``rate`` and ``day``."""
        join_quotes = (
            self._join_one_day if isinstance(day, date) else self._join_own_days
        )
        identity_quote = struct(
            lit(1.0).alias("rate"), lit(None).cast("date").alias("day")
        )
        joined, quote = join_quotes(df, currency, lit(day))
        effective_quote = when(
            currency == self.conventions.home_currency, identity_quote
        ).otherwise(quote)
        return joined.select(*df.columns, effective_quote.alias(output_col))

    def _join_one_day(
        self, df: DataFrame, currency: Column, day: Column
    ) -> tuple[DataFrame, Column]:
        """Join a fixed day's quotes (at most one per pair); return the result and quote column."""
        quotes = self.load().filter(_is_effective_on(col("day"), col("next_day"), day))
        lookup = quotes.select("base", struct("rate", "day")).toDF(
            "_fx_base", "_fx_quote"
        )
        joined = df.join(broadcast(lookup), currency == col("_fx_base"), "left")
        return joined, col("_fx_quote")

    def _join_own_days(
        self, df: DataFrame, currency: Column, day: Column
    ) -> tuple[DataFrame, Column]:
        """Join quotes as of each row's day; return the result and quote column.

        Forward-filling quotes turns the as-of join into an equi-join. Only unmatched rows fall back
        to a range join against the few long-lived quotes, such as each pair's latest.
        """
        quotes, can_broadcast = self._spread_quotes

        def left_join(
            left: DataFrame, right: DataFrame, keys: list[str], condition=None
        ) -> DataFrame:
            if can_broadcast:
                return join_null_safe(left, broadcast(right), keys, "left", condition)
            return salted_join(left, right, keys, "left", condition)

        base = col("base").alias("_fx_base")
        valid_to = col("next_day")
        quote = struct("rate", "day")
        daily_quotes = quotes.select(
            base, explode("days").alias("_fx_day"), quote.alias("_fx_daily")
        )
        range_quotes = quotes.filter(
            valid_to.isNull() | (datediff(valid_to, "day") > FORWARD_FILL_DAYS)
        ).select(base, quote.alias("_fx_lasting"), valid_to.alias("_fx_end"))
        keyed = df.withColumns({"_fx_base": currency, "_fx_day": day})
        joined = left_join(keyed, daily_quotes, ["_fx_base", "_fx_day"])
        fallback_keyed = joined.withColumn(
            "_fx_base", when(col("_fx_daily").isNull(), currency)
        )
        in_range = _is_effective_on(col("_fx_lasting.day"), col("_fx_end"), day)
        return left_join(
            fallback_keyed, range_quotes, ["_fx_base"], in_range
        ), coalesce("_fx_daily", "_fx_lasting")


def _is_effective_on(valid_from: Column, valid_to: Column, day: Column) -> Column:
    """Check whether ``day`` is in ``[valid_from, valid_to)``. A null ``valid_to`` is open-ended."""
    return (day >= valid_from) & ~(day >= valid_to).eqNullSafe(True)


def join_trade_fx_rates(ledger: DataFrame, rates: FxRates) -> DataFrame:
    """Join each ledger row to the FX rate for its trade date, ignoring the time of day."""
    return rates.attach(ledger, to_date("date"))


def ledger_date_bounds(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the ledger's ``first_day`` and the valuation date as ``last_day``."""
    return ledger.agg(
        to_date(F.min("date")).alias("first_day"), lit(as_of).alias("last_day")
    )


def build_currency_calendar(
    bounds: DataFrame, conventions: Conventions = SINGAPORE
) -> DataFrame:
    """Return one row per day within ``bounds`` for each FX pair's base currency."""
    days = bounds.select(
        explode(calendar_days(col("first_day"), col("last_day"))).alias("date")
    )
    currencies = array(
        *(base_currency(lit(pair)) for pair in conventions.fx_symbols.values())
    )
    return days.withColumn("currency", explode(currencies))


def daily_fx(ledger: DataFrame, rates: FxRates, as_of: date) -> DataFrame:
    """Return forward-filled daily rates from the first trade through the valuation date."""
    calendar = build_currency_calendar(
        ledger_date_bounds(ledger, as_of), rates.conventions
    )
    return rates.attach(calendar, col("date")).select(
        "date", col("currency").alias("price_currency"), "to_sgd"
    )


def latest_fx(rates: FxRates, as_of: date) -> DataFrame:
    """Return the rate effective on ``as_of`` and its ``rate_day`` for each FX pair's currency."""
    day = lit(as_of)
    bounds = rates.quotes.sparkSession.range(1).withColumns(
        {"first_day": day, "last_day": day}
    )
    return rates.attach(
        build_currency_calendar(bounds, rates.conventions), col("date")
    ).drop("date")
