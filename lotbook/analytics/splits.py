"""Detect stock splits and compute split-adjusted trades and prices.

The ledger and the price store keep unadjusted prices, so a split appears as a level shift. A crash
does too, so a shift alone is only a *candidate*. A split is *confirmed* by a corporate action
notice that the stored prices do not contradict, or by a refetched full history. The quote service
split-adjusts that history, so stored price divided by adjusted price shows a persistent shift by a
simple ratio.

A split ratio is always a pair of integers. Trades are matched in a base unit small enough that one
share, at any point in the security's history, is a whole number of units. Only the results are
converted to current shares.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    lit,
    log,
    nullif,
    rint,
    struct,
    to_date,
    when,
)

from lotbook.analytics.gains import LotReport, open_lots
from lotbook.functions.clock import is_on_or_before
from lotbook.functions.trades import zero_if_null, pairs, share_price, shares
from lotbook.operators.bars import SERIES, daily_closes, distinct_symbols
from lotbook.operators.fx import FxRates
from lotbook.operators.relational import (
    join_null_safe,
    get_latest_per_key,
    union_by_name,
)
from lotbook.operators.skew import join_lookup
from lotbook.operators.valuation import (
    POSITION_KEYS,
    PROFIT_COLUMNS,
    quantity_held,
    value_positions,
)
from lotbook.session import materialize

# Allowed deviation of a shift from its split ratio. Raw prices also include that day's market move.
HISTORY_TOLERANCE, PRICE_TOLERANCE = 0.02, 0.12
# A shift must persist for this many closes on either side, or it is treated as a mistyped price.
MIN_PERSISTENT_CLOSES = 2

_SPLIT_COLUMNS = ("symbol", "day", "new_shares", "old_shares")


def detect_splits(
    bars: DataFrame, histories: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return the split ratio and ``confirmed`` flag per symbol and first post-split ``day``.

    The ``evidence`` is ``notice`` or ``full_history`` for a confirmed split, and ``price_step`` or
    ``contradicted_notice`` for a candidate that needs manual review.
    """
    stored_closes = materialize(daily_closes(bars))
    notices = materialize(_validate_split_notices(actions, stored_closes))
    adjusted_closes = daily_closes(histories).withColumnRenamed("close", "fresh")
    price_ratios = materialize(
        stored_closes.join(adjusted_closes, [*SERIES, "day"]).select(
            *SERIES, "day", (col("close") / col("fresh")).alias("level")
        )
    )
    history_ranges = price_ratios.groupBy(*SERIES).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    in_history_range = (col("day") > col("first")) & (col("day") <= col("last"))
    price_shifts = _detect_level_shifts(
        stored_closes.withColumnRenamed("close", "level"), PRICE_TOLERANCE, halves=False
    )
    shifts_by_evidence = {
        "full_history": _detect_level_shifts(
            price_ratios, HISTORY_TOLERANCE, halves=True
        ),
        "price_step": join_null_safe(
            price_shifts, history_ranges, SERIES, "anti", in_history_range
        ),
    }
    shifts = union_by_name(
        df.withColumn("evidence", lit(name)) for name, df in shifts_by_evidence.items()
    )

    notice_dates = notices.filter("evidence = 'notice'").select(
        "symbol", col("day").alias("noticed")
    )
    matches_notice = (col("noticed") > col("earlier_day")) & (
        col("noticed") <= col("day")
    )
    unmatched_shifts = join_lookup(
        shifts, notice_dates, ["symbol"], "anti", matches_notice
    )
    splits = union_by_name(
        df.select(*_SPLIT_COLUMNS, "evidence") for df in (notices, unmatched_shifts)
    )
    classified = splits.withColumn(
        "confirmed", col("evidence").isin("notice", "full_history")
    )
    return get_latest_per_key(
        classified, _SPLIT_COLUMNS[:2], ["confirmed", "evidence", *_SPLIT_COLUMNS[2:]]
    )


class SplitAdjuster:
    """Applies the confirmed splits from :func:`detect_splits` that took effect by ``as_of``."""

    def __init__(self, splits: DataFrame, as_of: date):
        effective_splits = splits.filter(col("confirmed") & (col("day") <= as_of))
        self.as_of = as_of
        self._splits = materialize(
            effective_splits.groupBy("symbol").agg(
                collect_list(struct(*_SPLIT_COLUMNS[1:])).alias("splits")
            )
        )

    def prices(self, bars: DataFrame) -> DataFrame:
        """Return split-adjusted bars with ``split_factor``, the current shares per original share."""
        units = _units_per_share("timestamp")
        factor = col("split_factor")
        adjusted_columns = {
            name: col(name) / factor for name in ("open", "high", "low", "close")
        }
        adjusted_columns["volume"] = when(factor == 1, col("volume")).otherwise(
            rint(col("volume") * factor).try_cast("long")
        )
        with_factor = self._join(bars, "symbol").withColumn(
            "split_factor", units / _current_units_per_share()
        )
        return with_factor.withColumns(adjusted_columns).drop("splits")

    def positions(
        self, ledger: DataFrame, bars: DataFrame, rates: FxRates
    ) -> DataFrame:
        """Value positions in split-adjusted shares, and include the originally booked quantity."""
        positions = value_positions(
            *self._in_units(ledger, bars), self.as_of, rates=rates
        )
        booked = (
            ledger.filter(is_on_or_before("date", self.as_of))
            .groupBy(*POSITION_KEYS)
            .agg(quantity_held().cast("double").alias("booked_quantity"))
        )
        return self._join(
            join_null_safe(positions, booked, POSITION_KEYS), "ticker"
        ).select(
            *POSITION_KEYS,
            zero_if_null(array_size("splits")).cast("long").alias("splits"),
            array_max("splits.day").alias("last_split_day"),
            "booked_quantity",
            (col("quantity_signed") / _current_units_per_share()).alias(
                "quantity_signed"
            ),
            (col("latest_px") * _current_units_per_share()).alias("latest_px"),
            *pairs("cum_cost", "market_value"),
            *PROFIT_COLUMNS,
        )

    def lots(self, ledger: DataFrame, bars: DataFrame, rates: FxRates) -> LotReport:
        """Return the open lots in split-adjusted shares."""
        lots, oversold = open_lots(*self._in_units(ledger, bars), rates, self.as_of)
        remaining = col("remaining_quantity") / _current_units_per_share()
        adjusted_lots = self._join(lots, "ticker").withColumn(
            "remaining_quantity", remaining
        )
        return LotReport(adjusted_lots.drop("splits"), oversold)

    def _in_units(
        self, ledger: DataFrame, bars: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Convert trades and closes to base units, preserving each trade's value."""
        units = _units_per_share("date")
        nonzero_shares = nullif(shares().cast("double"), lit(0.0))
        trades = self._join(ledger, "ticker").withColumns(
            {
                "quantity": coalesce(nonzero_shares, "quantity") * units,
                "price": share_price() / units,
            }
        )
        close = col("close") / _units_per_share("timestamp")
        closes = self._join(bars, "symbol").withColumn("close", close)
        return trades.drop("splits"), closes.drop("splits")

    def _join(self, df: DataFrame, symbol_column: str) -> DataFrame:
        if symbol_column == "symbol":
            return join_lookup(df, self._splits, ["symbol"])
        return self._join(df.withColumn("symbol", col(symbol_column)), "symbol").drop(
            "symbol"
        )


def _units_per_share(time_column: str) -> Column:
    """Return the number of base units per share at ``time_column``.

    This is the product of ``new_shares`` for all later splits and ``old_shares`` for all others.
    """

    def apply_split(acc: Column, split: Column) -> Column:
        is_later = split["day"] > to_date(time_column)
        return acc * when(is_later, split["new_shares"]).otherwise(split["old_shares"])

    return coalesce(aggregate("splits", lit(1.0), apply_split), lit(1.0))


def _current_units_per_share() -> Column:
    product = aggregate(
        "splits.old_shares", lit(1.0), lambda acc, old_shares: acc * old_shares
    )
    return coalesce(product, lit(1.0))


def _validate_split_notices(actions: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the active split notices, flagging those that the stored prices contradict.

    A notice is contradicted if the price move across its effective date is closer to no change
    than to the split ratio.
    """
    new_shares = col("new_shares")
    old_shares = col("old_shares")
    dated_actions = actions.withColumn("day", to_date("effective_date")).dropna(
        subset=["symbol", "day"]
    )
    notices = materialize(
        get_latest_per_key(dated_actions, ["symbol", "day"], ["action_id"])
        .filter(
            (col("status") == "active")
            & (new_shares > 0)
            & (old_shares > 0)
            & (new_shares != old_shares)
        )
        .select(*_SPLIT_COLUMNS)
    )
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    price_changes = join_lookup(
        closes, distinct_symbols(notices), ["symbol"], "semi"
    ).select(
        "symbol",
        lag("day").over(by_day).alias("earlier_day"),
        col("day").alias("later_day"),
        log(lag("close").over(by_day) / col("close")).alias("fall"),
    )
    spans_split_day = (col("earlier_day") < col("day")) & (
        col("day") <= col("later_day")
    )
    contradicts_split = F.abs("fall") < F.abs(
        col("fall") - log(new_shares / old_shares)
    )
    evidence = when(bool_and(contradicts_split), "contradicted_notice").otherwise(
        "notice"
    )
    joined = join_null_safe(notices, price_changes, ["symbol"], "left", spans_split_day)
    return joined.groupBy(*_SPLIT_COLUMNS).agg(evidence.alias("evidence"))


def _detect_level_shifts(
    levels: DataFrame, tolerance: float, halves: bool
) -> DataFrame:
    """Find persistent shifts in ``level`` by an integer ratio, or a half-integer if ``halves``."""
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    level = col("level")
    ratios = [
        lag(level, offset + 1).over(by_day) / lead(level, offset).over(by_day)
        for offset in range(MIN_PERSISTENT_CLOSES)
    ]
    earlier_day = lag("day").over(by_day).alias("earlier_day")
    shifts = levels.select(*SERIES, "day", earlier_day, array(*ratios).alias("falls"))
    ratio = col("falls")[0]
    max_denominator = 2 if halves else 1
    rounded_ratio = rint(greatest(ratio, 1 / ratio) * max_denominator) / max_denominator
    denominator = when(rounded_ratio == rint(rounded_ratio), 1).otherwise(2)
    numerator = (rounded_ratio * denominator).try_cast("int")
    shifts = shifts.filter(rounded_ratio > 1).withColumns(
        {
            "new_shares": when(ratio > 1, numerator).otherwise(denominator),
            "old_shares": when(ratio > 1, denominator).otherwise(numerator),
        }
    )
    for offset in range(MIN_PERSISTENT_CLOSES):
        residual_ratio = col("falls")[offset] * col("old_shares") / col("new_shares")
        shifts = shifts.filter(F.abs(log(residual_ratio)) <= tolerance * (offset + 1))
    return shifts
