"""Fit broker fee schedules, modelled as a rate on trade value subject to a minimum fee."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from lotbook.functions.clock import midnight
from lotbook.functions.trades import clean_value, is_priced_trade
from lotbook.operators.skew import join_lookup
from lotbook.session import materialize

# The lowest fees cluster at the minimum fee, so a low quantile estimates it.
MINIMUM_QUANTILE = 0.02
MIN_ACCOUNT_TRADES = 3


@dataclass(frozen=True)
class FeeSchedules:
    """Fee model with a minimum fee per currency and a rate per currency and account.

    Both are estimated with quantiles for robustness to mistyped prices and waived fees. Unseen
    accounts fall back to currency-level estimates, and unseen currencies to overall estimates.
    """

    accounts: DataFrame
    currencies: DataFrame
    overall: dict[str, float]

    @classmethod
    def fit(cls, trades: DataFrame) -> "FeeSchedules":
        """Fit the schedules on priced trades with known fees."""
        fee = col("fees")
        min_fee = percentile_approx(when(fee > 0, fee), MINIMUM_QUANTILE).alias(
            "minimum"
        )
        currency_minimums = trades.groupBy("currency").agg(min_fee)
        # Exclude trades charged the minimum fee, since they carry no information about the rate.
        paid_rate = when(fee > col("minimum"), try_divide(fee, clean_value()))
        rollup_stats = materialize(
            join_lookup(trades, currency_minimums, ["currency"])
            .rollup("currency", "account")
            .agg(
                bit_count(grouping_id()).alias("rolled_up"),
                F.min("minimum").alias("minimum"),
                percentile_approx(paid_rate, 0.5, 1000).alias("rate"),
                count(paid_rate).alias("rated_trades"),
                avg((fee > 0).cast("int")).alias("charged_share"),
                avg(fee).alias("mean_fee"),
            )
        )
        param_cols = ("minimum", "rate", "charged_share", "mean_fee")
        level = col("rolled_up")
        account_rate = when(col("rated_trades") >= MIN_ACCOUNT_TRADES, col("rate"))
        overall = (
            rollup_stats.filter(level == 2).select(*param_cols).fillna(0.0).first()
        )
        return cls(
            accounts=rollup_stats.filter(level == 0)
            .withColumn("rate", account_rate)
            .select("currency", "account", struct(*param_cols).alias("_account")),
            currencies=rollup_stats.filter(level == 1).select(
                "currency", struct(*param_cols).alias("_currency")
            ),
            overall=overall.asDict() if overall else dict.fromkeys(param_cols, 0.0),
        )

    def predict(self, trades: DataFrame) -> DataFrame:
        """Add ``predicted_fees`` and ``baseline_fees`` (the mean fee for the currency)."""

        def get_param(name: str, *levels: str) -> Column:
            return coalesce(
                *(f"{level}.{name}" for level in levels), lit(self.overall[name])
            )

        scheduled_fee = greatest(
            get_param("minimum", "_currency"),
            get_param("rate", "_account", "_currency") * clean_value(),
        )
        is_charged = get_param("charged_share", "_account", "_currency") >= 0.5
        with_currency_params = join_lookup(trades, self.currencies, ["currency"])
        return join_lookup(
            with_currency_params, self.accounts, ["currency", "account"]
        ).select(
            *trades.columns,
            when(is_charged, scheduled_fee).otherwise(0.0).alias("predicted_fees"),
            get_param("mean_fee", "_currency").alias("baseline_fees"),
        )


def fee_model(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Predict fees for trades on or after ``cutoff``, and for earlier trades with null fees."""
    trades = ledger.filter(is_priced_trade())
    is_train = (col("date") < midnight(cutoff)) & col("fees").isNotNull()
    predictions = FeeSchedules.fit(trades.filter(is_train)).predict(
        trades.filter(~is_train)
    )
    value = clean_value().alias("value_qc")
    return predictions.select(
        "seq", "currency", value, "fees", "predicted_fees", "baseline_fees"
    )
