"""Score trades by their deviation from the account's baseline behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    hour,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    to_date,
    transform,
    try_divide,
    weekday,
    when,
    zip_with,
)

from lotbook.analytics.fees import FeeSchedules
from lotbook.analytics.ledger_checks import with_market_close
from lotbook.functions.trades import is_priced_trade, zero_if_null
from lotbook.operators.skew import join_lookup
from lotbook.session import materialize

# Minimum spread of each feature, in natural-log units. Without this floor, a rounding difference
# would produce an extreme score for an account that always pays exactly the scheduled fee.
MIN_SPREADS = {"size": 0.25, "price": 0.02, "fee": 0.25}
# Trade count at which an account's statistics and the currency-level prior have equal weight.
PRIOR_TRADES = 20

_IQR_PER_SIGMA = 1.349
_CENT = 0.01
_HOURS_PER_SLOT = 3
_UNTIMED_SLOT = 24 // _HOURS_PER_SLOT
_DAY_SLOTS = _UNTIMED_SLOT + 1


def trade_anomaly_scores(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Score every priced buy and sell on size, price, fee and timing.

    Size is the trade value, price is relative to the market close, and fee is relative to the
    fitted schedule. Each score is an absolute robust z-score against the account's median in
    that currency, or null if the feature is missing. Trade timing and waived fees are scored on
    the same scale by their rarity for the account. ``anomaly_score`` is the L2 norm of the four
    scores, and ``main_reason`` names the largest.
    """
    features = materialize(_trade_features(ledger.filter(is_priced_trade()), bars))
    stats = struct(
        F.count("*").alias("trades"),
        count_if("is_waived").alias("waivers"),
        array(*(count_if(col("slot") == n) for n in range(2 * _DAY_SLOTS))).alias(
            "slots"
        ),
        *(
            percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
            for name in MIN_SPREADS
        ),
    )
    account_stats = features.groupBy("currency", "account").agg(stats.alias("own"))
    currency_stats = features.groupBy("currency").agg(stats.alias("peers"))
    profiles = join_lookup(account_stats, currency_stats, ["currency"]).select(
        "currency", "account", *_baseline_statistics(), *_rarity_scores()
    )
    scores = {
        name: F.abs(col(name) - col(f"usual_{name}")) / col(f"spread_{name}")
        for name in MIN_SPREADS
    }
    scores["fee"] = when(col("is_waived"), col("waiver_score")).otherwise(scores["fee"])
    scores["timing"] = get("slot_scores", "slot")
    named_scores = [
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in scores.items()
    ]
    return join_lookup(features, profiles, ["currency", "account"]).select(
        "seq",
        "account",
        "ticker",
        "currency",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        sqrt(sum(zero_if_null(score) ** 2 for score in scores.values())).alias(
            "anomaly_score"
        ),
        greatest(*named_scores)["name"].alias("main_reason"),
    )


def _trade_features(trades: DataFrame, bars: DataFrame) -> DataFrame:
    schedules = FeeSchedules.fit(trades.filter(col("fees").isNotNull()))
    is_untimed = col("date") == to_date("date").cast("timestamp_ntz")
    time_slot = when(is_untimed, _UNTIMED_SLOT).otherwise(
        hour("date") / _HOURS_PER_SLOT
    )
    is_weekend = weekday("date") >= 5
    # asinh is a log-like transform that is also defined for zero and negative amounts.
    fee_residual = asinh(col("fees") / _CENT) - asinh(col("predicted_fees") / _CENT)
    return with_market_close(schedules.predict(trades), bars).select(
        "seq",
        "account",
        "ticker",
        "currency",
        (log("quantity") + log("price")).alias("size"),
        (log("price") - log("close")).alias("price"),
        when(col("fees") != 0, fee_residual).alias("fee"),
        (col("fees") == 0).alias("is_waived"),
        (time_slot.cast("int") + is_weekend.cast("int") * _DAY_SLOTS).alias("slot"),
    )


def _shrink_toward_peers(account_stat: Column, peer_stat: Column) -> Column:
    """Shrink an account statistic toward the currency-level prior, more so with fewer trades."""
    weight = col("own.trades") / (col("own.trades") + PRIOR_TRADES)
    return weight * coalesce(account_stat, peer_stat) + (1 - weight) * peer_stat


def _baseline_statistics() -> list[Column]:
    columns = []
    for name, min_spread in MIN_SPREADS.items():
        q1, median, q3 = (
            _shrink_toward_peers(
                col("own")[name][quartile], col("peers")[name][quartile]
            )
            for quartile in range(3)
        )
        spread = greatest((q3 - q1) / _IQR_PER_SIGMA, lit(min_spread))
        columns += [median.alias(f"usual_{name}"), spread.alias(f"spread_{name}")]
    return columns


def _rarity_scores() -> list[Column]:
    """Return rarity scores for each time slot and for a waived fee."""

    def smooth_frequency(count: Column, peer_count: Column) -> Column:
        return _shrink_toward_peers(
            count / col("own.trades"), peer_count / col("peers.trades")
        )

    slot_freqs = zip_with("own.slots", "peers.slots", smooth_frequency)
    waiver_freq = smooth_frequency(col("own.waivers"), col("peers.waivers"))
    return [
        transform(
            slot_freqs, lambda freq: _as_z_score(freq, array_max(slot_freqs))
        ).alias("slot_scores"),
        _as_z_score(waiver_freq, greatest(waiver_freq, 1 - waiver_freq)).alias(
            "waiver_score"
        ),
    ]


def _as_z_score(frequency: Column, max_frequency: Column) -> Column:
    """Return the z-score where the normal density is ``frequency / max_frequency`` of its peak."""
    return sqrt(2 * log(try_divide(max_frequency, frequency)))
