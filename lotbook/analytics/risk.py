"""Exposure, concentration and market risk of the holdings."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from lotbook.functions.aggregates import correlation, has_multiple_values
from lotbook.functions.trades import zero_if_null
from lotbook.operators.bars import SERIES
from lotbook.operators.relational import join_null_safe
from lotbook.operators.skew import join_lookup
from lotbook.operators.timeline import running_row_number, running, cumulative_frame
from lotbook.operators.valuation import HOLDING_KEYS
from lotbook.session import materialize, estimate_task_count

MIN_COMMON_DAYS = 30
MIN_MARKET_SERIES = 5


def exposure_rollup(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Roll up market value and weight by currency, exchange and instrument type, with subtotals."""
    dimensions = ("currency", "exchange_name", "instrument_type")
    listings = (
        securities.groupBy(col("sec_id").alias("ticker"))
        .agg(min_by(struct(*dimensions[1:]), "sec_ik").alias("listing"))
        .select("ticker", "listing.*")
    )
    exposures = materialize(
        join_null_safe(holdings, listings, ["ticker"], "left")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            count("*").alias("positions"),
            count_if(col("market_value_gc").isNull()).alias("unrated"),
            zero_if_null(F.sum("market_value_gc")).alias("market_value_gc"),
        )
    )
    grand_total = exposures.filter(col("level") == 0).select("market_value_gc").scalar()
    weight = try_divide("market_value_gc", grand_total).alias("weight")
    return exposures.select(
        "level", *dimensions, "positions", "unrated", "market_value_gc", weight
    )


def top_holdings_by_account(holdings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each account's ``top_n`` largest long holdings.

    Weights and concentration (Herfindahl index) are based on all of the account's long holdings.
    """
    value = col("market_value_gc")
    long_holdings = materialize(
        holdings.filter(value > 0).select("account", *HOLDING_KEYS, value)
    )
    account_totals = long_holdings.groupBy("account").agg(
        F.sum(value).alias("whole"), F.sum(value * value).alias("squares")
    )
    # Spark also applies the rank limit before the shuffle, so a large account does not cause skew.
    by_value = Window.partitionBy("account").orderBy(value.desc(), *HOLDING_KEYS)
    top_holdings = (
        long_holdings.withColumn("rank", row_number().over(by_value))
        .filter(col("rank") <= top_n)
        .withColumn("value_to_rank", F.sum(value).over(cumulative_frame(by_value)))
    )
    total_value = col("whole")
    return join_null_safe(top_holdings, account_totals, ["account"]).select(
        "account",
        "rank",
        *HOLDING_KEYS,
        value,
        (value / total_value).alias("weight"),
        (col("value_to_rank") / total_value).alias("cum_weight"),
        (col("squares") / total_value / total_value).alias("concentration"),
    )


def historical_value_at_risk(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each account's one-day 99% value at risk (VaR) and expected shortfall.

    Uses historical simulation, with each day in ``returns`` as one scenario.
    """
    value = col("market_value_gc")
    exposures = materialize(
        holdings.filter(value != 0).select("account", *HOLDING_KEYS, value)
    )
    # A series or an account has at most one entry per scenario day, so the arrays are bounded.
    scenarios = materialize(
        _holding_returns(returns)
        .groupBy(*HOLDING_KEYS)
        .agg(collect_list(struct("day", "return_gc")).alias("moves"))
    )
    num_days = scenarios.select(explode("moves.day")).distinct().count()
    holding_scenarios = join_lookup(exposures, scenarios, HOLDING_KEYS, "inner")
    if (
        num_tasks := estimate_task_count(
            exposures.sparkSession, exposures.count() * num_days
        )
    ) > 1:
        # Each task keeps a partial sum per account and day. Range partitioning limits the number
        # of accounts per task while still spreading a very large account across tasks.
        holding_scenarios = holding_scenarios.repartitionByRange(
            num_tasks, "account", *HOLDING_KEYS
        )
    scenario_pnl = (
        holding_scenarios.select("account", value, inline("moves"))
        .groupBy("account", "day")
        .agg(F.sum(value * col("return_gc")).alias("profit"))
        .groupBy("account")
        .agg(collect_list("profit").alias("profits"))
    )
    profits = coalesce("profits", array())
    zero_padding = array_repeat(lit(0.0), num_days - size(profits))
    tail_pnl = F.slice(
        sort_array(concat(profits, zero_padding)), 1, math.ceil(num_days / 100)
    )
    account_totals = exposures.groupBy("account").agg(
        F.sum(value).alias("market_value_gc")
    )
    tail_sum = aggregate("worst", lit(0.0), lambda acc, pnl: acc + pnl)
    return (
        join_null_safe(account_totals, scenario_pnl, ["account"], "left")
        .filter(lit(num_days > 0))
        .withColumn("worst", tail_pnl)
        .select(
            "account",
            value,
            (0.0 - array_max("worst")).alias("var_99_gc"),
            (0.0 - tail_sum / size("worst")).alias("shortfall_99_gc"),
        )
    )


def holding_correlations(
    holdings: DataFrame, returns: DataFrame, top_n: int = 100
) -> DataFrame:
    """Compute pairwise correlations of daily returns for the ``top_n`` largest holdings."""
    top_holdings = materialize(
        holdings.filter(col("market_value_gc") > 0)
        .orderBy(desc("market_value_gc"), *HOLDING_KEYS)
        .limit(top_n)
        .select(
            *HOLDING_KEYS,
            row_number().over(Window.orderBy(*HOLDING_KEYS)).alias("slot"),
        )
    )
    # All DataFrames below are bounded in size by ``top_n`` and the number of days.
    top_returns = _holding_returns(returns).join(
        broadcast(top_holdings), list(HOLDING_KEYS)
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in (*HOLDING_KEYS, "slot", "return_gc")}
        )

    later_slots = explode(sequence(col("slot_a") + 1, lit(top_n + 1)))
    pairs = (
        add_suffix(top_holdings, "a")
        .withColumn("slot_b", later_slots)
        .join(add_suffix(top_holdings, "b"), "slot_b")
    )
    pair_stats = (
        add_suffix(top_returns, "a")
        .join(broadcast(pairs.select("slot_a", "slot_b")), "slot_a")
        .join(broadcast(add_suffix(top_returns, "b")), ["slot_b", "day"])
        .groupBy("slot_a", "slot_b")
        .agg(
            count("*").alias("days"),
            correlation("return_gc_a", "return_gc_b").alias("value"),
        )
    )
    return pairs.join(pair_stats, ["slot_a", "slot_b"], "left").select(
        *(f"{name}_{suffix}" for suffix in "ab" for name in HOLDING_KEYS),
        zero_if_null("days").alias("common_days"),
        when(col("days") >= MIN_COMMON_DAYS, col("value")).alias("correlation"),
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute each day's exact median return by ranking, so that no task holds a whole day."""
    daily_counts = (
        returns.groupBy("day").count().filter(col("count") >= MIN_MARKET_SERIES)
    )
    ranked = running(
        returns, ["day"], ["return_qc", *SERIES], rank=running_row_number()
    )
    return (
        ranked.join(broadcast(daily_counts), "day")
        .filter(F.abs(2 * col("rank") - col("count") - 1) <= 1)
        .groupBy("day")
        .agg(avg("return_qc").alias("market"))
    )


def security_beta(returns: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each series' returns on the median return of all series."""
    valid_returns = materialize(returns.select(*SERIES, "day", "return_qc").dropna())
    slope = try_divide(covar_pop("return_qc", "market"), var_pop("market"))
    beta = when(has_multiple_values("market"), slope)
    # Market returns have one row per calendar day, so they are small enough to broadcast.
    return (
        valid_returns.join(broadcast(market_returns(valid_returns)), "day")
        .groupBy(*SERIES)
        .agg(
            count("*").alias("days"),
            beta.alias("beta"),
            (avg("return_qc") - beta * avg("market")).alias("alpha"),
            (correlation("return_qc", "market") ** 2).alias("r_squared"),
        )
        .filter(col("days") >= MIN_COMMON_DAYS)
    )


def _holding_returns(returns: DataFrame) -> DataFrame:
    valid_returns = returns.filter(col("return_gc").isNotNull())
    return valid_returns.select(
        col("symbol").alias("ticker"), "currency", "day", "return_gc"
    )
