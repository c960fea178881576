"""Forecast volatility, and cluster securities by price range and trading volume."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    explode,
    lead,
    lit,
    log,
    median,
    sequence,
    when,
)

from lotbook.analytics.prices import daily_quotes
from lotbook.functions.clock import period_start
from lotbook.operators.bars import SERIES
from lotbook.session import materialize

MIN_MONTH_RETURNS = 10
MIN_CLASS_BARS = 20
# Blend weights are multiples of 1 / BLEND_STEPS.
BLEND_STEPS = 10


def volatility_forecast(returns: DataFrame, month: date) -> DataFrame:
    """Forecast each series' median absolute daily return in the month that starts on ``month``.

    The forecast is a weighted average of the series' previous month, its rolling mean over up to
    twelve months, and the mean across all series (also returned as ``baseline_move``). The weights
    minimise the mean absolute error over all earlier months.
    """
    monthly_volatility = (
        returns.groupBy(*SERIES, period_start("day", "month").alias("month"))
        .agg(
            median(F.abs("return_qc")).alias("last_move"),
            count("return_qc").alias("days"),
        )
        .filter(col("days") >= MIN_MONTH_RETURNS)
    )
    by_month = Window.partitionBy(*SERIES).orderBy("month")
    target_month = add_months("month", 1)
    has_next_month = lead("month").over(by_month) == target_month
    samples = materialize(
        monthly_volatility.select(
            *SERIES,
            target_month.alias("target_month"),
            "last_move",
            avg("last_move").over(by_month.rowsBetween(-11, 0)).alias("usual_move"),
            when(has_next_month, lead("last_move").over(by_month)).alias("actual_move"),
        )
    )
    # The baseline has one row per calendar month, so it is small enough to broadcast.
    baseline = samples.groupBy("target_month").agg(
        avg("last_move").alias("baseline_move")
    )
    samples = samples.join(broadcast(baseline), "target_month")
    recent_weight, rolling_weight = _fit_blend_weights(
        samples.filter(col("target_month") < month).dropna()
    )
    predicted = _blend(lit(recent_weight), lit(rolling_weight)).alias("predicted_move")
    return samples.filter(col("target_month") == month).select(
        *SERIES, "last_move", "actual_move", predicted, "baseline_move"
    )


def security_clusters(bars: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster series with k-means on their standardised mean log range and mean log volume."""
    high, low = col("high"), col("low")
    is_traded = (low > 0) & (high > low) & (col("volume") > 0)
    features = materialize(
        daily_quotes(bars.dropna(subset=list(SERIES)).filter(is_traded))
        .groupBy(*SERIES)
        .agg(
            avg(log((high - low) / low)).alias("log_range"),
            avg(log("volume")).alias("log_volume"),
            count("*").alias("bars"),
        )
        .filter(col("bars") >= MIN_CLASS_BARS)
        .drop("bars")
    )
    if features.isEmpty():
        return features.withColumn("cluster", lit(0))
    assembler = VectorAssembler(inputCols=["log_range", "log_volume"], outputCol="raw")
    assembled = assembler.transform(features)
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features").fit(
        assembled
    )
    scaled = scaler.transform(assembled)
    model = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=100, tol=1e-2, seed=0
    ).fit(scaled)
    return model.transform(scaled).select(*features.columns, "cluster")


def _blend(recent_weight: Column, rolling_weight: Column) -> Column:
    baseline_weight = BLEND_STEPS - recent_weight - rolling_weight
    return (
        recent_weight * col("last_move")
        + rolling_weight * col("usual_move")
        + baseline_weight * col("baseline_move")
    ) / BLEND_STEPS


def _fit_blend_weights(history: DataFrame) -> tuple[int, int]:
    """Grid-search the ``last_move`` and ``usual_move`` weights, in units of ``1 / BLEND_STEPS``.

    If ``history`` is empty, all weight goes to ``usual_move``.
    """
    error = F.abs(_blend(col("recent"), col("usual")) - col("actual_move"))
    best = (
        history.withColumn("recent", explode(sequence(lit(0), lit(BLEND_STEPS))))
        .withColumn("usual", explode(sequence(lit(0), BLEND_STEPS - col("recent"))))
        .groupBy("recent", "usual")
        .agg(F.round(avg(error), 12).alias("error"))
        .orderBy("error", "recent", "usual")
        .first()
    )
    return (best.recent, best.usual) if best else (0, BLEND_STEPS)
