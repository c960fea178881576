"""Tests for the ML models, evaluated on held-out rows and synthetic cases."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc

from lotbook.analytics.anomalies import trade_anomaly_scores
from lotbook.analytics.fees import fee_model
from lotbook.analytics.prices import local_currency_returns
from lotbook.analytics.volatility import security_clusters, volatility_forecast
from lotbook.queries import markets
from lotbook.queries.check_sql import check_sql
from tests.support.build import (
    make_bar,
    collect_column,
    make_flat_bars_df,
    make_df,
    make_trade,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows, run_sql

OCTOBER = date(2024, 10, 1)
DECEMBER = date(2024, 12, 1)


def test_fee_model_learns_schedules_and_falls_back_without_training_data(spark):
    training_trades = [
        make_trade(
            1, "Buy", value, fees=max(2, rate * value) if rate else 0, account=account
        )
        for account, rate in (("A", 0.001), ("A", 0.001), (None, 0.003), ("FREE", 0))
        for value in range(100, 10_000, 100)
    ]
    cases = [
        (50, "A"),
        (50_000, "A"),
        (50_000, None),
        (50_000, "FREE"),
        (50_000, "UNSEEN"),
    ]
    scoring_trades = [
        make_trade(300, "Sell", value, fees=1e6, account=account)
        for value, account in cases
    ]
    scoring_trades.append(make_trade(1, "Buy", 50, fees=None, currency=None))
    predictions_df = fee_model(
        make_df(spark, "ledger", training_trades + scoring_trades), OCTOBER
    )
    assert collect_column(predictions_df, "predicted_fees") == pytest.approx(
        [2, 50, 150, 0, 50, 2]
    )
    untrained_predictions_df = fee_model(
        make_df(spark, "ledger", scoring_trades), OCTOBER
    )
    assert collect_column(untrained_predictions_df, "predicted_fees") == [0] * len(
        scoring_trades
    )


def test_forecast_preserves_constant_volatility(spark):
    series_specs = {
        "CALM": (0.01, 245, 366),
        "WILD": (0.05, 245, 340),
        "NEW": (0.02, 330, 366),
    }
    rows = [
        make_bar(day_num, (1 + daily_return) ** day_num, symbol)
        for symbol, (daily_return, first_day, last_day) in series_specs.items()
        for day_num in range(first_day, last_day + 1)
    ]
    rows += [
        make_bar(320, None, "CALM"),
        make_bar(321, 0, "CALM"),
        make_bar(322, 5, "CALM", currency=None),
    ]
    forecast_df = volatility_forecast(
        local_currency_returns(make_flat_bars_df(spark, rows)), DECEMBER
    )
    assert collect_column(forecast_df, "symbol", "symbol") == ["CALM", "WILD"]
    assert collect_column(forecast_df, "predicted_move", "symbol") == pytest.approx(
        [0.01, 0.05]
    )
    assert collect_column(forecast_df, "actual_move", "symbol") == [
        pytest.approx(0.01),
        None,
    ]


def test_clusters_converge_with_low_inertia(spark, snapshot):
    clusters = markets.security_clusters(spark, snapshot).toArrow()
    sql = f"""SELECT symbol, currency, avg(ln((high - low) / low)) AS log_range,
                     avg(ln(volume)) AS log_volume
              FROM (FROM ({check_sql("stored_bars")})
                    WHERE year(timestamp) = 2024 AND low > 0 AND high > low AND volume > 0
                      AND symbol || currency IS NOT NULL
                    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, currency, timestamp))
              GROUP BY ALL HAVING count(*) >= 20"""
    assert_same_rows(clusters.drop_columns("cluster"), run_sql(sql, snapshot))

    features = np.column_stack([clusters["log_range"], clusters["log_volume"]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = clusters["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_identical_securities_share_one_cluster(spark):
    rows = [
        make_bar(day_num, 1, symbol, high=2, low=1, volume=5)
        for symbol in "AB"
        for day_num in range(1, 21)
    ]
    assert collect_sorted_tuples(
        security_clusters(make_flat_bars_df(spark, rows)), "cluster"
    ) == [(0,), (0,)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(1)

    def make_random_trade(account, size, hour=10, price=50.0, fee_multiplier=1):
        quantity = size * math.exp(rng.gauss(0, 0.2))
        price = price * rng.uniform(0.99, 1.01)
        day_num = 7 * rng.randrange(8) + rng.randint(1, 5) + hour / 24
        fees = quantity * price / 1000 * fee_multiplier
        return make_trade(day_num, "Buy", quantity, price, fees, account=account)

    anomalies = {
        "size": make_random_trade("SMALL", 10_000),
        "price": make_random_trade("SMALL", 1, price=500.0),
        "fee": make_random_trade(None, 10_000, fee_multiplier=20),
        "timing": make_random_trade(None, 10_000, hour=3),
    }
    incomplete_trade = make_trade(
        3, "Sell", 1, 1, None, ticker="UNQUOTED", currency=None, account="ONCE"
    )
    normal_trades = [
        make_random_trade(*profile) for profile in [("SMALL", 10), (None, 10_000)] * 400
    ]
    normal_trades += [
        make_random_trade("SMALL", 10, fee_multiplier=0) for _ in range(40)
    ]
    ledger_df = make_df(
        spark,
        "ledger",
        [
            *anomalies.values(),
            incomplete_trade,
            *normal_trades,
            make_trade(1, "Div", 1),
        ],
    )
    bars_df = make_flat_bars_df(
        spark, [make_bar(day_num, 50.0) for day_num in range(60)]
    )
    scores = (
        trade_anomaly_scores(ledger_df, bars_df)
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert len(scores) == len(anomalies) + 1 + len(normal_trades)
    assert all(math.isfinite(row.anomaly_score) for row in scores)
    assert sorted((row.seq, row.main_reason) for row in scores[:4]) == list(
        enumerate(anomalies, 1)
    )
