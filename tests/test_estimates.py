"""Test sketches, root finding, and graph and matrix algorithms against brute-force results."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from lotbook.analytics import activity, comovement
from lotbook.analytics.identity import security_identity_groups
from lotbook.analytics.performance import money_weighted_return
from lotbook.analytics.risk import market_returns
from lotbook.queries import markets, portfolio, trading
from lotbook.queries.check_sql import check_sql
from tests.support.build import (
    make_bar,
    make_flat_bars_df,
    make_df,
    make_trade,
    collect_sorted_tuples,
)
from tests.support.compare import run_sql

FIRST_DAY = date(2024, 10, 1)
LAST_DAY = date(2024, 12, 31)


def make_returns_df(spark, matrix):
    """Build a returns DataFrame with one series per row of ``matrix``, skipping NaN cells."""
    series_indices, day_offsets = np.nonzero(~np.isnan(matrix))
    columns = {
        "symbol": [f"S{index:04d}" for index in series_indices],
        "currency": "SGD",
        "day": [FIRST_DAY + timedelta(days=int(offset)) for offset in day_offsets],
        "return_qc": matrix[series_indices, day_offsets],
    }
    return spark.createDataFrame(pd.DataFrame(columns))


def load_sample_returns_matrix(snapshot, condition, min_days):
    """Load the sample's daily returns, excluding outliers, as a series-by-day matrix."""
    sql = f"FROM ({check_sql('daily_returns')}) WHERE abs(return_qc) < 0.3 AND {condition}"
    returns_pdf = run_sql(sql, snapshot).to_pandas()
    pivoted_pdf = returns_pdf.pivot(
        index=["symbol", "currency"], columns="day", values="return_qc"
    )
    return pivoted_pdf[pivoted_pdf.count(axis=1) >= min_days]


def find_similar_pairs(symbols, matrix):
    zero_filled = np.nan_to_num(matrix)
    unit_vectors = zero_filled / np.linalg.norm(zero_filled, axis=1, keepdims=True)
    similarities = np.triu(unit_vectors @ unit_vectors.T, k=1)
    return {
        (symbols[a], symbols[b]): similarities[a, b]
        for a, b in zip(*np.nonzero(similarities >= 0.9))
    }


def assert_high_pair_recall(result_df, expected):
    rows = result_df.collect()
    actual = {(row.symbol_a, row.symbol_b): row.similarity for row in rows}
    assert len(rows) == len(actual) >= 0.98 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_finds_similar_pairs_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(comovement, "BUCKET_SERIES", 8)
    monkeypatch.setattr(comovement, "TILE_SERIES", 16)
    rng = np.random.default_rng(7)
    cluster_ids = np.where(np.arange(450) < 150, 0, np.arange(450) // 3)
    matrix = rng.normal(0, 0.01, (150, 60))[cluster_ids] + rng.normal(
        0, 0.003, (450, 60)
    )
    matrix[rng.random(matrix.shape) < 0.01] = np.nan
    flat_series = np.zeros(60)
    short_series = np.where(np.arange(60) < 39, matrix[0], np.nan)
    returns_df = make_returns_df(spark, np.vstack([matrix, flat_series, short_series]))
    expected = find_similar_pairs([f"S{index:04d}" for index in range(450)], matrix)
    assert_high_pair_recall(
        comovement.find_similar_securities(returns_df, FIRST_DAY, LAST_DAY), expected
    )


def test_finds_similar_pairs_in_sample_data(spark, snapshot):
    returns_pdf = load_sample_returns_matrix(
        snapshot, "day BETWEEN '2024-10-01' AND '2024-12-31'", 40
    )
    expected = find_similar_pairs(
        returns_pdf.index.get_level_values("symbol"), returns_pdf.to_numpy()
    )
    assert_high_pair_recall(markets.similar_securities(spark, snapshot), expected)


def test_leading_factor_matches_svd(spark, snapshot):
    returns_pdf = load_sample_returns_matrix(
        snapshot, "year(day) = 2024 AND symbol NOT LIKE '%/SGD'", 30
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        returns_pdf.fillna(0).to_numpy(), full_matrices=False
    )
    actual = (
        markets.leading_return_factor(spark, snapshot)
        .orderBy("symbol", "currency")
        .toPandas()
    )
    assert list(actual.days) == list(returns_pdf.count(axis=1))
    np.testing.assert_allclose(
        actual.loading,
        left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum()),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_leading_factor_ignores_extreme_returns_and_short_series(spark):
    factor = np.append(np.tile([0.01, -0.02], 15), [np.nan, np.nan])
    matrix = np.outer([3, -4, 1], factor)
    matrix[0, -2:], matrix[2, 0] = [0.3, -0.9], np.nan
    result_df = comovement.leading_return_factor(
        make_returns_df(spark, matrix), FIRST_DAY, LAST_DAY
    )
    rows = collect_sorted_tuples(result_df, "days", "loading", "explained_share")
    np.testing.assert_allclose(rows, [(30, -0.6, 1), (30, 0.8, 1)])


def test_flat_prices_have_no_leading_factor(spark):
    returns_df = make_returns_df(spark, np.zeros((1, 40)))
    result_df = comovement.leading_return_factor(returns_df, FIRST_DAY, LAST_DAY)
    assert collect_sorted_tuples(result_df, "days", "loading", "explained_share") == [
        (40, None, None)
    ]


def test_market_return_is_exact_median(spark, any_blocks):
    matrix = np.random.default_rng(3).integers(-5, 5, (41, 3)) / 100
    matrix[:1, 1] = matrix[4:, 2] = np.nan
    medians = collect_sorted_tuples(
        market_returns(make_returns_df(spark, matrix)), "day", "market"
    )
    assert [median for _, median in medians] == list(
        np.nanmedian(matrix[:, :2], axis=0)
    )


def test_irr_matches_hand_calculated_cases(spark):
    rows = [
        make_trade(1, "Buy", 10, 10, ticker="DOUBLES"),
        make_trade(1, "Buy", 10, 10, ticker="HALVES"),
        make_trade(366, "Sell", 10, 5, ticker="HALVES"),
        make_trade(366 - 365 * 400, "Buy", 1, 1, ticker="ANCIENT"),
        make_trade(366, "Sell", 1, 1.01**400, ticker="ANCIENT"),
        make_trade(1, "Buy", 10, 10, ticker="UNPRICED"),
        make_trade(5, "Buy", 1, 1, ticker="ONE DAY"),
        make_trade(5, "Sell", 1, 2, ticker="ONE DAY"),
        make_trade(5, "Buy", None, ticker="NO FLOWS", currency=None),
    ]
    bars_df = make_flat_bars_df(spark, [make_bar(300, 20, "DOUBLES")])
    result_df = money_weighted_return(make_df(spark, "ledger", rows), bars_df, LAST_DAY)
    irr_by_ticker = dict(collect_sorted_tuples(result_df, "ticker", "irr"))
    assert [
        irr_by_ticker.pop(ticker) for ticker in ("UNPRICED", "ONE DAY", "NO FLOWS")
    ] == [None] * 3
    assert irr_by_ticker == pytest.approx(
        {"DOUBLES": 1, "HALVES": -0.5, "ANCIENT": 0.01}, abs=1e-7
    )


def test_irr_solves_cash_flow_equation_on_sample_data(spark, snapshot):
    sql = f"FROM ({check_sql('trades')}) WHERE date < '2025-01-01'"
    trades_pdf = run_sql(sql, snapshot).to_pandas().fillna({"currency": ""})
    trades_pdf["years"] = (
        pd.Timestamp(LAST_DAY) - trades_pdf.date.dt.normalize()
    ).dt.days / 365
    holdings = trades_pdf.groupby(["ticker", "currency"])
    result = portfolio.money_weighted_return(spark, snapshot).collect()
    assert len(result) == len(holdings)
    for row in result:
        cash_flows = holdings.get_group((row.ticker, row.currency or ""))
        rates = np.array([-0.99, 10, (row.irr or 0) - 1e-6, (row.irr or 0) + 1e-6])
        net_future_values = (
            row.market_value_qc
            + (1 + rates[:, None]) ** cash_flows.years.values @ cash_flows.cash.values
        )
        assert row.ledger_rows == len(cash_flows)
        assert (row.irr is not None) == (
            net_future_values[0] * net_future_values[1] < 0
        )
        assert row.irr is None or net_future_values[2] * net_future_values[3] <= 0


def test_identity_groups_resolve_long_transitive_chains(spark, any_blocks):
    linked_tickers = [
        f"T{number:03d}" for number in np.random.default_rng(5).permutation(200)
    ]
    rows = [
        make_trade(
            index + offset, "Buy", 1, ticker=ticker, security_name=f"N{index + offset}"
        )
        for index, ticker in enumerate(linked_tickers)
        for offset in (0, 1)
    ]
    rows += [make_trade(1, "Div", 1, ticker="t000", security_name="n0")] * 2
    groups_df = security_identity_groups(make_df(spark, "ledger", rows))
    assert collect_sorted_tuples(groups_df, *groups_df.columns) == [
        *((ticker, "T000", 200, 201, "N200") for ticker in sorted(linked_tickers)),
        ("t000", "t000", 1, 1, "n0"),
    ]


def test_trade_size_quantiles_are_within_rank_error_bound(spark, snapshot):
    sql = """SELECT date_trunc('month', date)::DATE AS month, currency,
                    list_sort(list(quantity * price)) AS sizes
             FROM ledger WHERE type IN ('Buy', 'Sell') AND quantity > 0 AND price > 0
             GROUP BY ALL"""
    sizes_by_group = {
        (g["month"], g["currency"]): g["sizes"]
        for g in run_sql(sql, snapshot).to_pylist()
    }
    for row in trading.trade_size_quantiles(spark, snapshot).collect():
        sizes = sizes_by_group.pop((row.month, row.currency))
        assert row.trades == len(sizes)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = np.quantile(
                sizes, [quantile - 0.001, quantile + 0.001], method="inverted_cdf"
            )
            assert low <= estimate <= high
    assert not sizes_by_group


def test_trade_size_quantiles_count_only_priced_trades(spark):
    rows = [make_trade(5, "Sell", size, currency=None) for size in range(1, 101)]
    excluded_trades = [("Div", 999), ("Buy", None), ("Buy", -9, -9)]
    rows += [make_trade(5, *fields, currency=None) for fields in excluded_trades]
    rows += [make_trade(32, "Buy", 2, 3)] * 2
    result_df = activity.trade_size_quantiles(make_df(spark, "ledger", rows))
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (date(2024, 1, 1), None, 100, 50, 90, 99),
        (date(2024, 2, 1), "SGD", 2, 6, 6, 6),
    ]


def test_rolling_counts_cover_exactly_thirty_days(spark):
    rows = [
        make_trade(1, "Buy", 1, ticker="OLD"),
        make_trade(2, "Div", 1),
        make_trade(31.9, "Sell", None),
    ]
    rows += [
        make_trade(30, "Buy", 1, account=account) for account in (None, None, "", "X")
    ]
    result_df = activity.rolling_active_counts(make_df(spark, "ledger", rows))
    assert collect_sorted_tuples(result_df, "day", "trades", "tickers", "holdings") == [
        (date(2024, 1, 1), 1, 1, 1),
        (date(2024, 1, 30), 5, 2, 4),
        (date(2024, 1, 31), 5, 1, 3),
    ]


def test_rolling_counts_are_within_five_percent(spark, snapshot):
    sql = """WITH t AS (SELECT *, date::DATE AS day FROM ledger WHERE type IN ('Buy', 'Sell'))
             SELECT d.day, count(*) AS trades, count(DISTINCT ticker) AS tickers,
                    count(DISTINCT (account, ticker)) AS holdings
             FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day BETWEEN d.day - 29 AND d.day
             GROUP BY d.day ORDER BY d.day"""
    expected = run_sql(sql, snapshot)
    actual = trading.rolling_active_counts(spark, snapshot).toArrow().sort_by("day")
    for column in ("day", "trades"):
        assert actual[column].to_pylist() == expected[column].to_pylist()
    for column in ("tickers", "holdings"):
        np.testing.assert_allclose(actual[column], expected[column], rtol=0.05)
