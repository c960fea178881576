"""Tests for FX rates, ledger enrichment and valuation using a small hand-calculated portfolio."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date
from lotbook.analytics.performance import month_end_positions
from lotbook.analytics.prices import trailing_range
from lotbook.conventions import Conventions
from lotbook.operators.bars import latest_prices, lookback_bars
from lotbook.operators.cost_basis import COST_METHODS
from lotbook.operators.enrichment import enrich_ledger
from lotbook.operators.fx import FxRates, daily_fx, join_trade_fx_rates
from lotbook.operators.valuation import HOLDING_KEYS, open_positions, value_positions
from tests.support.build import (
    make_bar,
    collect_column,
    day,
    make_flat_bars_df,
    make_df,
    make_trade,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows

AS_OF = date(2024, 1, 10)
USD_CLOSES = {2: 1.25, 3: 1.5, 5: 1.375, 8: None, 9: 1.25, 10: 1.5, 11: 9.0}
BARS = [
    *(
        make_bar(day_number, close, "USD/SGD")
        for day_number, close in USD_CLOSES.items()
    ),
    make_bar(2, 0.125, "HKD/SGD"),
    make_bar(9, 0.25, "HKD/SGD"),
    make_bar(10, 95, "AAA", "USD"),
    make_bar(11, 1, "AAA", "USD"),
    make_bar(10, 55, "CCC", "HKD"),
]
LEDGER = [
    make_trade(2, "Buy", 10, 100, 2, "AAA", "USD"),
    make_trade(3, "Buy", 30, 120, 4, "AAA", "USD"),
    make_trade(6, "Sell", 20, 130, 3, "AAA", "USD"),
    make_trade(8, "Div", 20, 0.5, 1, "AAA", "USD"),
    make_trade(9, "Sell", 20, 110, 3, "AAA", "USD"),
    make_trade(10.75, "Buy", 8, 90, 1, "AAA", "USD"),
    make_trade(4, "Buy", 100, 2, 1, "BBB", "SGD"),
    make_trade(2, "Buy", 10, 40, 2, "CCC", "HKD"),
    make_trade(9, "Sell", 10, 50, 2, "CCC", "HKD"),
]
# Expected metrics for AAA, BBB and CCC as (quote currency, reporting currency) amounts.
POSITIONS = {
    "cum_cost": [(721, 1081.5), (201, 201), (0, 0)],
    "cashflow": [(-522, -1407.75), (-201, -201), (96, 74.25)],
    "investment": [(5327, 7740), (201, 201), (402, 50.25)],
    "divestment": [(4806, 6332.875), (0, 0), (502, 125.5)],
    "income": [(11, 15.125), (0, 0), (0, 0)],
    "market_value": [(760, 1140), (0, 0), (0, 0)],
    "total_pnl": [(238, -267.75), (-201, -201), (96, 74.25)],
    "unrealised_pnl": [(39, 58.5), (-201, -201), (0, 0)],
    "realised_pnl": [(188, -341.375), (0, 0), (96, 74.25)],
}


@pytest.fixture(scope="module")
def bars(spark):
    return make_flat_bars_df(spark, BARS)


@pytest.fixture(scope="module")
def ledger(spark):
    return make_df(spark, "ledger", LEDGER)


@pytest.fixture(scope="module")
def rates(bars):
    return FxRates.from_bars(bars)


def test_enrich_ledger(ledger, rates):
    enriched_columns = enrich_ledger(ledger, rates).orderBy("seq").toArrow().to_pydict()
    assert enriched_columns["to_sgd"] == [
        1.25,
        1.5,
        1.375,
        1.375,
        1.25,
        1.5,
        1,
        0.125,
        0.25,
    ]
    assert enriched_columns["cum_quantity"] == [10, 40, 20, 20, 0, 8, 100, 10, 0]
    assert enriched_columns["lagged_cum_quantity"] == [
        None,
        10,
        40,
        20,
        20,
        0,
        None,
        None,
        10,
    ]
    assert enriched_columns["cashflow_qc"] == [
        -1002,
        -3604,
        2597,
        11,
        2197,
        -721,
        -201,
        -402,
        498,
    ]
    assert enriched_columns["cum_cost_gc"] == [
        1252.5,
        6658.5,
        3333.5,
        3333.5,
        0,
        1081.5,
        201,
        50.25,
        0,
    ]


@pytest.mark.parametrize("method", COST_METHODS)
def test_value_positions(spark, bars, method):
    ledger_df = make_df(
        spark, "ledger", [*LEDGER, make_trade(11, "Sell", 8, 1, 1, "AAA", "USD")]
    )
    positions_df = value_positions(ledger_df, bars, AS_OF, method)
    rows = positions_df.orderBy("ticker").collect()
    for metric, expected in POSITIONS.items():
        assert [
            (row[f"{metric}_qc"], row[f"{metric}_gc"]) for row in rows
        ] == expected, metric
    assert [(row.fees, row.fees_gc) for row in rows] == [(14, 19.25), (1, 1), (4, 0.75)]
    assert {row.valuation_date for row in rows} == {"2024-01-10"}
    open_holdings = collect_sorted_tuples(
        open_positions(positions_df), "ticker", "quantity_signed"
    )
    assert open_holdings == [("AAA", 8), ("BBB", 100)]


def test_value_positions_edge_cases(spark, bars):
    rows = [
        make_trade(2, "Split", 10, 1, 0, "UNKNOWN"),
        make_trade(2, "Buy", 1, 5, 0, "EURO", "EUR"),
        make_trade(1, "Div", 1, 5, 0, "EARLY", "USD"),
        make_trade(2, "Buy", 1, 5, 0, "EARLY", "USD"),
        make_trade(2, "Buy", 1, 5, 0, "AAA", None),
    ]
    positions_df = value_positions(make_df(spark, "ledger", rows), bars, AS_OF)
    by_ticker = {row.ticker: row for row in positions_df.collect()}
    assert (by_ticker["UNKNOWN"].income_qc, by_ticker["UNKNOWN"].realised_pnl_qc) == (
        0,
        10,
    )
    assert (by_ticker["EURO"].total_pnl_qc, by_ticker["EURO"].total_pnl_gc) == (
        -5,
        None,
    )
    assert (by_ticker["EARLY"].cum_cost_gc, by_ticker["EARLY"].investment_gc) == (
        6.25,
        None,
    )
    assert (by_ticker["AAA"].latest_px, by_ticker["AAA"].latest_px_date) == (0, None)


def test_renamed_security_double_counts_cost_unless_keys_exclude_name(spark, bars):
    rows = [
        make_trade(1, "Buy", 10, security_name="Old"),
        make_trade(2, "Buy", 10, security_name="New"),
    ]
    ledger_df = make_df(spark, "ledger", rows)
    assert collect_sorted_tuples(
        value_positions(ledger_df, bars, AS_OF), "cum_cost_qc"
    ) == [(10,), (20,)]
    merged_df = value_positions(ledger_df, bars, AS_OF, position_keys=HOLDING_KEYS)
    assert collect_sorted_tuples(merged_df, "cum_cost_qc") == [(20,)]


def test_position_keys_must_include_cost_keys(ledger, bars):
    with pytest.raises(ValueError, match="must include account"):
        value_positions(ledger, bars, AS_OF, cost_keys=["account", "ticker"])


def test_partial_month_ends_on_valuation_date(ledger, bars, rates):
    monthly_df = month_end_positions(ledger, bars, rates, AS_OF)
    assert collect_sorted_tuples(monthly_df, "month_end") == [(AS_OF,)] * 3
    positions_df = monthly_df.drop("month_end")
    assert_same_rows(
        positions_df, value_positions(ledger, bars, AS_OF).select(*positions_df.columns)
    )


def test_daily_rates_forward_fill_from_before_first_trade(spark, rates):
    daily_rates_df = daily_fx(
        make_df(spark, "ledger", [make_trade(7.5, "Buy", 1)]), rates, AS_OF
    )
    usd_rates_df = daily_rates_df.filter("price_currency = 'USD'")
    assert collect_column(usd_rates_df, "to_sgd", by="date") == [
        1.375,
        1.375,
        1.25,
        1.5,
    ]
    assert daily_fx(
        make_df(spark, "ledger", [make_trade(11, "Buy", 1)]), rates, AS_OF
    ).isEmpty()


def test_cross_rates(spark):
    quotes = [
        make_bar(2, 1.25, "USD/SGD"),
        make_bar(3, 0, "USD/SGD"),
        make_bar(1, 0.25, "HKD/SGD"),
    ]
    bars = make_flat_bars_df(spark, quotes)
    cases = [(1, "USD"), (1, "HKD"), (2, "HKD"), (2, "SGD"), (3, "SGD"), (2, "usd")]
    ledger_df = make_df(
        spark,
        "ledger",
        [
            make_trade(day_number, "Buy", 1, currency=currency)
            for day_number, currency in cases
        ],
    )
    joined_df = join_trade_fx_rates(
        ledger_df, FxRates.from_bars(bars).reported_in("USD")
    )
    assert collect_column(joined_df, "to_sgd") == [1, None, 0.2, 0.8, None, None]


def test_custom_home_currency(spark):
    gbp_conventions = Conventions("GBP", "Europe/London", {"GBP=X": "USD/GBP"})
    rates = FxRates.from_bars(
        make_flat_bars_df(spark, [*BARS, make_bar(1, 0.75, "USD/GBP")]), gbp_conventions
    )
    rows = [
        make_trade(5, "Buy", 1, currency=currency) for currency in ("GBP", "USD", "SGD")
    ]
    assert collect_column(
        join_trade_fx_rates(make_df(spark, "ledger", rows), rates), "to_sgd"
    ) == [1, 0.75, None]


def test_latest_price_uses_last_bar_of_latest_day_even_if_null(spark):
    bars = make_flat_bars_df(
        spark, [make_bar(2, 10), make_bar(3, 11), make_bar(3, None), make_bar(1, 12)]
    )
    assert collect_sorted_tuples(
        latest_prices(bars, AS_OF), "latest_px_date", "latest_px"
    ) == [(day(3), None)]


@pytest.mark.parametrize("days", [1, 7, 364])
def test_trailing_range_matches_sliding_window(spark, days):
    epoch_day = (col("id") / 2 - 500).cast("int")
    closes_df = (
        spark.range(2000)
        .select(
            (col("id") % 2).alias("symbol"), date_from_unix_date(epoch_day).alias("day")
        )
        .distinct()
        .withColumns({"currency": lit("USD"), "close": F.hash("symbol", "day") / 1000})
        .filter(F.hash("close") % 3 != 0)
    )
    sliding_window = (
        Window.partitionBy("symbol").orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    expected_columns = {
        "high": F.max("close").over(sliding_window),
        "low": F.min("close").over(sliding_window),
    }
    actual_df = trailing_range(closes_df, days)
    assert sorted(actual_df.collect()) == sorted(
        closes_df.withColumns(expected_columns).collect()
    )


def test_rejects_malformed_lookback(bars):
    with pytest.raises(ValueError, match="look-back"):
        lookback_bars(bars, "0d", AS_OF)
