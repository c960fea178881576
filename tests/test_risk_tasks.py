"""Value at risk is partitioned so that each task aggregates only a few accounts."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, when

from lotbook.analytics.risk import historical_value_at_risk
from lotbook.session import TASK_ROWS
from tests.support.compare import assert_same_rows


def test_large_holdings_input_is_range_partitioned_by_account_before_returns_join(
    spark, settings, capsys
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    security_cols = [
        (col("id") % 50).cast("string").alias("ticker"),
        lit("SGD").alias("currency"),
    ]
    holdings_df = spark.range(25 * num_partitions).select(
        when(col("id") >= 50, floor(col("id") / 5)).cast("string").alias("account"),
        *security_cols,
        (col("id") + 1.0).alias("market_value_gc"),
    )
    returns_df = spark.range(50 * 20).select(
        *security_cols,
        date_from_unix_date(floor(col("id") / 50).cast("int")).alias("day"),
        (F.hash("id") % 100 / 1000).alias("return_gc"),
    )
    returns_df = returns_df.withColumnRenamed("ticker", "symbol")
    expected = historical_value_at_risk(holdings_df, returns_df).toArrow()

    settings({TASK_ROWS: str(25 * 20)})
    actual_df = historical_value_at_risk(holdings_df, returns_df)
    actual_df.explain()
    (exchange,) = (
        line for line in capsys.readouterr().out.splitlines() if "rangepart" in line
    )
    assert (
        "rangepartitioning(account#" in exchange and f" {num_partitions})" in exchange
    )
    assert_same_rows(actual_df, expected)
