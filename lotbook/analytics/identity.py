"""Entity resolution: group tickers that have shared a name and are likely the same security."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, max_by, struct

from lotbook.functions.trades import TRADE_ORDER
from lotbook.operators.graph import find_connected_components
from lotbook.operators.skew import salted_join
from lotbook.session import materialize


def security_identity_groups(ledger: DataFrame) -> DataFrame:
    """Return each ticker with its group's smallest ticker, size and most recently traded name."""
    ticker_names = materialize(
        ledger.groupBy("ticker", "security_name").agg(
            F.max(struct(*TRADE_ORDER)).alias("last")
        )
    )
    # Linking to each name's smallest ticker gives the same components as linking every pair.
    min_tickers = ticker_names.groupBy("security_name").agg(
        F.min("ticker").alias("smaller")
    )
    edges = salted_join(ticker_names, min_tickers, ["security_name"]).select(
        col("ticker").alias("larger"), "smaller"
    )
    roots = find_connected_components(edges).select(
        col("larger").alias("ticker"), "smaller"
    )
    members = salted_join(ticker_names, roots, ["ticker"]).withColumn(
        "group_ticker", coalesce("smaller", "ticker")
    )
    groups = members.groupBy("group_ticker").agg(
        count_distinct("ticker").alias("group_tickers"),
        count_distinct("security_name").alias("group_names"),
        max_by("security_name", "last").alias("current_name"),
    )
    tickers = materialize(members.select("ticker", "group_ticker").distinct())
    return salted_join(tickers, groups, ["group_ticker"]).select(
        "ticker", *groups.columns
    )
