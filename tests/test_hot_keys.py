"""Test that splitting or salting hot keys reduces skew without changing results."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    nullif,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from lotbook.operators import skew
from lotbook.operators.relational import join_null_safe
from lotbook.operators.skew import MAX_BROADCAST_BYTES, MIN_BLOCK_ROWS, join_lookup
from lotbook.operators.timeline import (
    BLOCK,
    SPLIT,
    Timeline,
    running_min,
    running_row_number,
    previous_value,
    running,
    strict_running_sum,
    total,
)
from tests.support.compare import assert_same_rows


def make_skewed_df(spark, num_rows):
    """Build rows where a third share a null key and one time value, and the rest span 1,000 keys."""
    is_cold_key = col("id") % 3 > 0
    return spark.range(num_rows).select(
        "id",
        when(is_cold_key, pmod(F.hash("id"), lit(1000))).alias("key"),
        when(is_cold_key, col("id") % 7).otherwise(0).alias("time"),
        (F.hash("id", lit(1)) % 100).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_native_window_functions(spark, tiny_blocks, keys):
    df = make_skewed_df(spark, 3000)
    value = col("value")
    measures = {
        "n": running_row_number(),
        "sum": total(value),
        "low": running_min(value),
        "lag": previous_value(value),
    }
    window_functions = {
        "n": row_number(),
        "sum": F.sum(value),
        "low": F.min(value),
        "lag": lag(value),
    }
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = df.withColumns(
        {name: function.over(window) for name, function in window_functions.items()}
    )
    nullable_value = when(col("id") % 700 != 650, value)
    measures["strict"] = strict_running_sum(nullable_value)
    has_no_nulls = count(nullable_value).over(window) == col("n")
    expected_df = expected_df.withColumn("strict", when(has_no_nulls, col("sum")))
    assert_same_rows(running(df, keys, ["time", "id"], **measures), expected_df)


def test_hot_key_is_split_despite_identical_timestamps(spark, settings):
    settings({MIN_BLOCK_ROWS: "3000"})
    df = make_skewed_df(spark, 300_000)
    timeline = Timeline.plan(df, ["key"], ["time", "id"])
    blocks = timeline.cut(df).groupBy("key", SPLIT, BLOCK).count().collect()
    assert max(block["count"] for block in blocks) < 4500
    assert {block.key for block in blocks if block[SPLIT]} == {None}


def test_block_count_does_not_grow_with_row_count(spark, tiny_blocks):
    small_timeline, large_timeline = (
        Timeline.plan(make_skewed_df(spark, num_rows), ["key"], ["id"])
        for num_rows in (20_000, 400_000)
    )
    assert 30 < small_timeline.most_cuts < 55
    assert 30 < large_timeline.most_cuts < 55


def test_block_search_expression_is_not_inlined(spark, tiny_blocks, capsys):
    df = make_skewed_df(spark, 3000)
    timeline = replace(Timeline.plan(df, ["key"], ["id"]), most_cuts=2**10)
    timeline.cut(df).filter(col(BLOCK) == 1).explain()
    assert 0 < capsys.readouterr().out.count("CASE WHEN (_cuts") <= 11


def test_short_histories_are_not_split(spark):
    df = make_skewed_df(spark, 3000)
    assert Timeline.plan(df, ["key"], ["id"]).cut(df) is df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_null_safe_join(spark, any_blocks, how):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(6).select(nullif(col("id") % 3, lit(2)).alias("key"), "id")
    lookup_df = lookup_df.withColumnRenamed("id", "limit")
    condition = col("value") < col("limit")
    result_df = join_lookup(df, lookup_df, ["key"], how, condition)
    assert_same_rows(result_df, join_null_safe(df, lookup_df, ["key"], how, condition))


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, tiny_blocks, settings, columns
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = make_skewed_df(spark, 30_000).repartition(100, "id").select(*columns)
    joined_df = join_lookup(df, df.select("key").distinct(), ["key"], "inner")
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 30_000 / 5


def test_large_semi_join_filters_most_unmatched_rows_before_shuffle(spark, settings):
    settings({MAX_BROADCAST_BYTES: "8000"})
    df = spark.range(20_000).select("id", nullif(col("id") % 3, lit(0)).alias("key"))
    lookup_df = df.filter(col("id") % 20 == 0)
    with mock.patch.object(
        skew, "salted_join", wraps=skew.salted_join
    ) as salted_join_spy:
        result_df = join_lookup(df, lookup_df, ["key", "id"], "semi")
    assert 1000 <= salted_join_spy.call_args.args[0].count() < 2000
    assert_same_rows(result_df, lookup_df)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("1", "1L"),
        ("-0.0D", "0.0D"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
)
def test_semi_join_matches_equal_keys_with_different_representations(
    spark, settings, left, right
):
    settings({MAX_BROADCAST_BYTES: "320"})
    df, lookup_df = (
        spark.range(100).selectExpr(f"{key} AS key") for key in (left, right)
    )
    assert join_lookup(df, lookup_df, ["key"], "semi").count() == 100
