"""Tests for physical plans: pushdown, shuffles, JSON parsing and Python execution."""

import re

import pytest

from lotbook.operators.cost_basis import build_fx_rated_histories
from lotbook.operators.lots import FIFO, compute_lot_allocations
from lotbook.queries.catalogue import QUERIES
from lotbook.session import CORES_PER_FILE, repartition_for_parsing
from lotbook.sources.snapshot import Snapshot


@pytest.fixture
def plan_of(spark, snapshot, settings, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(name: str) -> str:
        QUERIES[name](spark, snapshot).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["value_positions", "enrich_ledger"])
def test_ledger_is_shuffled_and_sent_to_python_once(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#", plan)) == 1
    assert plan.count("MapInArrow") == 1
    assert "account" not in plan


def test_lot_matching_shuffles_once_before_joining_fx_rates(spark, snapshot, capsys):
    data = Snapshot(spark, snapshot)
    compute_lot_allocations(
        *build_fx_rated_histories(data.ledger, data.rates), FIFO, ["to_sgd"]
    ).explain()
    _, shuffle_input_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning(ticker#"
    )
    assert "Join" not in shuffle_input_plan[: shuffle_input_plan.index("FileScan")]


def test_only_inputs_with_few_files_are_repartitioned_for_parsing(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores < CORES_PER_FILE:
        pytest.skip("too few cores to leave any idle")
    for num_files in (1, num_cores):
        spark.range(1000, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{tmp_path}/{num_files}") for num_files in (1, num_cores)
    )
    rows = (
        repartition_for_parsing(single_file_df)
        .selectExpr("id", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.id for row in rows) == list(range(1000))
    assert len({row.task for row in rows}) == 8
    assert repartition_for_parsing(multi_file_df) is multi_file_df


def test_filters_are_pushed_down_to_scans(spark, snapshot, plan_of):
    Snapshot(spark, snapshot).rates.quotes.explain()
    plans = plan_of("value_positions") + plan_of("latest_prices")
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\], Read", plans))
    assert "LessThan(date,2025-01-01" in pushed_filters
    assert "LessThan(timestamp,2025-01-01" in pushed_filters
    assert "In(metadata.symbol, [HKD/SGD,USD/SGD])" in pushed_filters


def test_nested_metadata_is_pruned(plan_of):
    assert "metadata:struct<symbol:string,currency:string>" in plan_of("latest_prices")


def test_rates_are_joined_without_shuffling_the_ledger(plan_of):
    plan = plan_of("trade_amounts")
    assert "Exchange" not in plan[: plan.index("ledger.parquet")]


def test_each_response_body_is_parsed_once(plan_of):
    assert plan_of("decode_chart_bars").count("from_json") == 1


@pytest.mark.parametrize("name", ["lookback_bars", "top_holdings_by_account"])
def test_rank_limits_apply_before_the_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["daily_fx", "running_quantity", "daily_position_values", "holding_correlations"],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(plan_of, any_blocks, name):
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan_of(name))
