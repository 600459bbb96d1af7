"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_query_plan
from txn_risk.operators.messages import accepted, validate_transaction_messages
from txn_risk.operators.predictions import current_predictions
from txn_risk.operators.transactions import examples, screened_examples
from txn_risk.plans import data
from txn_risk.plans.catalog import all_queries
from txn_risk.sources.inputs import read_input


@pytest.mark.parametrize("prepare", [examples, screened_examples])
def test_examples_prune_pii_columns_and_push_down_filter(spark, data_dir, prepare):
    plan = get_query_plan(prepare(data.history(spark, data_dir, "train")))
    assert not re.search("cc_num|cardholder|street", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(dataset,train\)", plan)


def test_deduplication_uses_hash_aggregation_with_single_shuffle(spark, data_dir):
    history_df = data.history(spark, data_dir)
    log_df = data.prediction_log(spark, data_dir)
    for df in (
        examples(history_df),
        screened_examples(history_df),
        current_predictions(log_df),
    ):
        plan_nodes = re.findall(
            r"- (\w+Aggregate|Exchange|Sort)\b", get_query_plan(df, "simple")
        )
        assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_payload_is_parsed_in_single_jvm_operator(spark, data_dir):
    messages_df = read_input(spark, data_dir, "transaction_messages")
    plan = get_query_plan(
        accepted(validate_transaction_messages(messages_df)), "simple"
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_trees_are_evaluated_once_per_row(spark, data_dir):
    assert (
        get_query_plan(
            all_queries()["prediction_record"](spark, data_dir), "simple"
        ).count("tree_margin(")
        == 1
    )


def test_review_queue_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_query_plan(
        all_queries()["daily_review_queue"](spark, data_dir), "simple"
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "threshold_curve",
        "alert_budget_capture",
        "union_shuffle",
        "merchant_alert_profile",
    ],
)
def test_windows_run_within_slices_or_over_slice_totals(spark, data_dir, name):
    windows = re.findall(
        r"- Window .*", get_query_plan(all_queries()[name](spark, data_dir), "simple")
    )
    assert windows and all("slice_no" in window for window in windows)


@pytest.mark.parametrize("name", ["threshold_curve", "union_shuffle"])
def test_uses_one_partition_per_slice_and_broadcasts_only_totals(
    spark, data_dir, many_partitions, name
):
    result_df = all_queries()[name](spark, data_dir)
    assert re.findall(
        r"BroadcastHashJoin .*, (\w+, Build\w+)", get_query_plan(result_df, "simple")
    ) == ["LeftOuter, BuildRight"]
    partition_sizes = [
        row[1]
        for row in result_df.checkpoint()
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * min(partition_sizes)
