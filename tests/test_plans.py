"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from swipewatch import jobs
from swipewatch.features.columns import NUMERIC_INPUTS
from swipewatch.operators.skew import SPLIT_ROWS_SETTING, TASK_ROWS_SETTING
from swipewatch.plans.features.parity import compare_features
from swipewatch.plans.features.store import history_features
from tests.support import at, make_payment, physical_plan, settings, write_inputs


def _count_plan_operators(df: DataFrame) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE))


def test_features_use_one_shuffle_and_no_sliding_window_frame(spark, small_sample):
    features_df = history_features(spark, small_sample)
    operator_counts = _count_plan_operators(features_df)
    assert (operator_counts["Exchange"], operator_counts["Sort"]) == (1, 4)
    assert set(re.findall(r"RangeFrame, ([\w-]+)", physical_plan(features_df))) == {
        "unboundedpreceding"
    }
    assert not [name for name in operator_counts if "Python" in name]


def test_feature_partition_size_stays_bounded_as_history_grows(spark, tmp_path):
    history = [
        make_payment(f"p{n}", at(minutes=7 * n), user_id=f"u{n}" if n % 2 else "busy")
        for n in range(4000)
    ]
    inputs = write_inputs(tmp_path, transactions_by_user=history)
    with settings(spark, {TASK_ROWS_SETTING: "50", SPLIT_ROWS_SETTING: "12"}):
        partition_sizes = (
            history_features(spark, inputs)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 4000
        and max(size for _, size in partition_sizes) < 200
    )


def test_feature_comparison_partition_count_scales_with_store_size(spark):
    input_exprs = (f"double(id) AS {name}" for name in NUMERIC_INPUTS)
    training_df = spark.range(4000).selectExpr(
        "id AS transaction_id", "id % 2 AS user_id", "id AS timestamp", *input_exprs
    )
    with settings(
        spark, {TASK_ROWS_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report_df = compare_features(
            training_df, training_df.filter("transaction_id < 1000")
        )
        partition_counts = re.findall(
            r"hashpartitioning\([^)]*transaction_id[^)]*, (\d+)\)",
            physical_plan(report_df),
        )
        assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 40
        assert {
            (row.compared_rows, row.differing_rows) for row in report_df.collect()
        } == {(1000, 0)}


def test_top_n_limit_is_applied_before_shuffle(spark, small_sample):
    assert (
        _count_plan_operators(jobs.latest_user_transactions(spark, small_sample))[
            "WindowGroupLimit"
        ]
        == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_sample):
    plan = physical_plan(jobs.merchant_fraud_spikes(spark, small_sample))
    assert "PushedFilters: [IsNotNull(merchant)]" in plan
    assert (
        "ReadSchema: struct<timestamp:timestamp,merchant:string,is_flagged_fraud:boolean>"
        in plan
    )
    assert "GreaterThanOrEqual(timestamp" in physical_plan(
        jobs.history_copy_reconciliation(spark, small_sample)
    )


def test_date_filter_prunes_partitions(spark, small_sample):
    single_day_df = jobs.day_bucket_load(spark, small_sample).filter(
        "date_bucket = '2025-03-02'"
    )
    assert re.search(r"PartitionFilters: .*2025-03-02", physical_plan(single_day_df))
