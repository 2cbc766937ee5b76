"""Tests for the tables written by batch jobs and the idempotency of reruns."""

import inspect
import logging
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from swipewatch import jobs
from swipewatch.functions.clock import utc_month
from swipewatch.operators.joins import BROADCAST_BYTES_SETTING
from swipewatch.plans.features.store import ensure_feature_store
from swipewatch.plans.ingestion.day_buckets import get_or_seed_day_buckets
from swipewatch.plans.statistics.pairs import PAIR_SCHEMA, merge_load
from swipewatch.sources.buckets import BucketedTable
from swipewatch.sources.inputs import read_input
from swipewatch.sources.tables import Table
from swipewatch.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    column_by_key,
    append_input_file,
    run_specification,
    make_message,
    make_payment,
    physical_plan,
    settings,
    write_inputs,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "out")


def _read_raw_rows(table: Table, since: Sequence[Path] = ()) -> list[dict]:
    """Read all rows from the table's Parquet files, including superseded rows, skipping the files in ``since``."""
    return [
        row
        for path in set(_list_parquet_files(table)) - set(since)
        for row in pq.read_table(path).to_pylist()
    ]


def _list_parquet_files(table: Table | BucketedTable) -> list[Path]:
    return list(Path(table.path).rglob("*.parquet"))


def test_statistics_job_writes_tables_logs_counts_and_registers_views(
    spark, awkward, warehouse, caplog
):
    with caplog.at_level(logging.INFO, "swipewatch"):
        jobs.batch_statistics_job(spark, awkward, warehouse)
    payment_count, alert_count = (
        spark.table(view).count() for view in ("transactions", "alerts")
    )
    assert f"{payment_count} transactions and {alert_count} alerts" in caplog.text
    for table in "user_statistics", "merchant_statistics":
        assert (
            warehouse.keyed(table).read().agg(F.sum("transaction_count")).first()[0]
            == payment_count
        )
    assert (
        warehouse.plain("alert_statistics").read().first()["alert_count"] == alert_count
    )


def test_load_rewrites_only_affected_partitions_sorted_newest_first(
    spark, tmp_path, warehouse
):
    existing_rows = [
        make_payment(f"old{day}", at(days=day), date_bucket=f"2025-01-0{day + 1}")
        for day in range(3)
    ]
    inputs = write_inputs(tmp_path / "in", transactions_by_time=existing_rows)
    table = warehouse.table("transactions_by_time")
    jobs.day_bucket_load(spark, inputs, warehouse)
    files_before = set(_list_parquet_files(table))

    late_rows = [make_payment(f"late{i}", at(days=1, hours=i % 5)) for i in range(30)]
    append_input_file(
        inputs,
        "raw_transactions",
        [
            make_message(offset, row, at(days=40))
            for offset, row in enumerate(late_rows)
        ],
    )
    assert jobs.day_bucket_load(spark, inputs, warehouse).count() == 33
    new_files = set(_list_parquet_files(table)) - files_before
    assert {path.parents[1].name for path in new_files} == {"date_bucket=2025-01-02"}
    for rows in map(pq.read_table, new_files):
        assert rows.equals(
            rows.sort_by([("timestamp", "descending"), ("transaction_id", "ascending")])
        )
    assert len(table.unused_folders()) == 1


def test_refresh_writes_only_changed_rows(spark, tmp_path, warehouse):
    day_offsets = {"earlier": 0, "next": 20, "same shop": 80, "far": 90}
    history = [
        make_payment(name, at(days=day), merchant=name)
        for name, day in day_offsets.items()
    ]
    inputs = write_inputs(
        tmp_path / "in",
        transactions_by_user=[
            *history,
            make_payment("other", at(days=20), user_id="bo"),
        ],
    )
    jobs.feature_store_job(spark, inputs, warehouse)
    store = warehouse.keyed("feature_store")
    files_before = _list_parquet_files(store)

    append_input_file(
        inputs,
        "raw_transactions",
        [make_message(0, make_payment("late", at(days=10), merchant="same shop"))],
    )
    for _ in range(2):
        jobs.feature_store_refresh(spark, inputs, warehouse)
    assert sorted(
        row["transaction_id"] for row in _read_raw_rows(store, since=files_before)
    ) == ["late", "next", "same shop"]


def test_large_refresh_does_not_shuffle_features_of_non_skewed_users(
    spark, tmp_path, warehouse, monkeypatch
):
    history = [
        make_payment(f"p{n}", at(days=n % 40), user_id=f"u{n % 50}") for n in range(200)
    ]
    messages = [
        make_message(
            n, make_payment(f"p{n}", at(days=n % 20), "25.00", user_id=f"u{n}")
        )
        for n in range(40)
    ]
    inputs = write_inputs(
        tmp_path / "in", transactions_by_user=history, raw_transactions=messages
    )
    store = warehouse.keyed("feature_store")
    upserted_dfs = []
    original_upsert = store.upsert
    monkeypatch.setattr(
        store, "upsert", lambda df: upserted_dfs.append(df) or original_upsert(df)
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "1200"}):
        refreshed_df = jobs.feature_store_refresh(spark, inputs, warehouse)
    for df in *upserted_dfs, refreshed_df:
        exchanges = re.findall(
            r"^\(\d+\) Exchange\nInput.*", physical_plan(df), re.MULTILINE
        )
        assert not [
            node
            for node in exchanges
            if "avg_amount_last_30days" in node or "valueWithExtremum" in node
        ]
    assert_same_rows(refreshed_df, run_specification("refreshed_features", inputs))


def test_restatement_deletes_metrics_with_no_remaining_payments(
    spark, tmp_path, warehouse
):
    history = [
        make_payment("moved", at(), merchant="Wrong"),
        make_payment("kept", at(), merchant="Kept"),
    ]
    messages = [make_message(0, history[0] | {"merchant": "Right"}, at(days=3))]
    inputs = write_inputs(
        tmp_path / "in", transactions_by_user=history, raw_transactions=messages
    )
    corrections_df = jobs.daily_metrics_restatement(spark, inputs, warehouse)
    assert column_by_key(corrections_df, "new_count", by="merchant") == {
        "Wrong": 0,
        "Right": 1,
    }
    metrics_df = warehouse.keyed("merchant_metrics").read()
    assert column_by_key(metrics_df, "transaction_count", by="merchant") == {
        "Kept": 1,
        "Right": 1,
    }


def test_reverted_amendment_leaves_no_correction(spark, tmp_path, warehouse):
    inputs = write_inputs(
        tmp_path / "in", transactions_by_user=[make_payment("a", at(), "10.00")]
    )
    for offset, (amount, expected) in enumerate(
        {"30.00": [(10.0, 30.0)], "50.00": [(10.0, 50.0)], "10.00": []}.items()
    ):
        append_input_file(
            inputs,
            "raw_transactions",
            [make_message(offset, make_payment("a", at(), amount), at(days=offset))],
        )
        assert [
            row[-2:]
            for row in jobs.daily_metrics_restatement(
                spark, inputs, warehouse
            ).collect()
        ] == expected
        assert warehouse.keyed("merchant_metrics").read().first().total_amount == float(
            amount
        )


def test_refresh_rejects_changes_to_already_loaded_month(spark, tmp_path, warehouse):
    inputs = write_inputs(
        tmp_path / "in", transactions_by_user=[make_payment("a", at())]
    )
    jobs.user_merchant_statistics_refresh(spark, inputs, warehouse)
    append_input_file(inputs, "transactions_by_user", [make_payment("b", at(days=20))])
    with pytest.raises(ValueError, match="2025-01 has changed"):
        jobs.user_merchant_statistics_refresh(spark, inputs, warehouse)


def test_feature_store_is_reused_until_inputs_change(spark, tmp_path, warehouse):
    inputs = write_inputs(
        tmp_path / "in", transactions_by_user=[make_payment("a", at())]
    )
    jobs.feature_store_job(spark, inputs, warehouse)
    assert not ensure_feature_store(warehouse, inputs)
    append_input_file(inputs, "transactions_by_user", [make_payment("b", at(days=1))])
    assert jobs.standardized_features(spark, inputs, warehouse).count() == 2


def test_repair_clears_incorrect_bucket_without_rewriting_valid_buckets(
    spark, tmp_path, warehouse
):
    history = [make_payment("sound", at()), make_payment("misfiled", at(days=1))]
    by_time = [
        row | {"date_bucket": day}
        for row, day in zip(history, ["2025-01-01", "2025-01-03"])
    ]
    inputs = write_inputs(
        tmp_path / "in", transactions_by_user=history, transactions_by_time=by_time
    )
    table = get_or_seed_day_buckets(warehouse, inputs)
    files_before = set(_list_parquet_files(table))
    for _ in range(2):
        repaired_df = jobs.history_copy_repair(spark, inputs, warehouse)
    assert column_by_key(repaired_df, "date_bucket") == {
        "sound": "2025-01-01",
        "misfiled": "2025-01-02",
    }
    assert [
        path.parents[1].name for path in set(_list_parquet_files(table)) - files_before
    ] == ["date_bucket=2025-01-02"]


def test_scored_statistics_aggregates_without_modifying_source_tables(
    spark, awkward, tmp_path, warehouse
):
    assert [
        row.alert_count
        for row in jobs.scored_statistics_job(spark, warehouse.root).collect()
    ] == [0]
    jobs.stream_scoring_job(spark, awkward, warehouse)
    paths_before = set(Path(warehouse.root).rglob("*"))
    statistics_df = jobs.scored_statistics_job(
        spark, warehouse.root, tmp_path / "reports"
    )
    assert_same_rows(statistics_df, run_specification("scored_statistics", awkward))
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_merge_load_is_idempotent_and_order_independent(spark, awkward, warehouse):
    history_df = read_input(spark, awkward, "transactions_by_user")
    table = warehouse.keyed("user_merchant_statistics")
    for month in "2025-03", "2025-01", "2025-03", "2025-02":
        merge_load(table, history_df.filter(utc_month() == month), month)
    assert_same_rows(
        table.read(PAIR_SCHEMA), run_specification("user_merchant_statistics", awkward)
    )


def test_merge_removes_reviewed_rows_from_open_partition_and_stores_unmatched_decisions(
    spark, tmp_path, warehouse
):
    queue = [
        make_payment(transaction_id, at(), is_reviewed=False)
        for transaction_id in ("decided", "open")
    ]
    decisions = [
        {
            "decision_id": decision_id,
            "transaction_id": transaction_id,
            "decided_at": at(days=1),
        }
        for decision_id, transaction_id in enumerate(["decided", "stray"])
    ]
    inputs = write_inputs(
        tmp_path / "in", flagged_transactions=queue, review_decisions=decisions
    )
    jobs.review_decision_merge(spark, inputs, warehouse)
    (open_partition,) = Path(warehouse.path("flagged_transactions")).glob(
        "*/is_reviewed=false"
    )
    assert list(column_by_key(pq.read_table(open_partition), "amount")) == ["open"]
    assert column_by_key(
        warehouse.plain("unmatched_decisions").read(), "decision_id"
    ) == {"stray": 1}
