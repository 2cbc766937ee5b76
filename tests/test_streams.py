"""Tests for streaming guarantees beyond the final output: quarantine, replay, starting offsets and state."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from swipewatch import jobs
from swipewatch.session import create_small_dataframe
from swipewatch.sources import files
from swipewatch.sources.connectors import cassandra_keyspace, parquet_folder
from swipewatch.sources.schemas import OFFSET_KEY
from swipewatch.sources.scratch import shared_folder
from swipewatch.sources.warehouse import Warehouse
from swipewatch.streaming.runner import StreamOptions
from tests.awkward import generate_edge_case_tables
from tests.specified import STREAMING_JOBS
from tests.support import (
    assert_same_rows,
    at,
    column_by_key,
    append_input_file,
    run_specification,
    job_name,
    make_message,
    make_payment,
    to_rows,
    settings,
    write_inputs,
)

# For each job, the table whose write is forced to fail after the rest of the micro-batch has completed.
FAILING_TABLE_BY_JOB = {
    jobs.stream_scoring_job: "transactions",
    jobs.stream_daily_metrics: "location_metrics",
    jobs.stream_velocity_alerts: "velocity_alerts",
}


@contextmanager
def _failing_commits(table: str) -> Iterator[None]:
    original_publish = files.publish_json

    def publish_or_fail(spark, path: str, content: dict) -> None:
        if f"/out/{table}/" in path:
            raise OSError("the store is unreachable")
        original_publish(spark, path, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_json", publish_or_fail)
        yield


@pytest.mark.parametrize("job", FAILING_TABLE_BY_JOB, ids=job_name)
def test_sink_failure_stops_job_and_batch_replay_is_idempotent(spark, tmp_path, job):
    messages = generate_edge_case_tables()["raw_transactions"]
    inputs = write_inputs(tmp_path / "in", raw_transactions=messages[:200])
    warehouse = Warehouse(spark, tmp_path / "out")
    before = job(spark, inputs, warehouse).toArrow()
    table = warehouse.keyed(FAILING_TABLE_BY_JOB[job])
    snapshot = table.read().toArrow()

    append_input_file(inputs, "raw_transactions", messages[200:])
    with _failing_commits(FAILING_TABLE_BY_JOB[job]), pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        job(spark, inputs, warehouse)
    assert_same_rows(table.read(), snapshot)

    after = job(spark, inputs, warehouse).toArrow()
    assert after.num_rows > before.num_rows
    assert_same_rows(after, run_specification(STREAMING_JOBS[job], inputs))
    if job is jobs.stream_scoring_job:
        published_df = warehouse.plain("alert_topic").read().select(*OFFSET_KEY)
        assert_same_rows(
            published_df,
            run_specification("published_alerts", inputs).select(OFFSET_KEY),
        )


def test_late_and_malformed_messages_are_quarantined_with_raw_payload(spark, tmp_path):
    messages = [
        make_message(0, make_payment("on time", at()), at(days=1)),
        make_message(1, make_payment("late", at()), at(days=1, microseconds=1)),
        # Simulate a corrupt message with truncated JSON.
        make_message(2, make_payment("cut", at()))
        | {"message_value": '{"transaction_id": "cu'},
    ]
    warehouse = Warehouse(spark, tmp_path / "out")
    valid_df = jobs.stream_deduplication(
        spark, write_inputs(tmp_path / "in", raw_transactions=messages), warehouse
    )
    assert list(column_by_key(valid_df, "amount")) == ["on time"]
    reasons = column_by_key(
        warehouse.quarantine("deduplication").read(),
        "reject_reason",
        by="message_value",
    )
    assert reasons == {
        messages[1]["message_value"]: "late",
        messages[2]["message_value"]: "malformed",
    }


def test_deduplication_reads_each_message_once(spark, tmp_path):
    messages = [
        make_message(offset, make_payment(f"payment{offset % 3}", at(seconds=offset)))
        for offset in range(7)
    ]
    inputs = write_inputs(tmp_path / "in", raw_transactions=messages)
    options = StreamOptions(interval="1 second", wait=False)
    jobs.stream_deduplication(spark, inputs, tmp_path / "out", stream=options)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        messages
    )


def test_starting_from_latest_offset_skips_backlog_only_on_first_run(spark, tmp_path):
    inputs = str(tmp_path / "in")
    output = str(tmp_path / "out")
    options = StreamOptions(starting="latest")
    append_input_file(
        inputs, "raw_transactions", [make_message(0, make_payment("backlog", at()))]
    )
    assert jobs.stream_scoring_job(spark, inputs, output, stream=options).isEmpty()
    new_messages = [
        make_message(1, make_payment("next", at())),
        make_message(0, make_payment("new partition", at()), partition=1),
    ]
    append_input_file(inputs, "raw_transactions", new_messages)
    scored_df = jobs.stream_scoring_job(spark, inputs, output, stream=options)
    assert column_by_key(scored_df, "score") == {"next": 0.1, "new partition": 0.1}
    with pytest.raises(ValueError, match="starting"):
        StreamOptions(starting="yesterday")


def test_accepts_connector_with_kafka_schema_as_source(spark, tmp_path):
    payload = make_message(0, make_payment("abroad", at(), location="FOREIGN"))[
        "message_value"
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    source = parquet_folder(str(tmp_path / "records"))
    source.append(
        create_small_dataframe(
            spark, [(b"ann", payload.encode(), "payments", 3, 17, at())], schema
        )
    )
    with settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        published_df = jobs.alert_messages(
            spark, cassandra_keyspace("unused"), stream=StreamOptions(source=source)
        )
    assert [row[:3] for row in published_df.collect()] == [(3, 17, "abroad")]
    with pytest.raises(ValueError, match="a source of its own"):
        jobs.alert_messages(spark, cassandra_keyspace("unused"))


@pytest.mark.parametrize(
    "job", [jobs.stream_alert_decision_join, jobs.stream_ingest_health], ids=job_name
)
def test_long_state_ttl_does_not_change_results(spark, awkward, job):
    actual_df = job(spark, awkward, stream=StreamOptions(forget_after="365 days"))
    assert_same_rows(actual_df, run_specification(STREAMING_JOBS[job], awkward))


def test_deduplication_state_expires_only_after_configured_ttl(spark, tmp_path):
    inputs = str(tmp_path / "in")
    for offset, (transaction_id, day) in enumerate(
        [("a", 0), ("a", 1), ("b", 9), ("c", 10), ("a", 11)]
    ):
        append_input_file(
            inputs,
            "raw_transactions",
            [make_message(offset, make_payment(transaction_id, at(days=day)))],
        )
    deduplicated_df = jobs.stream_deduplication(
        spark, inputs, stream=StreamOptions(batch_limit=1, forget_after="3 days")
    )
    assert sorted(
        (row["timestamp"] - at()).days for row in to_rows(deduplicated_df)
    ) == [0, 9, 10, 11]


def test_alerts_are_published_exactly_once_across_restart(spark, tmp_path):
    messages = generate_edge_case_tables()["raw_transactions"]
    inputs = write_inputs(tmp_path / "in")
    for batch in messages[:150], messages[150:]:
        append_input_file(inputs, "raw_transactions", batch)
        published = to_rows(jobs.alert_messages(spark, inputs, str(tmp_path / "out")))

    for row in published:
        row |= {"merchant": None, "amount": None} | json.loads(row.pop("value"))
        row["timestamp"] = pd.Timestamp(row["timestamp"]).to_pydatetime()
    assert_same_rows(published, run_specification("published_alerts", inputs))


def test_concurrent_streams_share_session_and_clean_up_scratch_files(spark, tmp_path):
    inputs = write_inputs(tmp_path / "in")
    warehouse = Warehouse(spark, tmp_path / "out")
    scratch_before = files.glob(spark, f"{shared_folder(spark)}/*")
    try:
        for job in jobs.stream_scoring_job, jobs.stream_ingest_health:
            job(
                spark,
                inputs,
                warehouse,
                stream=StreamOptions(interval="200 milliseconds", wait=False),
            )
        append_input_file(
            inputs,
            "raw_transactions",
            [make_message(0, make_payment("live", at(), location="FOREIGN"))],
        )
        for query in spark.streams.active:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
    assert column_by_key(warehouse.keyed("fraud_alerts").read(), "score") == {
        "live": 0.6
    }
    assert warehouse.keyed("ingest_health").read().first()["message_count"] == 1
    assert files.glob(spark, f"{shared_folder(spark)}/*") == scratch_before
