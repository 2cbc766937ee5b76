"""Streaming deduplication of payments from an at-least-once topic."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    inline_outer,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from swipewatch.functions.clock import utc_date
from swipewatch.operators.joins import build_key_filter, without_keys_of
from swipewatch.operators.picks import first_per_key
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.messages import MESSAGE_FIELDS, is_valid_message, usable
from swipewatch.sources.schemas import ARRIVAL_ORDER, OFFSET_KEY
from swipewatch.sources.scratch import materialize_with_stats
from swipewatch.sources.warehouse import Output, Warehouse
from swipewatch.streaming.runner import Stream, StreamOptions

DEDUPLICATED_SCHEMA = """
    transaction_id string, user_id string, timestamp timestamp, merchant string, location string, amount double,
    card_present boolean, card_type string, received_at timestamp
"""


class BatchChanges(NamedTuple):
    """A micro-batch's changes to the deduplicated payments. All rows include the payment ``date``.

    ``withdrawn`` holds payments from previous batches that are retracted because ``added`` has an earlier arrival;
    it is None in the usual case of no retractions. ``earlier`` holds the remaining payments from previous batches.
    """

    added: DataFrame
    withdrawn: DataFrame | None
    earlier: DataFrame

    def current(self) -> DataFrame:
        """Return all deduplicated payments after applying this batch."""
        return self.earlier.unionByName(self.added)


def _force_exchange_reuse(messages: DataFrame) -> DataFrame:
    """Add a shared shuffle so that two branches of a query read and parse the topic only once.

    Spark reuses an exchange only if its plan is identical in both branches. Packing each row into an array blocks
    predicate pushdown and column pruning below the exchange.
    """
    packed_df = messages.select(array(struct(*messages.columns)).alias("packed"))
    return packed_df.repartition(
        *(col("packed")[0][name] for name in OFFSET_KEY)
    ).select(inline_outer("packed"))


def _first_arrivals(messages: DataFrame, watermark_delay: str | None) -> DataFrame:
    """Return each micro-batch's transaction IDs with their ``first_arrival`` so far and an ``is_new`` flag."""
    if watermark_delay:
        watermarked_df = messages.select("transaction_id", "received_at").withWatermark(
            "received_at", watermark_delay
        )
        new_ids = watermarked_df.dropDuplicatesWithinWatermark(["transaction_id"])
        null_arrival = lit(None).cast(messages.select(*ARRIVAL_ORDER).schema)
        return new_ids.select(
            "transaction_id",
            lit(True).alias("is_new"),
            null_arrival.alias("first_arrival"),
        )
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. current_timestamp() is
    # constant within a micro-batch and is restored on replay, so it identifies the batch.
    grouped = messages.withColumn("batch_time", current_timestamp()).groupBy(
        "transaction_id"
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(
        is_new.alias("is_new"), F.min(struct(*ARRIVAL_ORDER)).alias("first_arrival")
    )


def _first_messages(batch: DataFrame) -> DataFrame:
    """Return messages that are the earliest for their ID. ``overtakes`` flags those superseding a prior batch's."""
    arrival = when(isnull("announced_id"), struct(*ARRIVAL_ORDER))
    earliest_df = (
        batch.filter(is_valid_message())
        .groupBy(coalesce("transaction_id", "announced_id"))
        .agg(
            min_by(struct(*MESSAGE_FIELDS, *ARRIVAL_ORDER), arrival).alias("message"),
            F.max("is_new").alias("is_new"),
            (F.min(arrival) == F.min("first_arrival")).alias("is_first"),
        )
    )
    return earliest_df.filter("is_new OR is_first").select(
        "message.*", (~col("is_new")).alias("overtakes")
    )


def for_each_change(
    stream: Stream,
    handler: Callable[[BatchChanges, IdempotencyKey], None],
    reject_late: bool = True,
) -> None:
    """Deduplicate payments by earliest arrival, run ``handler`` on each batch's changes, and quarantine rejects.

    The state store tracks each ID's earliest arrival. If a lagging partition delivers an even earlier one, the
    previously emitted payment is looked up in the activity log and retracted. The result is therefore independent
    of batch boundaries and order. With ``forget_after``, the message from the first batch containing the ID is kept.
    """
    activity_log = stream.warehouse.activity(stream.name)
    retraction_log = stream.warehouse.activity(f"{stream.name}_withdrawn")

    def process_batch(earliest_df: DataFrame, delivery: IdempotencyKey) -> None:
        if activity_log.has(delivery):
            return
        counts = {"added": count("*"), "overtaking": count_if("overtakes")}
        earliest_df, counts = materialize_with_stats(
            earliest_df.withColumn("date", utc_date()), **counts
        )
        if not counts["added"]:
            return
        added_df = earliest_df.drop("overtakes")
        retracted_df = None
        previous_df = activity_log.read(added_df.schema.toDDL())
        if counts["overtaking"]:
            superseded_df = build_key_filter(
                earliest_df.filter("overtakes"), "transaction_id"
            )(previous_df)
            retracted_df = retraction_log.append(
                first_per_key(superseded_df, ["transaction_id"], ARRIVAL_ORDER),
                delivery,
            )
        if retraction_log.exists():
            previous_df = without_keys_of(
                previous_df, retraction_log.read(), OFFSET_KEY
            )
        handler(BatchChanges(added_df, retracted_df, previous_df), delivery)
        # Write the activity log last, so a replayed batch sees the same log as the failed attempt.
        activity_log.append(added_df, delivery)

    messages = _force_exchange_reuse(stream.messages(reject_late))
    arrivals = _first_arrivals(usable(messages), stream.options.forget_after)
    combined_df = messages.unionByName(
        arrivals.withColumnRenamed("transaction_id", "announced_id"),
        allowMissingColumns=True,
    )
    stream.for_each_batch(
        combined_df, stream.triage(_first_messages, process_batch), "update"
    )


def stream_deduplication(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate payments, keeping each one's earliest message that is at most a day late."""
    warehouse = Warehouse.of(spark, output)
    table = warehouse.keyed("unique_transactions")

    def upsert_changes(changes: BatchChanges, delivery: IdempotencyKey) -> None:
        table.upsert(changes.added, delivery, remove=changes.withdrawn)

    for_each_change(Stream("deduplication", warehouse, inputs, stream), upsert_changes)
    return table.read(DEDUPLICATED_SCHEMA)
