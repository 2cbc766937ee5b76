"""Shared infrastructure for streaming jobs: topic reads, checkpointing, quarantine and alert publishing."""

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swipewatch.session import run_concurrently
from swipewatch.sources import files
from swipewatch.sources.connectors import Connector
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.messages import (
    decode,
    encode_alerts,
    outcome_counts,
    select_rejected,
    usable,
)
from swipewatch.sources.scratch import (
    materialize_with_stats,
    is_local_mode,
    scratch_scope,
)
from swipewatch.sources.tables import Table
from swipewatch.sources.topics import (
    TOPIC,
    skip_initial_backlog,
    broker_stream,
    file_stream,
    repartition_for_parsing,
)
from swipewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STARTING_POSITIONS = ("earliest", "latest")

BatchHandler = Callable[[DataFrame, IdempotencyKey], None]
BatchScorer = Callable[[DataFrame, IdempotencyKey], DataFrame]

# RocksDB keeps state on disk instead of the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Source, sink, trigger and watermark options for a streaming job.

    :param source: a broker topic, or a directory containing ``raw_transactions``; defaults to the input directory.
    :param alert_sink: where alerts are published; defaults to ``alert_topic`` in the output directory.
    :param starting: starting offsets for the first run, either ``earliest`` or ``latest``.
    :param batch_limit: maximum files or broker records per micro-batch. The rest are read in later batches.
    :param interval: trigger interval, e.g. ``"30 seconds"``, to keep running after the backlog is processed.
    :param wait: whether to block until the query terminates. If False, several jobs can share a session.
    :param forget_after: watermark delay, e.g. ``"45 days"``, after which stateful jobs evict their state.
        This bounds the state size, at the cost of missing records that are delayed for longer.
    """

    source: Connector | str | None = None
    alert_sink: Connector | None = None
    starting: str = "earliest"
    batch_limit: int | None = None
    interval: str | None = None
    wait: bool = True
    forget_after: str | None = None

    def __post_init__(self):
        if self.starting not in STARTING_POSITIONS:
            raise ValueError(
                f"starting must be one of {STARTING_POSITIONS}, not {self.starting!r}"
            )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class Stream:
    """A streaming query that writes all its outputs from the same micro-batch and terminates if any write fails."""

    name: str
    warehouse: Warehouse
    inputs: Inputs
    options: StreamOptions

    @property
    def spark(self) -> SparkSession:
        """The caller's session, not the cloned session in which the query runs."""
        return self.warehouse.spark

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory for the query's offsets and state."""
        return self.warehouse.checkpoint_dir(self.name)

    def messages(self, reject_late: bool = False) -> DataFrame:
        """Read the transaction topic as a stream of decoded messages."""
        options = self.options
        source = self.options.source or self.inputs
        if options.source is None and isinstance(self.inputs, Connector):
            raise ValueError(
                "with input tables in an external store, the stream needs a source of its own"
            )
        if isinstance(source, Connector):
            return decode(
                broker_stream(
                    self.spark, source, options.starting, options.batch_limit
                ),
                reject_late,
            )
        raw_df = repartition_for_parsing(
            file_stream(self.spark, source, TOPIC, options.batch_limit), source
        )
        if options.starting == "latest":
            raw_df = skip_initial_backlog(
                raw_df, source, Table(self.spark, f"{self.checkpoint}/start_offsets")
            )
        return decode(raw_df, reject_late)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query from this stream's checkpoint, and await termination if ``options.wait`` is set."""
        trigger_options = (
            {"processingTime": self.options.interval}
            if self.options.interval
            else {"availableNow": True}
        )
        with _state_defaults(self.spark):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger_options)
                .start()
            )
        if self.options.wait:
            query.awaitTermination()
        return query

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Run ``handler`` on every micro-batch. A batch replayed after a failure has the same idempotency key."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = files.read_json(self.spark, f"{self.checkpoint}/metadata")["id"]
            with scratch_scope(self.spark):
                handler(batch, IdempotencyKey(query_id, batch_id))

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def for_each_message_batch(self, handler: BatchHandler) -> StreamingQuery:
        """Run ``handler`` on each micro-batch's usable messages, if any, and quarantine the rest."""
        return self.for_each_batch(self.messages(), self.triage(usable, handler))

    def triage(
        self, select_accepted: Callable[[DataFrame], DataFrame], handler: BatchHandler
    ) -> BatchHandler:
        """Wrap ``handler`` to quarantine a decoded batch's rejects and process the output of ``select_accepted``."""

        def route_batch(batch: DataFrame, delivery: IdempotencyKey) -> None:
            decoded_df, counts = materialize_with_stats(
                batch, self.spark, **outcome_counts()
            )
            log.info("%s, batch %d: %s", self.name, delivery.number, counts)
            tasks = []
            if counts["usable"]:
                tasks.append(lambda: handler(select_accepted(decoded_df), delivery))
            if sum(counts.values()) > counts["usable"]:
                tasks.append(
                    lambda: self.warehouse.quarantine(self.name).upsert(
                        select_rejected(decoded_df), delivery
                    )
                )
            run_concurrently(self.spark, *tasks)

        return route_batch

    def publish(self, alerts: DataFrame, delivery: IdempotencyKey) -> None:
        """Publish alerts: exactly once to the output directory, or at least once to a broker."""
        messages = encode_alerts(alerts)
        if self.options.alert_sink:
            self.options.alert_sink.append(messages)
        else:
            self.warehouse.plain("alert_topic").append(messages, delivery)
