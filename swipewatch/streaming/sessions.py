"""Incremental sessionization of streaming payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros

from swipewatch.functions.clock import MINUTE, utc_date
from swipewatch.functions.flags import is_card_not_present
from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.operators.joins import (
    build_key_filter,
    filter_by_batch_keys,
    without_keys_of,
)
from swipewatch.operators.sessions import spans, with_session_start
from swipewatch.operators.stacking import union_by_name
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.schemas import USER_KEY
from swipewatch.sources.scratch import materialize, materialize_with_stats
from swipewatch.sources.tables import KeyedTable
from swipewatch.sources.warehouse import Output, Warehouse
from swipewatch.streaming.deduplication import BatchChanges, for_each_change
from swipewatch.streaming.runner import Stream, StreamOptions

SESSION_GAP = 30 * MINUTE
SESSION_SCHEMA = """
    user_id string, first_time timestamp, last_time timestamp, transaction_count bigint,
    card_not_present_count bigint, total_amount double
"""
_SUM_COLUMNS = ("transaction_count", "card_not_present_count", "amount_cents")


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    grouped = with_session_start(partial_sessions, USER_KEY, SESSION_GAP).groupBy(
        *USER_KEY, col("run_start").alias("first_time")
    )
    merged = grouped.agg(
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return merged.withColumns(
        {"total_amount": cents_to_units("amount_cents"), "date": utc_date("last_time")}
    )


def _stretches(payments: DataFrame) -> DataFrame:
    totals = (
        count("*"),
        count_if(is_card_not_present()),
        F.sum(amount_in_cents(sent=True)),
    )
    return spans(
        payments,
        USER_KEY,
        SESSION_GAP,
        *(total.alias(name) for total, name in zip(totals, _SUM_COLUMNS))
    )


def update_sessions(
    table: KeyedTable, changes: BatchChanges, delivery: IdempotencyKey
) -> None:
    """Merge a micro-batch into the sessions table.

    A payment may extend a session at either end or merge two sessions. Superseded sessions are deleted in the
    same write. Spark's session windows are not used because they only emit a session once it is closed. A
    retracted payment may split a session, so all sessions for that user are recomputed.
    """
    if table.has(delivery):
        return
    if not table.exists():
        table.upsert(_merge_sessions(_stretches(changes.added)), delivery)
        return
    lookback_date = utc_date(
        timestamp_micros(F.min(unix_micros("first_time")) - SESSION_GAP)
    )
    incoming, batch_stats = materialize_with_stats(
        _stretches(changes.added), reach=lookback_date
    )
    is_within_lookback = col("date") >= batch_stats["reach"]
    stored = materialize(
        table.read_keys(
            lambda versions: filter_by_batch_keys(
                versions.filter(is_within_lookback), incoming, USER_KEY
            )
        )
    )
    partial_sessions = union_by_name([stored, incoming])
    if changes.withdrawn is not None:
        keep_affected_users = build_key_filter(changes.withdrawn, "user_id")
        drop_affected_users = partial(
            without_keys_of,
            batch=changes.withdrawn.select(*USER_KEY).distinct(),
            keys=USER_KEY,
        )
        partial_sessions = union_by_name(
            [
                drop_affected_users(partial_sessions),
                _stretches(keep_affected_users(changes.current())),
            ]
        )
        stored = union_by_name(
            [drop_affected_users(stored), table.read_keys(keep_affected_users)]
        )
    merged = _merge_sessions(partial_sessions)
    table.upsert(merged, delivery, remove=stored.join(merged, table.key, "left_anti"))


def stream_spending_sessions(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Sessionize each user's streaming payments with a 30-minute inactivity gap, including open sessions."""
    warehouse = Warehouse.of(spark, output)
    table = warehouse.keyed("spending_sessions")
    for_each_change(
        Stream("spending_sessions", warehouse, inputs, stream),
        partial(update_sessions, table),
    )
    return table.read(SESSION_SCHEMA)
