"""Rules evaluated over per-user trailing windows, updated incrementally from the stream.

An out-of-order payment also falls in the windows of payments that were already processed. Each batch therefore
recomputes exactly those payments whose window contains an added or retracted payment.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from swipewatch.features.payments import LONG_DAYS
from swipewatch.functions.clock import DAY, MINUTE, is_on_days, period_index
from swipewatch.functions.flags import as_indicator
from swipewatch.functions.money import (
    amount_sums,
    mean,
    ratio_to_mean,
    rounded_amount,
    cents_to_units,
)
from swipewatch.functions.rules import amount_ratio_score, alert_prediction
from swipewatch.operators.joins import estimate_broadcast_bytes, join_smaller
from swipewatch.operators.spread_windows import with_time_windows
from swipewatch.operators.stacking import union_by_name
from swipewatch.operators.time_windows import TimeWindow
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.schemas import HISTORY_KEY, ID_COLUMNS, USER_KEY
from swipewatch.sources.scratch import materialize, materialize_with_stats
from swipewatch.sources.warehouse import Output, Warehouse
from swipewatch.streaming.deduplication import BatchChanges, for_each_change
from swipewatch.streaming.runner import Stream, StreamOptions

VELOCITY_WINDOW = 10 * MINUTE
VELOCITY_LIMIT = 5
VELOCITY_SCHEMA = """
    transaction_id string, user_id string, timestamp timestamp, recent_count bigint, recent_amount double
"""
SCORE_SCHEMA = """
    transaction_id string, user_id string, timestamp timestamp, amount double, transactions_last_30days bigint,
    avg_amount_last_30days double, fraud_probability double, is_fraud_prediction double
"""


def _select_activity(payments: DataFrame, origin: str) -> DataFrame:
    return payments.select(
        *ID_COLUMNS,
        rounded_amount().cast("double").alias("amount"),
        lit(origin).alias("origin"),
    )


def changed_windows(
    changes: BatchChanges, duration: int, history: DataFrame | None = None
) -> DataFrame:
    """Return the streamed payments whose trailing window of length ``duration`` was changed by a batch.

    The window aggregates ``payments``, ``amount_cents`` and ``amount_count`` include ``history``, if provided.
    Only dates within ``duration`` of a changed payment are read, however far apart those payments are.
    """
    event_time = unix_micros("timestamp")
    origin = col("origin")
    changed_df = _select_activity(changes.added, "added")
    if changes.withdrawn is not None:
        changed_df = changed_df.unionByName(
            _select_activity(changes.withdrawn, "withdrawn")
        )
    user_bounds = changed_df.groupBy(*USER_KEY).agg(
        (F.min(event_time) - duration).alias("start"),
        (F.max(event_time) + duration).alias("end"),
    )
    bounds, stats = materialize_with_stats(
        user_bounds, bytes=estimate_broadcast_bytes([*USER_KEY, "start", "end"])
    )
    # Safe to collect: the size depends on the number of distinct days, not on message volume.
    day_ranges = (
        changed_df.select(
            period_index(event_time - duration, DAY),
            period_index(event_time + duration, DAY),
        )
        .distinct()
        .collect()
    )
    date_filter = is_on_days(
        day for first, last in day_ranges for day in range(first, last + 1)
    )

    def filter_to_bounds(df: DataFrame, origin_label: str) -> DataFrame:
        joined_df = join_smaller(
            df.filter(date_filter), bounds, USER_KEY, "inner", size=stats["bytes"]
        )
        return _select_activity(
            joined_df.filter(event_time.between(col("start"), col("end"))), origin_label
        )

    combined_df = changed_df.unionByName(filter_to_bounds(changes.earlier, "earlier"))
    is_active = origin != "withdrawn"
    if history is not None:
        history_only_df = filter_to_bounds(history, "stored").join(
            combined_df.filter(is_active), list(HISTORY_KEY), "left_anti"
        )
        combined_df = materialize(combined_df.unionByName(history_only_df))
    sums = {
        name: when(is_active, value)
        for name, value in {"payments": lit(1), **amount_sums(sent=True)}.items()
    }
    window = TimeWindow(
        duration, sums=sums | {"moves": as_indicator(origin.isin("added", "withdrawn"))}
    )
    return with_time_windows(combined_df, USER_KEY, [window]).filter(
        origin.isin("added", "earlier") & (col("moves") > 0)
    )


def stream_velocity_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Raise a velocity alert for each payment that is at least the user's fifth within ten minutes."""
    warehouse = Warehouse.of(spark, output)
    alerts = warehouse.keyed("velocity_alerts")

    def update_alerts(changes: BatchChanges, delivery: IdempotencyKey) -> None:
        windows, cleared_ids = changed_windows(changes, VELOCITY_WINDOW), None
        meets_threshold = col("payments") >= VELOCITY_LIMIT
        if changes.withdrawn is not None:
            windows = materialize(windows)
            affected_ids = union_by_name(
                [df.select("transaction_id") for df in (windows, changes.withdrawn)]
            ).distinct()
            cleared_ids = affected_ids.join(
                windows.filter(meets_threshold), "transaction_id", "left_anti"
            )
        recent_amount = when(
            col("amount_count") > 0, cents_to_units("amount_cents")
        ).alias("recent_amount")
        flagged_df = windows.filter(meets_threshold).select(
            *ID_COLUMNS, col("payments").alias("recent_count"), recent_amount
        )
        alerts.upsert(flagged_df, delivery, remove=cleared_ids)

    for_each_change(Stream("velocity_alerts", warehouse, inputs, stream), update_alerts)
    return alerts.read(VELOCITY_SCHEMA)


def _trailing_scores(windows: DataFrame) -> DataFrame:
    probability = amount_ratio_score(ratio_to_mean("amount_cents", "amount_count"))
    return windows.select(
        *ID_COLUMNS,
        "amount",
        col("payments").alias("transactions_last_30days"),
        mean("amount_cents", "amount_count").alias("avg_amount_last_30days"),
        probability.alias("fraud_probability"),
        alert_prediction(probability).alias("is_fraud_prediction"),
    )


def stream_trailing_rule_scores(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Score payments, however late, against the exact trailing 30-day mean of historical and streamed payments."""
    warehouse = Warehouse.of(spark, output)
    history = read_input(spark, inputs, "transactions_by_user")
    scores = warehouse.keyed("trailing_scores")

    def update_scores(changes: BatchChanges, delivery: IdempotencyKey) -> None:
        scores.upsert(
            _trailing_scores(changed_windows(changes, LONG_DAYS * DAY, history)),
            delivery,
        )

    for_each_change(
        Stream("trailing_scores", warehouse, inputs, stream),
        update_scores,
        reject_late=False,
    )
    return scores.read(SCORE_SCHEMA)
