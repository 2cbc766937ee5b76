"""Daily and sliding-window metrics, updated incrementally from the stream.

Each payment is counted once, unless it is more than a day late. Lateness is measured against the message's arrival
time rather than a watermark, which a single producer with clock skew could advance. Each batch is merged into
the stored aggregates, and the result is independent of micro-batch boundaries.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnotnull, lit, sequence

from swipewatch.functions.clock import day_number, format_day_number, utc_date
from swipewatch.functions.flags import is_card_not_present, as_indicator
from swipewatch.functions.rules import amount_location_rules, is_alert, is_high_amount
from swipewatch.operators.joins import (
    build_key_filter,
    filter_by_batch_keys,
    without_keys_of,
)
from swipewatch.operators.rollup import Rollup
from swipewatch.operators.stacking import union_by_name
from swipewatch.plans.statistics.daily import (
    ACTIVITY_SCHEMA,
    DIMENSION_METRICS_SCHEMA,
    activity_rollup,
    dated,
    dimension_rollup,
    with_habits,
)
from swipewatch.session import run_concurrently
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.scratch import materialize
from swipewatch.sources.tables import KeyedTable
from swipewatch.sources.warehouse import Output, Warehouse
from swipewatch.streaming.deduplication import BatchChanges, for_each_change
from swipewatch.streaming.runner import Stream, StreamOptions

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
WINDOW_SCHEMA = """
    location string, window_start timestamp, transaction_count bigint, card_not_present_count bigint,
    high_amount_count bigint, max_amount double
"""


def _update_rollup(
    rollup: Rollup,
    table: KeyedTable,
    keyed: Callable[[DataFrame], DataFrame],
    changes: BatchChanges,
    delivery: IdempotencyKey,
) -> None:
    """Apply a batch's changes to a stored rollup. ``keyed`` adds the grouping keys, each spanning at most two days.

    A max aggregate is not invertible, so groups with retracted payments are recomputed from the current payments.
    """
    if changes.withdrawn is None or table.has(delivery):
        rollup.add_to(table, keyed(changes.added), delivery)
        return
    stale_df = materialize(rollup.of(keyed(changes.withdrawn)))
    scan_days = changes.withdrawn.select(
        explode(sequence(day_number() - 1, day_number() + 1)).alias("day")
    )
    candidates = changes.current().filter(
        col("date").isin(
            scan_days.agg(collect_set(format_day_number("day"))).first()[0]
        )
    )
    recomputed_df = materialize(
        rollup.of(filter_by_batch_keys(keyed(candidates), stale_df, rollup.keys))
    )
    incremental_df = without_keys_of(
        rollup.added_to(table, keyed(changes.added)), stale_df, rollup.keys
    )
    table.upsert(
        incremental_df.unionByName(recomputed_df),
        delivery,
        remove=without_keys_of(stale_df, recomputed_df, rollup.keys),
    )


def stream_daily_metrics(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain daily merchant and location metrics. Messages are unlabeled, so rule alerts count as fraud."""
    warehouse = Warehouse.of(spark, output)
    tables = {
        dimension: warehouse.keyed(f"{dimension}_metrics")
        for dimension in ("merchant", "location")
    }
    is_fraud = is_alert(amount_location_rules()["score"])

    def update_table(
        dimension: str, changes: BatchChanges, delivery: IdempotencyKey
    ) -> None:
        _update_rollup(
            dimension_rollup(dimension, is_fraud, sent=True),
            tables[dimension],
            partial(dated, key=dimension),
            changes,
            delivery,
        )

    def update_metrics(changes: BatchChanges, delivery: IdempotencyKey) -> None:
        run_concurrently(
            spark,
            *(
                partial(update_table, dimension, changes, delivery)
                for dimension in tables
            ),
        )

    def read_metrics(dimension: str) -> DataFrame:
        metrics = tables[dimension].read(
            f"{dimension} string, date string, {DIMENSION_METRICS_SCHEMA}"
        )
        return metrics.select(lit(dimension).alias("dimension"), "*").withColumnRenamed(
            dimension, "dimension_value"
        )

    for_each_change(Stream("daily_metrics", warehouse, inputs, stream), update_metrics)
    return union_by_name([read_metrics(dimension) for dimension in tables])


def stream_user_activity_daily(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain daily user activity metrics, comparing each payment with the user's stored profile."""
    warehouse = Warehouse.of(spark, output)
    table = warehouse.keyed("user_activity_metrics")

    def join_user_profiles(payments: DataFrame) -> DataFrame:
        profiles = read_input(spark, inputs, "user_profiles")
        user_filter = build_key_filter(payments, "user_id")
        return with_habits(
            payments, user_filter(profiles) if user_filter else profiles.limit(0)
        )

    update_metrics = partial(
        _update_rollup, activity_rollup(sent=True), table, join_user_profiles
    )
    for_each_change(Stream("user_activity", warehouse, inputs, stream), update_metrics)
    return table.read(ACTIVITY_SCHEMA)


def stream_location_sliding_metrics(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain per-location metrics over one-hour windows that slide every fifteen minutes."""
    warehouse = Warehouse.of(spark, output)
    table = warehouse.keyed("location_windows")
    rollup = Rollup(
        table.key,
        sums={
            "transaction_count": lit(1),
            "card_not_present_count": as_indicator(is_card_not_present()),
            "high_amount_count": as_indicator(is_high_amount()),
        },
        maxima={"max_amount": col("amount")},
    )

    def assign_windows(payments: DataFrame) -> DataFrame:
        window = F.window("timestamp", WINDOW_LENGTH, WINDOW_SLIDE)
        windowed_df = payments.filter(isnotnull("location")).withColumn(
            "window_start", window["start"]
        )
        return windowed_df.withColumn("date", utc_date("window_start"))

    update_metrics = partial(_update_rollup, rollup, table, assign_windows)
    for_each_change(
        Stream("location_windows", warehouse, inputs, stream), update_metrics
    )
    return table.read(WINDOW_SCHEMA)
