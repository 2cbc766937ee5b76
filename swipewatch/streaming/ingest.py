"""Topic ingestion jobs: history updates, health metrics and heavy-hitter detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window

from swipewatch.functions.clock import SECOND
from swipewatch.functions.money import stored_amount
from swipewatch.operators.frequent import summarize_frequent
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.messages import (
    as_history_rows,
    arrival_delay,
    is_late,
    is_valid_message,
)
from swipewatch.sources.schemas import ddl
from swipewatch.sources.warehouse import Output, Warehouse
from swipewatch.streaming.runner import Stream, StreamOptions

HEALTH_SCHEMA = """
    topic_partition bigint, hour_start timestamp, message_count bigint, rejected_count bigint, late_count bigint,
    early_count bigint, max_delay_seconds double, last_offset bigint
"""

HEAVY_HITTER_DIMENSIONS = ("user_id", "merchant", "location")
HEAVY_HITTER_COUNTERS = 1000
HEAVY_HITTER_THRESHOLD = 0.01
_SUMMARY_SCHEMA = "dimension string, dimension_value string, weight bigint"
# A synthetic single-value dimension. Its weight is never decremented, so it is the exact message count.
_ALL_MESSAGES = "messages"


def stream_history_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Upsert topic messages into the per-user history. Messages are unlabeled, so existing labels are preserved."""
    warehouse = Warehouse.of(spark, output)
    history = warehouse.keyed("transactions_by_user")
    history.seed(read_input(spark, inputs, "transactions_by_user"))

    def upsert_history(messages: DataFrame, delivery: IdempotencyKey) -> None:
        history.upsert(
            as_history_rows(messages).withColumn("amount", stored_amount()), delivery
        )

    Stream("history_ingest", warehouse, inputs, stream).for_each_message_batch(
        upsert_history
    )
    return history.read(ddl("transactions_by_user"))


def stream_ingest_health(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Track hourly volume, invalid messages and delivery delay for each topic partition."""
    warehouse = Warehouse.of(spark, output)
    table = warehouse.keyed("ingest_health")
    job = Stream("ingest_health", warehouse, inputs, stream)
    messages = job.messages()
    if stream.forget_after:
        messages = messages.withWatermark("received_at", stream.forget_after)
    hourly_df = messages.groupBy(
        "topic_partition", window("received_at", "1 hour")
    ).agg(
        count("*").alias("message_count"),
        count_if(~is_valid_message()).alias("rejected_count"),
        count_if(is_late()).alias("late_count"),
        count_if(arrival_delay() < 0).alias("early_count"),
        (F.max(arrival_delay()) / SECOND).alias("max_delay_seconds"),
        F.max("topic_offset").alias("last_offset"),
    )
    job.for_each_batch(
        hourly_df.withColumn("hour_start", col("window.start")).drop("window"),
        table.upsert,
        "update",
    )
    return table.read(HEALTH_SCHEMA)


def _heavy_hitters(sketch: DataFrame) -> DataFrame:
    """Return all values that may exceed the frequency threshold, allowing for the sketch's maximum undercount."""
    is_total = col("dimension") == _ALL_MESSAGES
    # An unpartitioned window is safe here: the sketch has fewer than HEAVY_HITTER_COUNTERS rows per dimension.
    with_total_df = sketch.withColumn(
        "messages", F.max(when(is_total, col("weight"))).over(Window.partitionBy())
    )
    frequent_df = with_total_df.filter(
        ~is_total
        & (
            col("weight")
            >= (HEAVY_HITTER_THRESHOLD - 1 / HEAVY_HITTER_COUNTERS) * col("messages")
        )
    )
    return frequent_df.select(
        "dimension", "dimension_value", col("weight").alias("estimated_count")
    )


def approx_heavy_hitters(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Find the users, merchants and locations that make up over 1% of the stream, using a fixed-size sketch.

    Counts are underestimated by at most 0.1% of all usable messages.
    """
    warehouse = Warehouse.of(spark, output)
    sketch_table = warehouse.plain("frequent_values")

    def update_sketch(messages: DataFrame, delivery: IdempotencyKey) -> None:
        dimensions = messages.select(
            *HEAVY_HITTER_DIMENSIONS, lit("").alias(_ALL_MESSAGES)
        )
        values = (
            dimensions.unpivot([], None, "dimension", "dimension_value")
            .dropna()
            .withColumn("weight", lit(1))
        )
        counts = sketch_table.read(_SUMMARY_SCHEMA).unionByName(values)
        sketch_table.replace(
            summarize_frequent(
                counts, "dimension", "dimension_value", HEAVY_HITTER_COUNTERS
            ),
            delivery,
        )

    Stream("heavy_hitters", warehouse, inputs, stream).for_each_message_batch(
        update_sketch
    )
    return _heavy_hitters(sketch_table.read(_SUMMARY_SCHEMA))
