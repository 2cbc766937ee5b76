"""Load the review queue and apply decisions to it. Open and reviewed items are stored in separate partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, unix_micros, when

from swipewatch.functions.money import stored_amount
from swipewatch.functions.rules import amount_location_rules, is_alert
from swipewatch.operators.joins import lookup_join
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.picks import last_per_key
from swipewatch.plans.ingestion.decoding import receive_messages
from swipewatch.plans.review.decisions import latest_decisions
from swipewatch.session import run_concurrently
from swipewatch.sources.inputs import Inputs, conform_to_schema, read_input
from swipewatch.sources.messages import last_per_transaction
from swipewatch.sources.schemas import PAYMENT_SCHEMA
from swipewatch.sources.warehouse import Output, Warehouse

QUEUE_TABLE = "flagged_transactions"


def _exclude_queued(df: DataFrame, queue: DataFrame) -> DataFrame:
    return lookup_join(
        df, queue.select("transaction_id").distinct(), ["transaction_id"], "left_anti"
    )


def new_queue_items(messages: DataFrame, queue: DataFrame) -> DataFrame:
    """Build open items for payments not already queued whose latest message triggers a rule alert."""
    payments = last_per_transaction(messages).withColumn(
        "fraud_score", amount_location_rules()["score"]
    )
    flagged = payments.filter(is_alert(col("fraud_score")))
    unqueued = flagged.join(
        queue.select("transaction_id").distinct(), "transaction_id", "left_anti"
    )
    new_items = unqueued.withColumns(
        {
            "is_reviewed": lit(False),
            "review_notes": lit(None),
            "amount": stored_amount(),
        }
    )
    return conform_to_schema(new_items, QUEUE_TABLE)


def with_queue_position(queue: DataFrame) -> DataFrame:
    """Add ``queue_position``, numbering open and reviewed items separately, newest first."""
    with_sort_key = queue.withColumn("age", -unix_micros("timestamp"))
    return (
        OrderedGroups(with_sort_key, ["is_reviewed"], ["age", "transaction_id"])
        .with_row_number("queue_position")
        .drop("age")
    )


def review_queue_load(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Add newly flagged payments from the topic to the review queue, and return the queue numbered newest first."""
    warehouse = Warehouse.of(spark, output)
    queue = warehouse.keyed(QUEUE_TABLE)
    messages, _ = run_concurrently(
        spark,
        lambda: receive_messages(spark, inputs, warehouse.quarantine("review_queue")),
        lambda: queue.seed(read_input(spark, inputs, QUEUE_TABLE)),
    )
    queue.upsert(new_queue_items(messages, queue.read()))
    return with_queue_position(conform_to_schema(queue.read(), QUEUE_TABLE))


def apply_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Mark queue items that have a decision as reviewed. Items are deduplicated, preferring the reviewed row."""
    items = last_per_key(
        conform_to_schema(queue, QUEUE_TABLE),
        ["timestamp", "transaction_id"],
        ["is_reviewed"],
    )
    current_decisions = latest_decisions(decisions).withColumnRenamed(
        "review_notes", "decision_notes"
    )
    is_decided = isnotnull("decided_at")
    return lookup_join(items, current_decisions, ["transaction_id"]).select(
        "timestamp",
        "transaction_id",
        (col("is_reviewed") | is_decided).alias("is_reviewed"),
        "user_id",
        *PAYMENT_SCHEMA,
        "fraud_score",
        when(is_decided, col("decision_notes"))
        .otherwise(col("review_notes"))
        .alias("review_notes"),
        "is_confirmed_fraud",
        "decided_at",
    )


def review_decision_merge(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Apply the decision log to the review queue, moving decided items from open to reviewed.

    Decisions on payments that were never queued are written to ``unmatched_decisions``.
    """
    warehouse = Warehouse.of(spark, output)
    table = warehouse.keyed(QUEUE_TABLE)
    decisions = read_input(spark, inputs, "review_decisions")
    queue = table.read() if table.exists() else read_input(spark, inputs, QUEUE_TABLE)
    run_concurrently(
        spark,
        lambda: table.replace(apply_decisions(queue, decisions)),
        lambda: warehouse.plain("unmatched_decisions").replace(
            _exclude_queued(decisions.distinct(), queue)
        ),
    )
    return table.read()
