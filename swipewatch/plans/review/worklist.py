"""Prioritization of open review items for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.picks import last_per_key
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ID_COLUMNS
from swipewatch.sources.scratch import materialize


def review_worklist(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank payments pending review by expected loss: fraud score times amount.

    The queue itself is ordered by time, so a large old item can wait behind many small new ones. Payments with a
    decision or any reviewed row are excluded; the rest are deduplicated to their latest row. Refunds and null values
    have zero expected loss, and ties are ordered oldest first.
    """
    queue = read_input(spark, inputs, "flagged_transactions")
    decisions = read_input(spark, inputs, "review_decisions")
    output_columns = [*ID_COLUMNS, "merchant", "amount", "fraud_score"]
    items = last_per_key(
        queue.select(*output_columns, "is_reviewed"),
        ["transaction_id"],
        ["is_reviewed", "timestamp"],
    )
    decided_ids = decisions.select("transaction_id").distinct()
    pending = items.filter(~col("is_reviewed")).join(
        decided_ids, "transaction_id", "left_anti"
    )

    expected_loss = greatest(
        col("fraud_score").cast("double") * cents_to_units(amount_in_cents()), lit(0.0)
    )
    pending = materialize(
        pending.withColumns(
            {"amount_at_stake": expected_loss, "_urgency": -expected_loss}
        )
    )
    ranked = OrderedGroups(
        pending, [], ["_urgency", "timestamp", "transaction_id"]
    ).with_row_number("priority")
    return ranked.select("priority", *output_columns, "amount_at_stake")
