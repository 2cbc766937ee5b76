"""The most recent payments, per user and per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from swipewatch.operators.picks import top_per_key
from swipewatch.sources.inputs import Inputs, read_input

DISPLAY_COLUMNS = ("timestamp", "merchant", "location", "amount", "is_flagged_fraud")


def latest_payments_per_key(payments: DataFrame, key: str, count: int) -> DataFrame:
    """Return the latest ``count`` payments per key with their ``recency_rank``, breaking ties by ascending id."""
    return top_per_key(
        payments, [key], [desc("timestamp"), "transaction_id"], count, "recency_rank"
    )


def latest_user_transactions(
    spark: SparkSession, inputs: Inputs, *, count: int = 10
) -> DataFrame:
    """List each user's most recent payments, for history lookups."""
    recent = latest_payments_per_key(
        read_input(spark, inputs, "transactions_by_user"), "user_id", count
    )
    return recent.select("user_id", "recency_rank", "transaction_id", *DISPLAY_COLUMNS)


def latest_day_transactions(
    spark: SparkSession, inputs: Inputs, *, count: int = 100
) -> DataFrame:
    """List the most recent payments per stored ``date_bucket`` value, for monitoring."""
    recent = latest_payments_per_key(
        read_input(spark, inputs, "transactions_by_time"), "date_bucket", count
    )
    return recent.select(
        "date_bucket", "recency_rank", "transaction_id", "user_id", *DISPLAY_COLUMNS
    )
