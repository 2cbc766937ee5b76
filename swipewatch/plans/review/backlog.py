"""Review queue backlog and throughput metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from swipewatch.functions.clock import (
    HOUR,
    day_number,
    format_day_number,
    micros_between,
)
from swipewatch.sources.inputs import Inputs, read_input


def review_backlog_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily review queue metrics: items opened, items closed, backlog and mean time to a decision.

    An item closes at its first decision, regardless of the verdict, but never earlier than its open time.
    """
    queue = read_input(spark, inputs, "flagged_transactions")
    decisions = read_input(spark, inputs, "review_decisions")
    opened = queue.groupBy("transaction_id").agg(F.min("timestamp").alias("opened_at"))
    decided = decisions.groupBy("transaction_id").agg(
        F.min("decided_at").alias("decided_at")
    )
    closed_at = when(isnotnull("decided_at"), greatest("opened_at", "decided_at"))

    open_event = day_number("opened_at"), lit(None)
    close_event = day_number(closed_at), micros_between("opened_at", closed_at) / HOUR
    items = opened.join(decided, "transaction_id", "left")
    events = items.select(
        stack(lit(2), *open_event, *close_event).alias("day", "hours")
    ).dropna(subset="day")
    per_day = events.groupBy("day").agg(
        count_if(isnull("hours")).alias("opened_count"),
        count("hours").alias("closed_count"),
        avg("hours").alias("avg_hours_to_close"),
    )
    # The unpartitioned window is safe because its input has only one row per calendar day.
    backlog = F.sum(col("opened_count") - col("closed_count")).over(
        Window.orderBy("day")
    )
    return per_day.select(
        format_day_number("day").alias("date"),
        "opened_count",
        "closed_count",
        backlog.alias("backlog"),
        "avg_hours_to_close",
    )
