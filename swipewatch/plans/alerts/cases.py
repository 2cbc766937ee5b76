"""Group related alerts into cases so that one analyst can review them together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from swipewatch.functions.clock import DAY
from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.operators.sessions import spans, with_session_start
from swipewatch.sources.inputs import Inputs, read_input

CASE_GAP = DAY


def alert_cases(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sessionize each user's alerts into cases with a one-day inactivity gap. The case ID is the first alert's ID."""
    alerts = read_input(spark, inputs, "fraud_alerts").dropna(
        subset=["user_id", "timestamp"]
    )
    intervals = spans(
        alerts,
        ["user_id"],
        CASE_GAP,
        F.min(struct("timestamp", "alert_id")).alias("first_alert"),
        count("*").alias("alerts"),
        F.sum(amount_in_cents()).alias("cents"),
        F.max("score").alias("score"),
    )
    cases = with_session_start(intervals, ["user_id"], CASE_GAP).groupBy(
        "user_id", col("run_start").alias("first_time")
    )
    return cases.agg(
        F.min("first_alert")["alert_id"].alias("case_id"),
        F.max("last_time").alias("last_time"),
        F.sum("alerts").alias("alert_count"),
        cents_to_units(F.sum("cents")).alias("total_amount"),
        F.max("score").alias("max_score"),
    ).select(
        "case_id",
        "user_id",
        "first_time",
        "last_time",
        "alert_count",
        "total_amount",
        "max_score",
    )
