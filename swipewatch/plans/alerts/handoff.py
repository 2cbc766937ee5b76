"""Reconciliation of flagged payments across the history, the alerts table and the review queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from swipewatch.functions.flags import is_true
from swipewatch.operators.stacking import union_by_name
from swipewatch.sources.inputs import Inputs, read_input


def alert_handoff_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the payments that are flagged in the history, alerted on or queued for review, but not all three.

    The tables are unioned and aggregated instead of joined, so duplicate keys cannot cause join fan-out.
    """

    def read_audit_columns(table: str, **columns: Column) -> DataFrame:
        return (
            read_input(spark, inputs, table)
            .withColumns(columns)
            .select("transaction_id", *columns)
        )

    decision = col("decision")
    sources = [
        read_audit_columns("transactions_by_user", flagged=is_true("is_flagged_fraud")),
        read_audit_columns("fraud_alerts", alert=lit(True)),
        read_audit_columns("flagged_transactions", queued=lit(True)),
        read_audit_columns(
            "review_decisions",
            decision=struct("decided_at", "decision_id", "is_confirmed_fraud"),
        ).distinct(),
    ]
    is_flagged = F.max("flagged")
    audit = (
        union_by_name(sources)
        .groupBy("transaction_id")
        .agg(
            when(is_flagged, "flagged")
            .when(~is_flagged, "unflagged")
            .otherwise("absent")
            .alias("history_state"),
            count("alert").alias("alert_rows"),
            count("queued").alias("queue_rows"),
            count(decision).alias("decision_count"),
            F.max(
                when(decision.is_confirmed_fraud.isNotNull(), decision)
            ).is_confirmed_fraud.alias("is_confirmed_fraud"),
        )
    )
    return audit.filter(
        "int(history_state = 'flagged') + int(alert_rows > 0) + int(queue_rows > 0) IN (1, 2)"
    )
