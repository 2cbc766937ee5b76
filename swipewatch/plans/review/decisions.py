"""Queries on the decision log, in which later decisions supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from swipewatch.operators.picks import last_per_key


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each transaction id, breaking ties by the highest ``decision_id``."""
    return last_per_key(decisions, ["transaction_id"], ["decided_at", "decision_id"])


def latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each transaction id, ignoring decisions that have no verdict."""
    latest = latest_decisions(
        decisions.filter(isnotnull("is_confirmed_fraud")).drop("review_notes")
    )
    return latest.select(
        "transaction_id", "decided_at", col("is_confirmed_fraud").alias("verdict")
    )
