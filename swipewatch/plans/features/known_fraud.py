"""Point-in-time fraud history features for merchants and users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    try_divide,
    when,
)

from swipewatch.functions.flags import as_indicator, zero_if_null
from swipewatch.operators.joins import filter_by_batch_keys
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.spread_windows import with_time_windows
from swipewatch.operators.stacking import union_by_name
from swipewatch.operators.time_windows import TimeWindow
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ID_COLUMNS
from swipewatch.sources.scratch import materialize

_ID = ["transaction_id"]
_PAYMENT_GROUP_KEY = [*_ID, "user_id", "merchant"]


def _verdict_transitions(decisions: DataFrame) -> DataFrame:
    """Return each transaction's verdict changes: ``turn`` is 1 when fraud is confirmed and -1 when it is reversed."""
    by_decision_time = decisions.dropna(subset="is_confirmed_fraud").groupBy(
        *_ID, col("decided_at").alias("timestamp")
    )
    verdicts = materialize(
        by_decision_time.agg(
            max_by(as_indicator("is_confirmed_fraud"), "decision_id").alias("verdict")
        )
    )
    lagged = OrderedGroups(verdicts, _ID, ["timestamp"]).with_previous(
        {"before": "verdict"}
    )
    transitions = lagged.select(
        *_ID, "timestamp", (col("verdict") - zero_if_null("before")).alias("turn")
    )
    return materialize(transitions.filter("turn != 0"))


def _fraud_count_deltas(payments: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the timestamped changes (``frauds``) to the known fraud count of each user and merchant.

    A transition applies to all existing rows of its transaction id, and later rows inherit the current verdict.
    Both come from one ordered event sequence, which avoids a many-to-many join between retries and decisions.
    """
    reviewed = materialize(filter_by_batch_keys(payments, transitions, _ID))
    events = materialize(
        union_by_name(
            [
                reviewed,
                reviewed.select(*_PAYMENT_GROUP_KEY).distinct().join(transitions, _ID),
            ]
        )
    )
    # Pack two values into one running sum: twice the cumulative row count, plus 1 while the verdict is fraud.
    running_totals = OrderedGroups(
        events, _PAYMENT_GROUP_KEY, ["timestamp", "turn"]
    ).with_running_sum("tally", coalesce("turn", lit(2)))
    fraud_delta = expr("coalesce(turn * (tally div 2), tally % 2)").alias("frauds")
    return running_totals.select(*payments.columns, fraud_delta).filter("frauds != 0")


def known_fraud_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count prior payments and known frauds for each payment's merchant and user, as of the payment time.

    Only verdicts issued before the payment count, and a reversal decrements the count from its timestamp onward.
    These features can therefore be used for training without label leakage.
    """
    payments = read_input(spark, inputs, "transactions_by_user").select(
        *ID_COLUMNS, "merchant"
    )
    fraud_deltas = _fraud_count_deltas(
        payments, _verdict_transitions(read_input(spark, inputs, "review_decisions"))
    )
    events = union_by_name([payments, materialize(fraud_deltas)])
    is_payment = isnull("frauds")

    def with_prior_counts(df: DataFrame, prefix: str, key: str) -> DataFrame:
        measures = {
            f"{prefix}_prior_count": as_indicator(is_payment),
            f"{prefix}_known_frauds": col("frauds"),
        }
        sums = {
            column: when(isnotnull(key), value) for column, value in measures.items()
        }
        return with_time_windows(
            df, [key], [TimeWindow(back=None, strict=True, sums=sums)]
        )

    features = with_prior_counts(
        materialize(with_prior_counts(events, "merchant", "merchant")),
        "user",
        "user_id",
    )
    return features.filter(is_payment).select(
        *payments.columns,
        "merchant_prior_count",
        "merchant_known_frauds",
        try_divide("merchant_known_frauds", "merchant_prior_count").alias(
            "merchant_fraud_rate"
        ),
        "user_prior_count",
        "user_known_frauds",
    )
