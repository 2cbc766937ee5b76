"""Fraud patterns in a single card's payment sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from swipewatch.functions.clock import HOUR, MINUTE, SECOND, micros_between
from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.operators.joins import lookup_join
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.picks import first_per_key
from swipewatch.operators.sessions import time_bucket, spans, with_session_start
from swipewatch.operators.skew import find_hot_keys
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ID_COLUMNS
from swipewatch.sources.scratch import materialize_with_stats

MAX_PROBE_AMOUNT = 5
PROBE_GAP = 10 * MINUTE
MIN_PROBES = 5
TRAVEL_TIME = HOUR
DOUBLE_CHARGE_GAP = 2 * MINUTE

PAYMENT_ORDER = ("timestamp", "transaction_id")


def deduplicate_retries(payments: DataFrame) -> DataFrame:
    """Keep the earliest row for each user and transaction id."""
    return first_per_key(payments, ["user_id", "transaction_id"], ["timestamp"])


def _filter_within_gap(
    payments: OrderedGroups, max_gap: int, **lag_columns: str
) -> DataFrame:
    """Keep rows within ``max_gap`` of the previous row, adding that row's id, ``lag_columns`` and ``gap_seconds``."""
    lagged = payments.with_previous(
        {
            "prev_transaction_id": "transaction_id",
            "prev_time": "timestamp",
            **lag_columns,
        }
    )
    elapsed = micros_between("prev_time", "timestamp")
    return lagged.filter(elapsed <= max_gap).withColumn("gap_seconds", elapsed / SECOND)


def card_testing_bursts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find bursts of five or more small card-not-present charges, minutes apart, that suggest card testing."""
    history = read_input(spark, inputs, "transactions_by_user")
    small_charges = history.filter(
        ~col("card_present") & (col("amount") > 0) & (col("amount") <= MAX_PROBE_AMOUNT)
    )
    probes = deduplicate_retries(
        small_charges.select(*ID_COLUMNS, "merchant", "amount")
    )
    probes, stats = materialize_with_stats(probes, rows=count("*"))

    bucketed = probes.select("*", time_bucket(PROBE_GAP))
    bucket_keys = ["user_id", "slot"]
    session_starts = with_session_start(
        spans(probes, ["user_id"], PROBE_GAP), ["user_id"], PROBE_GAP
    ).select(*bucket_keys, "run_start")
    sessionized = lookup_join(
        bucketed,
        session_starts,
        bucket_keys,
        "inner",
        hot=find_hot_keys(bucketed, bucket_keys, stats["rows"]),
    )
    sessions = sessionized.groupBy("user_id", col("run_start").alias("first_time")).agg(
        F.max("timestamp").alias("last_time"),
        count("*").alias("probe_count"),
        count_distinct("merchant").alias("merchant_count"),
        cents_to_units(F.sum(amount_in_cents())).alias("total_amount"),
    )
    return sessions.filter(col("probe_count") >= MIN_PROBES)


def rapid_location_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find consecutive card-present payments at different locations within an hour, a sign of card cloning."""
    card_present = read_input(spark, inputs, "transactions_by_user").filter(
        col("card_present") & isnotnull("location")
    )
    within_gap = _filter_within_gap(
        OrderedGroups(card_present, ["user_id"], PAYMENT_ORDER),
        TRAVEL_TIME,
        prev_location="location",
    )
    location_changes = within_gap.filter(col("location") != col("prev_location"))
    return location_changes.select(
        *ID_COLUMNS, "location", "prev_transaction_id", "prev_location", "gap_seconds"
    )


def duplicate_charges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find charges that repeat the same user, merchant and amount within two minutes under a new transaction id."""
    history = read_input(spark, inputs, "transactions_by_user").select(
        *ID_COLUMNS, "merchant", "amount"
    )
    charges = deduplicate_retries(history).filter(
        isnotnull("merchant") & (col("amount") > 0)
    )
    charge_groups = OrderedGroups(
        charges, ["user_id", "merchant", "amount"], PAYMENT_ORDER, like=history
    )
    return _filter_within_gap(charge_groups, DOUBLE_CHARGE_GAP).select(
        *history.columns, "prev_transaction_id", "gap_seconds"
    )
