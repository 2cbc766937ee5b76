"""Fraud patterns in the charges and refunds of a user-merchant pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from swipewatch.features.pairs import PAIR_KEYS
from swipewatch.functions.clock import HOUR
from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.functions.rules import HIGH_AMOUNT
from swipewatch.operators.joins import filter_by_batch_keys
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.spread_windows import with_time_windows
from swipewatch.operators.time_windows import TimeWindow
from swipewatch.plans.patterns.cards import deduplicate_retries
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ID_COLUMNS
from swipewatch.sources.scratch import materialize

SPLIT_WINDOW = HOUR


def _read_merchant_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    history = read_input(spark, inputs, "transactions_by_user").select(
        *ID_COLUMNS, "merchant", "amount"
    )
    return history.dropna(subset=["merchant", "amount"])


def split_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find charges within the high-amount limit whose one-hour total per user and merchant exceeds it.

    Splitting a purchase is the simplest way to evade the amount rule. Retried charges are deduplicated.
    """
    within_limit = _read_merchant_payments(spark, inputs).filter(
        (col("amount") > 0) & (col("amount") <= HIGH_AMOUNT)
    )
    window = TimeWindow(
        SPLIT_WINDOW, sums={"charge_count": lit(1), "combined_cents": amount_in_cents()}
    )
    charges = with_time_windows(
        materialize(deduplicate_retries(within_limit)), PAIR_KEYS, [window]
    )
    combined = charges.select(
        *within_limit.columns,
        "charge_count",
        cents_to_units("combined_cents").alias("combined_amount")
    )
    return combined.filter(col("combined_amount") > HIGH_AMOUNT)


def unbacked_refunds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find refunds that leave a user's cumulative refunds at a merchant above their recorded spend there.

    No rule checks negative amounts, and such refunds are a way to cash out point-of-sale fraud. Retried payments
    are deduplicated, and purchases sort before refunds with the same timestamp.
    """
    history = _read_merchant_payments(spark, inputs)
    is_refund = col("amount") < 0
    refunded_pair_payments = filter_by_batch_keys(
        deduplicate_retries(history), history.filter(is_refund), PAIR_KEYS
    )
    payments = materialize(refunded_pair_payments.withColumn("is_refund", is_refund))
    ordered = OrderedGroups(
        payments, PAIR_KEYS, ["timestamp", "is_refund", "transaction_id"]
    )
    excess_refunds = ordered.with_running_sum("balance", amount_in_cents()).filter(
        is_refund & (col("balance") < 0)
    )
    return excess_refunds.select(
        *history.columns,
        cents_to_units(-greatest("balance", amount_in_cents())).alias("unbacked_amount")
    )
