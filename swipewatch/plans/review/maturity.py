"""Label maturity: how long it takes for a payment's fraud label to become reliable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from swipewatch.functions.clock import DAY, micros_between, period_index
from swipewatch.operators.joins import join_smaller
from swipewatch.plans.review.decisions import latest_verdicts
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.scratch import materialize


def label_maturity_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the distribution of fraud confirmation delays in whole days, with the cumulative share confirmed.

    Recent history with immature labels understates the fraud rate, so this shows how much of it to exclude from
    training and evaluation. The delay is measured from a payment's first attempt to its latest verdict.
    """
    history = read_input(spark, inputs, "transactions_by_user").select(
        "transaction_id", "timestamp"
    )
    confirmed = latest_verdicts(read_input(spark, inputs, "review_decisions")).filter(
        "verdict"
    )
    attempts = join_smaller(
        history, materialize(confirmed), ["transaction_id"], "inner"
    )
    delay_micros = greatest(F.max(micros_between("timestamp", "decided_at")), lit(0))
    delays = attempts.groupBy("transaction_id").agg(
        period_index(delay_micros, DAY).alias("days_after_payment")
    )
    per_day = delays.groupBy("days_after_payment").agg(
        count("*").alias("confirmed_count")
    )
    # The unpartitioned windows are safe because their input has only one row per day of delay.
    cumulative_count = F.sum("confirmed_count").over(
        Window.orderBy("days_after_payment")
    )
    return per_day.withColumn(
        "known_share",
        cumulative_count / F.sum("confirmed_count").over(Window.partitionBy()),
    )
