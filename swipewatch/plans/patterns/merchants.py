"""Merchant-level fraud patterns: fraud rate spikes and common points of purchase."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from swipewatch.functions.clock import (
    DAY,
    day_number,
    format_day_number,
    micros_between,
)
from swipewatch.functions.flags import zero_if_null
from swipewatch.operators.joins import estimate_broadcast_bytes, join_smaller
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.scratch import materialize_with_stats

BASELINE_DAYS = 30
SPIKE_FACTOR = 3
MIN_SPIKE_FRAUDS = 3
EXPOSURE_WINDOW = 30 * DAY
MIN_VICTIMS = 2


def _exact_product(left: str, right: str) -> Column:
    return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")


def merchant_fraud_spikes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find days on which a merchant's flagged payment rate exceeds three times its rate over the previous 30 days."""
    payments = read_input(spark, inputs, "transactions_by_user").filter(
        isnotnull("merchant")
    )
    daily = payments.groupBy("merchant", day_number().alias("day")).agg(
        count("*").alias("transaction_count"),
        count_if("is_flagged_fraud").alias("fraud_count"),
    )
    baseline_window = (
        Window.partitionBy("merchant").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = daily.withColumns(
        {
            "frauds_before": zero_if_null(F.sum("fraud_count").over(baseline_window)),
            "payments_before": coalesce(
                F.sum("transaction_count").over(baseline_window), lit(1)
            ),
        }
    )
    # Cross-multiply the rates to avoid rounding errors, so exactly three times the baseline is not a spike.
    scaled_rate = _exact_product("fraud_count", "payments_before")
    scaled_baseline = _exact_product("frauds_before", "transaction_count")
    return with_baseline.filter(
        (scaled_rate > SPIKE_FACTOR * scaled_baseline)
        & (col("fraud_count") >= MIN_SPIKE_FRAUDS)
    ).select(
        "merchant",
        format_day_number("day").alias("date"),
        "transaction_count",
        "fraud_count",
        (col("fraud_count") / col("transaction_count")).alias("fraud_rate"),
        (col("frauds_before") / col("payments_before")).alias("baseline_rate"),
    )


def common_purchase_points(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find merchants where several victims paid in the 30 days before their first confirmed fraud.

    Such a merchant may be the point of compromise. ``lift`` is the share of those victims among its
    customers divided by the share of victims among all users.
    """
    history = read_input(spark, inputs, "transactions_by_user")
    first_fraud = F.min(when(col("is_confirmed_fraud"), col("timestamp"))).alias(
        "fraud_start"
    )
    is_victim = isnotnull("fraud_start")
    users, stats = materialize_with_stats(
        history.groupBy("user_id").agg(first_fraud),
        victim_share=try_divide(count_if(is_victim), count("*")),
        victim_bytes=estimate_broadcast_bytes(["user_id", "fraud_start"], is_victim),
    )
    payments = history.filter(isnotnull("merchant")).select(
        "user_id", "merchant", "timestamp"
    )
    payments = join_smaller(
        payments,
        users.filter(is_victim),
        ["user_id"],
        "left",
        size=stats["victim_bytes"],
    )
    is_exposed = micros_between("timestamp", "fraud_start").between(1, EXPOSURE_WINDOW)
    customers = payments.groupBy("merchant", "user_id").agg(
        bool_or(is_exposed).alias("exposed")
    )
    merchants = customers.groupBy("merchant").agg(
        count_if("exposed").alias("victim_count"), count("*").alias("customer_count")
    )
    lift = try_divide(
        col("victim_count") / col("customer_count"), lit(stats["victim_share"])
    )
    return merchants.filter(col("victim_count") >= MIN_VICTIMS).withColumn("lift", lift)
