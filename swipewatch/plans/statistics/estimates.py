"""Approximate statistics from mergeable sketches, whose size does not grow with the number of payments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
    xxhash64,
)

from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.plans.statistics.daily import dated
from swipewatch.plans.statistics.totals import spending_totals
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.warehouse import Output, Warehouse

# 2**13 HyperLogLog registers give a standard error of about 1.2% and near-exact counts at low cardinality.
SKETCH_BITS = 13
# A percentile's rank error is at most 1/2000 of the group size.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ACTIVE_USER_WINDOWS = {"users_1day": 1, "users_7days": 7, "users_30days": 30}


def _user_sketch() -> Column:
    """Aggregate user ids into an HLL sketch, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)


def approx_merchant_statistics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the merchant statistics in a single shuffle, with an approximate distinct user count."""
    count_agg, *amount_aggs = spending_totals()
    by_merchant = read_input(spark, inputs, "transactions_by_user").groupBy("merchant")
    return by_merchant.agg(
        count_agg,
        hll_sketch_estimate(_user_sketch()).alias("unique_users"),
        *amount_aggs
    )


def approx_amount_percentiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each merchant's median, 90th and 99th percentile amount, as a basis for amount limits."""
    payments = read_input(spark, inputs, "transactions_by_user").filter(
        isnotnull("amount")
    )
    percentile_cents = percentile_approx(
        amount_in_cents(), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = (
        cents_to_units(percentile_cents[index]).alias(name)
        for index, name in enumerate(PERCENTILES)
    )
    return payments.groupBy("merchant").agg(
        count("*").alias("amount_count"), *percentiles
    )


def active_users(sketches: DataFrame, window_days: dict[str, int]) -> DataFrame:
    """Merge daily sketches to estimate each location's distinct users over trailing windows ending on each date."""
    by_day = Window.partitionBy("location").orderBy(unix_date(col("date").cast("date")))
    merged = {
        name: hll_union_agg("users").over(by_day.rangeBetween(1 - days, 0))
        for name, days in window_days.items()
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()
    )
    return sketches.select("location", "date", *estimates)


def approx_trailing_active_users(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Estimate distinct users per location and day over trailing 1-, 7- and 30-day windows.

    One sketch is stored per location and day, so :func:`active_users` can also compute any other window length.
    """
    payments = dated(read_input(spark, inputs, "transactions_by_user"), "location")
    sketches = Warehouse.of(spark, output).keyed("location_user_sketches")
    sketches.upsert(
        payments.groupBy("location", "date").agg(_user_sketch().alias("users"))
    )
    return active_users(sketches.read(), ACTIVE_USER_WINDOWS)
