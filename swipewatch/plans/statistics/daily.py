"""Daily user, merchant and location metrics tables. The streaming jobs maintain them with the same rollups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, isnotnull, lit

from swipewatch.functions.clock import utc_date
from swipewatch.functions.flags import is_true, as_indicator
from swipewatch.functions.money import (
    amount_sums,
    has_message_amounts,
    mean,
    cents_to_units,
)
from swipewatch.operators.joins import join_smaller
from swipewatch.operators.rollup import Rollup
from swipewatch.sources.inputs import Inputs, read_history_and_profiles, read_input
from swipewatch.sources.warehouse import Output, Warehouse

DIMENSION_METRICS_SCHEMA = "transaction_count bigint, fraud_count bigint, total_amount double, avg_transaction_amount double"
ACTIVITY_SCHEMA = """
    user_id string, date string, transaction_count bigint, total_amount double, avg_transaction_amount double,
    unusual_locations_count bigint, unusual_merchants_count bigint
"""


def _daily_rollup(key: str, sent: bool, **count_conditions: Column) -> Rollup:
    counts = {
        name: as_indicator(condition) for name, condition in count_conditions.items()
    }
    return Rollup(
        (key, "date"),
        sums={"transaction_count": lit(1), **amount_sums(sent), **counts},
        derived={
            "total_amount": cents_to_units("amount_cents"),
            "avg_transaction_amount": mean("amount_cents", "amount_count"),
        },
    )


def dated(payments: DataFrame, key: str) -> DataFrame:
    """Drop payments with a null ``key`` and add the UTC ``date`` column."""
    return payments.dropna(subset=key).withColumn("date", utc_date())


def dimension_rollup(dimension: str, is_fraud: Column, sent: bool) -> Rollup:
    """Build the daily metrics rollup by ``merchant`` or ``location``."""
    return _daily_rollup(dimension, sent, fraud_count=is_fraud)


def dimension_metrics(history: DataFrame, dimension: str) -> DataFrame:
    """Compute daily metrics from labelled payments, counting flagged payments as fraud."""
    return dimension_rollup(
        dimension, col("is_flagged_fraud"), has_message_amounts(history)
    ).of(dated(history, dimension))


def _is_unusual(dimension: str) -> Column:
    usual_column = f"usual_{dimension}s"
    return (
        isnotnull(usual_column)
        & isnotnull(dimension)
        & ~is_true(array_contains(usual_column, col(dimension)))
    )


def activity_rollup(sent: bool = False) -> Rollup:
    """Build the daily user rollup for :func:`with_habits` output. A null ``usual_*`` list marks nothing as unusual."""
    unusual_conditions = {
        f"unusual_{dimension}s_count": _is_unusual(dimension)
        for dimension in ("location", "merchant")
    }
    return _daily_rollup("user_id", sent, **unusual_conditions)


def with_habits(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich payments with the UTC date and their user's usual merchants and locations."""
    habits = profiles.select("user_id", "usual_merchants", "usual_locations")
    return join_smaller(dated(payments, "user_id"), habits, ["user_id"], "left")


def _store_dimension_metrics(
    warehouse: Warehouse, inputs: Inputs, dimension: str
) -> DataFrame:
    table = warehouse.keyed(f"{dimension}_metrics")
    table.upsert(
        dimension_metrics(
            read_input(warehouse.spark, inputs, "transactions_by_user"), dimension
        )
    )
    return table.read(f"{dimension} string, date string, {DIMENSION_METRICS_SCHEMA}")


def merchant_metrics_daily(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Upsert daily payment counts, flagged fraud counts and amounts per merchant."""
    return _store_dimension_metrics(Warehouse.of(spark, output), inputs, "merchant")


def location_metrics_daily(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Upsert daily payment counts, flagged fraud counts and amounts per location."""
    return _store_dimension_metrics(Warehouse.of(spark, output), inputs, "location")


def user_activity_daily(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Upsert each user's daily spending and counts of payments outside their usual merchants and locations."""
    history, profiles = read_history_and_profiles(spark, inputs)
    table = Warehouse.of(spark, output).keyed("user_activity_metrics")
    table.upsert(activity_rollup().of(with_habits(history, profiles)))
    return table.read(ACTIVITY_SCHEMA)
