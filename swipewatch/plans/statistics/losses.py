"""Fraud losses and missed fraud by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, grouping_id, when

from swipewatch.functions.flags import is_true, zero_if_null
from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.sources.inputs import Inputs, read_input

DIMENSIONS = ("spending_pattern", "card_type", "card_present")


def fraud_loss_by_segment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report flagged, confirmed and missed fraud by spending pattern, card type and card presence, with all subtotals.

    ``rolled_up`` is the grouping id, a bitmask of the aggregated dimensions (4, 2, 1 in order); 7 is the grand total.
    """
    is_flagged = is_true("is_flagged_fraud")
    is_confirmed = is_true("is_confirmed_fraud")
    counts = {
        "transaction_count": count("*"),
        "flagged_count": count_if(is_flagged),
        "confirmed_count": count_if(is_confirmed),
        "missed_count": count_if(is_confirmed & ~is_flagged),
    }
    measures = {
        **counts,
        "confirmed_cents": zero_if_null(F.sum(when(is_confirmed, amount_in_cents()))),
    }
    measure_sums = [F.sum(name).alias(name) for name in measures]

    by_user = read_input(spark, inputs, "transactions_by_user").groupBy(
        "user_id", "card_type", "card_present"
    )
    patterns = read_input(spark, inputs, "user_profiles").select(
        "user_id", "spending_pattern"
    )
    per_user = by_user.agg(*(expr.alias(name) for name, expr in measures.items())).join(
        patterns, "user_id", "left"
    )
    per_segment = per_user.groupBy(*DIMENSIONS).agg(*measure_sums)
    cube = per_segment.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"), *measure_sums
    )
    return cube.select(
        "rolled_up",
        *DIMENSIONS,
        *counts,
        cents_to_units("confirmed_cents").alias("confirmed_amount")
    )
