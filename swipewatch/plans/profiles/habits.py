"""Derive each user's usual merchants and locations from their transaction history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    sort_array,
    struct,
    when,
)

from swipewatch.functions.flags import is_true
from swipewatch.operators.picks import top_per_key
from swipewatch.sources.inputs import Inputs, read_input

TOP_N_BY_KIND = {"merchant": 8, "location": 3}


def _collect_usual_values(kind: str) -> Column:
    is_top_n = (col("kind") == kind) & (col("place") <= TOP_N_BY_KIND[kind])
    return sort_array(collect_list(when(is_top_n, struct("place", "value"))))[
        "value"
    ].alias(f"usual_{kind}s")


def usual_habits_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recompute each user's usual merchants and locations, most frequent first, excluding confirmed fraud."""
    non_fraud = read_input(spark, inputs, "transactions_by_user").filter(
        ~is_true("is_confirmed_fraud")
    )
    unpivoted = non_fraud.unpivot(
        "user_id", list(TOP_N_BY_KIND), "kind", "value"
    ).dropna(subset="value")
    value_counts = unpivoted.groupBy("user_id", "kind", "value").count()
    top_values = top_per_key(
        value_counts,
        ["user_id", "kind"],
        [desc("count"), "value"],
        max(TOP_N_BY_KIND.values()),
        "place",
    )
    totals = non_fraud.groupBy("user_id").agg(count("*").alias("payments"))
    by_user = totals.unionByName(top_values, allowMissingColumns=True).groupBy(
        "user_id"
    )
    return by_user.agg(
        F.sum("payments").alias("transaction_count"),
        *map(_collect_usual_values, TOP_N_BY_KIND),
    )
