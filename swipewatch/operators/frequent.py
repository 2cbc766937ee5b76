"""A mergeable frequent-items sketch (Misra and Gries 1982; Agarwal et al. 2012)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from swipewatch.functions.flags import zero_if_null
from swipewatch.operators.picks import top_per_key


def summarize_frequent(
    counts: DataFrame, group_col: str, value_col: str, num_counters: int
) -> DataFrame:
    """Merge rows with a ``weight`` (new counts, earlier sketches or both) into fewer than ``num_counters`` per group.

    Subtract the weight at rank ``num_counters`` from every weight and keep the positive results. After any
    sequence of merges, a value's weight underestimates its true total by at most 1/``num_counters`` of the
    group's total, and never overestimates it.
    """
    totals = counts.groupBy(group_col, value_col).agg(F.sum("weight").alias("weight"))
    top_values = top_per_key(
        totals, [group_col], [desc("weight"), value_col], num_counters, "place"
    )
    decrement = F.max(when(col("place") == num_counters, col("weight"))).over(
        Window.partitionBy(group_col)
    )
    decremented = top_values.select(
        group_col, value_col, (col("weight") - zero_if_null(decrement)).alias("weight")
    )
    return decremented.filter(col("weight") > 0)
