"""Data quality checks to run on the history before computing features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from swipewatch.functions.clock import day_number, format_day_number, utc_date
from swipewatch.functions.flags import is_true, zero_if_null
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import LABEL_SCHEMA, PAYMENT_SCHEMA


def history_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count missing values, payments from unknown users and duplicate transaction ids per day."""
    history = read_input(spark, inputs, "transactions_by_user").withColumn(
        "day", day_number()
    )
    known_users = read_input(spark, inputs, "user_profiles").select(
        "user_id", lit(True).alias("is_known")
    )
    checks = {
        "row_count": lit(True),
        "null_amounts": isnull("amount"),
        "non_positive_amounts": col("amount") <= 0,
        "missing_merchants": ~is_true(col("merchant") != ""),
        "missing_locations": ~is_true(col("location") != ""),
        "null_labels": isnull("is_flagged_fraud"),
    }
    per_user = history.groupBy("user_id", "day").agg(
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )
    per_day = (
        per_user.join(known_users, "user_id", "left")
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in checks),
            zero_if_null(F.sum(when(isnull("is_known"), col("row_count")))).alias(
                "unknown_user_rows"
            ),
        )
    )
    # Duplicates are total rows minus first occurrences, which avoids ranking the rows of each id.
    first_seen = history.groupBy("transaction_id").agg(F.min("day").alias("day"))
    first_seen_counts = first_seen.groupBy("day").agg(count("*").alias("first_rows"))
    return per_day.join(first_seen_counts, "day", "left").select(
        format_day_number("day").alias("date"),
        *checks,
        "unknown_user_rows",
        (col("row_count") - zero_if_null("first_rows")).alias("repeated_id_rows"),
    )


def history_copy_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find missing, duplicated, mismatched or wrongly bucketed payments across the by-user and by-time copies.

    The by-time copy retains only recent days, so the comparison starts at its earliest payment.
    """
    by_time = read_input(spark, inputs, "transactions_by_time")
    start_micros = lit(by_time.agg(F.min(unix_micros("timestamp"))).first()[0]).cast(
        "long"
    )
    by_user = read_input(spark, inputs, "transactions_by_user").filter(
        col("timestamp") >= timestamp_micros(start_micros)
    )

    values = struct("user_id", *PAYMENT_SCHEMA, *LABEL_SCHEMA)
    combined = by_time.unionByName(by_user, allowMissingColumns=True)
    comparison = combined.groupBy("transaction_id", "timestamp").agg(
        count_if(isnull("date_bucket")).alias("by_user_rows"),
        count("date_bucket").alias("by_time_rows"),
        (F.min(values) != F.max(values)).alias("values_differ"),
        bool_or(is_true(col("date_bucket") != utc_date())).alias("wrong_bucket"),
    )
    return comparison.filter(
        "by_user_rows != 1 OR by_time_rows != 1 OR values_differ OR wrong_bucket"
    )
