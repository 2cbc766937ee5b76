"""Repair of the day-bucketed copy of the history from the by-user copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from swipewatch.functions.clock import utc_date
from swipewatch.plans.ingestion.day_buckets import newest_first, get_or_seed_day_buckets
from swipewatch.sources.inputs import Inputs, conform_to_schema, read_input
from swipewatch.sources.schemas import LABEL_SCHEMA, PAYMENT_SCHEMA
from swipewatch.sources.scratch import materialize
from swipewatch.sources.warehouse import Output, Warehouse

_COPY = "transactions_by_time"
_PAIR = ["timestamp", "transaction_id"]


def _reconcile_history(by_time: DataFrame, by_user: DataFrame) -> DataFrame:
    """Return the expected row for each timestamp and id, with the ``repair_action`` needed in ``by_time``."""
    start_micros = lit(by_time.agg(F.min(unix_micros("timestamp"))).first()[0]).cast(
        "long"
    )
    combined = by_time.unionByName(
        by_user.filter(col("timestamp") >= timestamp_micros(start_micros)),
        allowMissingColumns=True,
    )
    values = struct("user_id", *PAYMENT_SCHEMA, *LABEL_SCHEMA)
    by_time_count = count("date_bucket")
    actual = max_by(values, "date_bucket")
    expected = coalesce(F.min(when(isnull("date_bucket"), values)), actual)
    is_consistent = (
        (by_time_count == 1)
        & (F.max("date_bucket") == utc_date())
        & actual.eqNullSafe(expected)
    )
    action = (
        when(by_time_count == 0, "added")
        .when(is_consistent, "unchanged")
        .otherwise("corrected")
    )
    reconciled = combined.groupBy(*_PAIR).agg(
        expected.alias("wanted"), action.alias("repair_action")
    )
    return reconciled.select(
        utc_date().alias("date_bucket"), *_PAIR, "wanted.*", "repair_action"
    )


def history_copy_repair(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Repair the stored by-time copy from the by-user copy: insert missing rows and correct values and buckets.

    The repair starts at the by-time copy's earliest payment and preserves rows found only in that copy. Only affected
    buckets are overwritten, in a single operation. ``repair_action`` is relative to the input's by-time copy.
    """
    warehouse = Warehouse.of(spark, output)
    by_user = read_input(spark, inputs, "transactions_by_user")
    is_first_run = not warehouse.bucketed(_COPY).exists()
    table = get_or_seed_day_buckets(warehouse, inputs)
    stored = table.read()
    reconciled = materialize(_reconcile_history(stored, by_user))
    repairs = reconciled.filter(col("repair_action") != "unchanged")
    affected_buckets = repairs.select("date_bucket").union(
        stored.join(repairs, _PAIR, "left_semi").select("date_bucket")
    )
    # Only one value per bucket is collected to the driver.
    if buckets := [bucket for (bucket,) in affected_buckets.distinct().collect()]:
        replacement_rows = conform_to_schema(
            reconciled.filter(col("date_bucket").isin(buckets)), _COPY
        )
        table.replace_buckets(replacement_rows, newest_first(), emptying=buckets)
    actions = (
        reconciled
        if is_first_run
        else _reconcile_history(
            read_input(spark, inputs, _COPY), table.read().drop("date_bucket")
        )
    )
    return (
        table.read()
        .join(actions.select(*_PAIR, "repair_action"), _PAIR, "left")
        .select(*reconciled.columns)
    )
