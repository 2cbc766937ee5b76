"""Restatement of daily merchant metrics after late or amended payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_date

from swipewatch.functions.clock import day_number, format_day_number, is_on_days
from swipewatch.functions.flags import zero_if_null
from swipewatch.plans.ingestion.amendments import apply_amendments, record_amendments
from swipewatch.plans.statistics.daily import dimension_metrics
from swipewatch.session import run_concurrently
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.scratch import materialize
from swipewatch.sources.warehouse import Output, Warehouse

METRIC_KEY = ["merchant", "date"]


def _diff_metrics(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the keys whose metrics differ, with ``old`` and ``new`` structs that are null for a missing row."""
    metrics = struct(*(name for name in recomputed.columns if name not in METRIC_KEY))
    old = stored.select(*METRIC_KEY, metrics.alias("old"))
    new = recomputed.select(*METRIC_KEY, metrics.alias("new"))
    return old.join(new, METRIC_KEY, "full").filter(~col("old").eqNullSafe(col("new")))


def _build_corrections(differences: DataFrame, last_day: int | None) -> DataFrame:
    corrections = differences.filter(
        col("date") <= format_day_number(lit(last_day))
    ).select(
        *METRIC_KEY,
        zero_if_null("old.transaction_count").alias("old_count"),
        zero_if_null("new.transaction_count").alias("new_count"),
        col("old.total_amount").alias("old_total"),
        col("new.total_amount").alias("new_total"),
    )
    return corrections.filter(
        "old_count != new_count OR old_total IS DISTINCT FROM new_total"
    )


def daily_metrics_restatement(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Restate the daily merchant metrics affected by late or amended payments, and return the corrections.

    Only days with messages are recomputed. Days after the end of the history are also stored, but they are
    new data and are not reported as corrections.
    """
    warehouse = Warehouse.of(spark, output)
    history = read_input(spark, inputs, "transactions_by_user")
    metrics_table = warehouse.keyed("merchant_metrics")
    corrections_table = warehouse.keyed("merchant_metric_corrections")
    (messages, amendments), (last_day,), _ = run_concurrently(
        spark,
        lambda: record_amendments(warehouse, inputs, "restatement"),
        history.agg(day_number(F.max("timestamp"))).first,
        lambda: metrics_table.seed(dimension_metrics(history, "merchant")),
    )
    # Safe to collect: there is at most one row per calendar day, regardless of message volume.
    affected_days = [
        day for (day,) in messages.select(day_number()).distinct().collect()
    ]
    affected_history = history.filter(is_on_days(affected_days))
    affected_amendments = amendments.filter(is_on_days(affected_days))
    recomputed = materialize(
        dimension_metrics(
            apply_amendments(affected_history, affected_amendments), "merchant"
        )
    )

    def filter_affected_days(df: DataFrame) -> DataFrame:
        return df.filter(unix_date(col("date").cast("date")).isin(affected_days))

    # Compute corrections against the original history, because the stored metrics may already have been restated.
    corrections = materialize(
        _build_corrections(
            _diff_metrics(dimension_metrics(affected_history, "merchant"), recomputed),
            last_day,
        )
    )
    previous_corrections = filter_affected_days(
        corrections_table.read("merchant string, date string")
    )
    corrections_table.upsert(
        corrections,
        remove=previous_corrections.join(corrections, METRIC_KEY, "left_anti"),
    )
    differences = materialize(
        _diff_metrics(metrics_table.read_keys(filter_affected_days), recomputed)
    )
    is_deleted = isnull("new")
    metrics_table.upsert(
        differences.filter(~is_deleted).select(*METRIC_KEY, "new.*"),
        remove=differences.filter(is_deleted),
    )
    return corrections_table.read()
