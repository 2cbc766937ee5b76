"""Backfill of fraud labels in the payment history from review verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipewatch.functions.flags import is_true
from swipewatch.operators.joins import join_smaller
from swipewatch.plans.review.decisions import latest_verdicts
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import HISTORY_KEY, ID_COLUMNS, LABEL_SCHEMA
from swipewatch.sources.warehouse import Output, Warehouse


def label_changes(history: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the key and updated ``is_confirmed_fraud`` for rows whose label differs from the latest verdict."""
    reviewed = join_smaller(
        history, latest_verdicts(decisions), ["transaction_id"], "inner"
    )
    outdated = reviewed.filter(~col("verdict").eqNullSafe(col("is_confirmed_fraud")))
    return outdated.select(*HISTORY_KEY, col("verdict").alias("is_confirmed_fraud"))


def confirmed_label_backfill(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Backfill the stored history with late-arriving fraud verdicts and their reversals.

    Only changed labels are upserted; ``label_changed`` marks their rows.
    """
    history = Warehouse.of(spark, output).keyed("transactions_by_user")
    history.seed(read_input(spark, inputs, "transactions_by_user"))
    changes = label_changes(
        history.read(), read_input(spark, inputs, "review_decisions")
    )
    history.upsert(changes.withColumn("label_changed", lit(True)))
    label_changed = is_true("label_changed").alias("label_changed")
    return history.read().select(*ID_COLUMNS, *LABEL_SCHEMA, label_changed)
