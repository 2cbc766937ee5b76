"""Upserts from the stream scorer and the batch predictor into the shared alerts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipewatch.functions.rules import amount_location_rules
from swipewatch.plans.ingestion.decoding import read_messages
from swipewatch.plans.prediction.batch import rule_predictions
from swipewatch.scoring.predictions import ALERT_FIELDS, predictor_alerts, scorer_alerts
from swipewatch.session import run_concurrently
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.messages import last_per_transaction
from swipewatch.sources.warehouse import Output, Warehouse


def alert_table_merge(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Upsert the stream scorer's rule alerts, then the batch predictor's, into the existing alerts.

    Both writers share the ``score`` column and preserve each other's remaining columns. ``last_writer`` records
    which one last updated a row.
    """
    alerts = Warehouse.of(spark, output).keyed("fraud_alerts")
    existing = read_input(spark, inputs, "fraud_alerts")
    alerts.seed(
        existing.withColumns(
            {"amount": col("amount").cast("double"), "last_writer": lit("stored")}
        )
    )
    scored_messages = read_messages(spark, inputs).withColumns(amount_location_rules())
    _, predictions = run_concurrently(
        spark,
        lambda: alerts.upsert(last_per_transaction(scorer_alerts(scored_messages))),
        lambda: rule_predictions(spark, inputs),
    )
    alerts.upsert(predictor_alerts(predictions, "batch"))
    return alerts.read().select(
        "alert_id", *ALERT_FIELDS, "score", "reason", "status", "last_writer"
    )
