"""Explanations for model alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.functions.rules import is_alert
from swipewatch.models.classifier import FraudModel
from swipewatch.models.explain import explain_alerts, compute_slot_medians
from swipewatch.plans.learning.training import ensure_model
from swipewatch.plans.prediction.batch import features_to_score
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.schemas import ID_COLUMNS
from swipewatch.sources.scratch import materialize
from swipewatch.sources.warehouse import Output, Warehouse


def alert_explanations(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    model_dir: str | None = None
) -> DataFrame:
    """Explain each model alert on the day-bucketed payments, similar to the reasons on rule alerts.

    ``top_inputs`` lists up to three features, and ``contributions`` gives the drop in fraud probability if
    each feature were replaced with its median.
    """
    model = FraudModel.load(
        spark, ensure_model(Warehouse.of(spark, output), inputs, model_dir)
    )
    scored = materialize(model.score(features_to_score(spark, inputs)))
    alerts = scored.filter(is_alert(col("fraud_probability")))
    explanations = explain_alerts(model, alerts, compute_slot_medians(model, scored))
    return alerts.select(*ID_COLUMNS, "merchant", "amount", "fraud_probability").join(
        explanations, "transaction_id"
    )
