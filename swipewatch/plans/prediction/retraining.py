"""Scheduled retraining pipeline: build features, train a model and generate predictions."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from swipewatch.functions.clock import utc_date
from swipewatch.functions.rules import is_alert
from swipewatch.models.classifier import FraudModel
from swipewatch.plans.features.store import feature_store_job
from swipewatch.plans.learning.training import train_on_feature_store
from swipewatch.plans.prediction.batch import predict_stored_payments, rule_predictions
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.manifest import Manifest
from swipewatch.sources.warehouse import Output, Warehouse

log = logging.getLogger(__name__)


def _run_resumably(
    checkpoint: Manifest, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run the stages in order, skipping any already completed by an interrupted run."""
    finished = checkpoint.read().get("finished", [])
    for name, stage in stages.items():
        if name in finished:
            log.info("stage %s was finished before the interruption", name)
            continue
        stage()
        finished = [*finished, name]
        checkpoint.set(finished=finished if len(finished) < len(stages) else [])


def _compare_with_rules(
    spark: SparkSession, inputs: Inputs, predictions: DataFrame
) -> DataFrame:
    is_score_alert = is_alert(col("fraud_probability"))
    is_rule_alert = col("rule_alert")
    rule_results = rule_predictions(spark, inputs, "is_flagged_fraud")
    rule_results = rule_results.select(
        "transaction_id",
        "timestamp",
        "is_flagged_fraud",
        is_score_alert.alias("rule_alert"),
    )
    model_scores = predictions.select("transaction_id", "fraud_probability")
    return (
        rule_results.join(model_scores, "transaction_id")
        .groupBy(utc_date().alias("date"))
        .agg(
            count("*").alias("transaction_count"),
            count_if("is_flagged_fraud").alias("flagged_count"),
            count_if(is_rule_alert).alias("rule_alert_count"),
            count_if(is_score_alert).alias("model_alert_count"),
            count_if(is_rule_alert & is_score_alert).alias("shared_alert_count"),
            avg("fraud_probability").alias("avg_fraud_probability"),
        )
    )


def retrain_and_compare_job(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    *,
    model_dir: str | None = None
) -> DataFrame:
    """Rebuild the features, train and predict, then compare model alerts with rule alerts by day.

    Each stage reads the previous stage's stored output. After an interruption the job resumes at the first unfinished
    stage; after a complete run it starts from the beginning.
    """
    warehouse = Warehouse.of(spark, output)
    model_dir = model_dir or warehouse.model_dir()
    stages = {
        "features": lambda: feature_store_job(spark, inputs, warehouse),
        "training": lambda: train_on_feature_store(warehouse, inputs, model_dir),
        "prediction": lambda: predict_stored_payments(
            warehouse, inputs, FraudModel.load(spark, model_dir)
        ),
    }
    _run_resumably(Manifest(spark, warehouse.checkpoint_dir("retraining")), stages)
    return _compare_with_rules(spark, inputs, warehouse.keyed("predictions").read())
