"""Evaluate scores against fraud labels and analyst verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from swipewatch.features.enrichment import user_rollup
from swipewatch.functions.flags import fraud_label
from swipewatch.functions.money import ratio_to_mean
from swipewatch.functions.rules import amount_location_rules, amount_ratio_score
from swipewatch.models.calibration import ScoreCalibration
from swipewatch.models.store import ModelStore
from swipewatch.operators.evaluation import evaluate, threshold_sweep
from swipewatch.operators.joins import lookup_join
from swipewatch.plans.review.decisions import latest_verdicts
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.scratch import materialize_with_stats
from swipewatch.sources.warehouse import Output, Warehouse

THRESHOLD_PERCENTS = range(50, 100, 5)


def _scores_with_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    alerts = read_input(spark, inputs, "fraud_alerts").select(
        "alert_id", "transaction_id", "score"
    )
    return lookup_join(
        alerts,
        latest_verdicts(read_input(spark, inputs, "review_decisions")),
        ["transaction_id"],
    )


def alert_threshold_sweep(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Show how the review load, precision and recall would change if the alert threshold were raised."""
    return threshold_sweep(
        _scores_with_verdicts(spark, inputs),
        "score",
        col("verdict"),
        THRESHOLD_PERCENTS,
    )


def alert_score_calibration(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Fit and save a calibration model that maps alert scores to fraud probabilities, using verdicts as labels."""
    labeled_alerts = _scores_with_verdicts(spark, inputs).filter(
        isnotnull("score") & isnotnull("verdict")
    )
    score_counts = labeled_alerts.groupBy("score").agg(
        count("*").alias("alert_count"), count_if("verdict").alias("confirmed_count")
    )
    score_counts, stats = materialize_with_stats(score_counts, rows=count("*"))
    if not stats["rows"]:
        return score_counts.withColumn(
            "calibrated_probability", lit(None).cast("double")
        )
    calibration = ScoreCalibration.fit(score_counts)
    with ModelStore(
        spark, Warehouse.of(spark, output).model_dir("calibration")
    ).new_version() as version_dir:
        calibration.save(version_dir)
    return calibration.apply(score_counts)


def rule_score_evaluation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate both fallback rule sets against the fraud label: confusion matrix counts, AUC and F1."""
    history = read_input(spark, inputs, "transactions_by_user")
    user_totals = (
        user_rollup().of(history).select("user_id", "amount_cents", "amount_count")
    )
    transactions = history.select(
        "user_id", "timestamp", "amount", "location", fraud_label().alias("label")
    )
    scores = lookup_join(transactions, user_totals, ["user_id"]).select(
        "label",
        amount_location_rules()["score"].alias("amount_location"),
        amount_ratio_score(ratio_to_mean("amount_cents", "amount_count")).alias(
            "amount_ratio"
        ),
    )
    return evaluate(
        scores.unpivot("label", None, "scorer", "score"), "score", by=["scorer"]
    )
