"""Walk-forward backtest of the classifier with monthly retraining."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipewatch.features.payments import build_point_in_time_features
from swipewatch.functions.clock import utc_month
from swipewatch.functions.flags import fraud_label
from swipewatch.models.classifier import FraudModel, random_forest, with_vectors
from swipewatch.operators.evaluation import evaluate
from swipewatch.operators.stacking import union_by_name
from swipewatch.session import create_small_dataframe, run_concurrently
from swipewatch.sources.inputs import Inputs, read_history_and_profiles
from swipewatch.sources.schemas import ID_COLUMNS
from swipewatch.sources.scratch import materialize, scratch_path

BACKTEST_COLUMNS = """
    transaction_id string, user_id string, timestamp timestamp, month string, training_data_size bigint,
    label double, fraud_probability double, month_auc double
"""


def _score_month(features: DataFrame, month: str, earlier_rows: int) -> DataFrame:
    training = features.filter(col("month") < month)
    vocabulary = FraudModel.fit_vocabulary(
        training, scratch_path(features.sparkSession)
    )
    model = FraudModel(
        vocabulary,
        random_forest().fit_counted(with_vectors(training, vocabulary), earlier_rows),
    )
    scored = model.score(features.filter(col("month") == month))
    scored = materialize(
        scored.select(*ID_COLUMNS, "month", "label", "fraud_probability")
    )
    auc = evaluate(scored, "fraud_probability").first()["auc"]
    return scored.withColumns(
        {"training_data_size": lit(earlier_rows), "month_auc": lit(auc)}
    )


def walk_forward_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each month after the first with a random forest trained on point-in-time features from prior months."""
    history, profiles = read_history_and_profiles(spark, inputs)
    features = build_point_in_time_features(history, profiles)
    features = materialize(
        features.withColumns({"month": utc_month(), "label": fraud_label()})
    )
    rows_per_month = dict(sorted(features.groupBy("month").count().collect()))
    folds = zip(list(rows_per_month)[1:], accumulate(rows_per_month.values()))
    scored = run_concurrently(
        spark, *(partial(_score_month, features, *fold) for fold in folds), at_once=2
    )
    return union_by_name([create_small_dataframe(spark, [], BACKTEST_COLUMNS), *scored])
