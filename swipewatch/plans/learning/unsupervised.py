"""Unsupervised learning jobs: anomaly detection and user segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx

from swipewatch.models.anomaly import AnomalyModel
from swipewatch.models.segments import SegmentModel, spending_behaviour
from swipewatch.models.store import ModelStore
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.plans.features.store import stored_features
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import HISTORY_KEY, ID_COLUMNS
from swipewatch.sources.scratch import materialize, materialize_with_stats
from swipewatch.sources.warehouse import Output, Warehouse

OUTLIER_PERCENT = 1
QUANTILE_ACCURACY = 1000


def _with_outlier_flag(scored: DataFrame) -> DataFrame:
    """Flag exactly the top :data:`OUTLIER_PERCENT` percent of rows, rounded up, breaking ties by ascending key.

    An approximate quantile gives a guaranteed lower bound on the cutoff score, so only rows at or above it are ranked.
    """
    score = col("anomaly_score")
    lower_bound = percentile_approx(
        score, 1 - 2 * OUTLIER_PERCENT / 100, QUANTILE_ACCURACY
    )
    scored, stats = materialize_with_stats(scored, rows=count("*"), floor=lower_bound)
    outlier_count = -(-stats["rows"] * OUTLIER_PERCENT // 100)
    is_candidate = score >= (stats["floor"] or 0.0)

    candidates = scored.filter(is_candidate).withColumn("ordinariness", -score)
    ranked = OrderedGroups(
        candidates, [], ["ordinariness", *HISTORY_KEY]
    ).with_row_number("place")
    flagged = ranked.select(
        *scored.columns, (col("place") <= outlier_count).alias("is_outlier")
    )
    return flagged.unionByName(
        scored.filter(~is_candidate).withColumn("is_outlier", lit(False))
    )


def transaction_anomaly_scores(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Compute each payment's anomaly score to surface unflagged fraud, and save the model as ``anomaly``."""
    warehouse = Warehouse.of(spark, output)
    features = stored_features(warehouse, inputs)
    model = AnomalyModel.fit(features)
    with ModelStore(spark, warehouse.model_dir("anomaly")).new_version() as version_dir:
        model.save(spark, version_dir)
    return _with_outlier_flag(
        model.score(features).select(*ID_COLUMNS, "anomaly_score")
    )


def user_spending_segments(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Cluster users into six segments to complement the declared spending pattern; save the model as ``segments``."""
    behaviour = materialize(
        spending_behaviour(read_input(spark, inputs, "transactions_by_user"))
    )
    model = SegmentModel.fit(behaviour)
    with ModelStore(
        spark, Warehouse.of(spark, output).model_dir("segments")
    ).new_version() as version_dir:
        model.save(spark, version_dir)
    return model.assign(behaviour)
