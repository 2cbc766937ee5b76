"""Feature parity checks that detect training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from swipewatch.features.columns import NUMERIC_INPUTS
from swipewatch.operators.skew import repartition_by_row_count
from swipewatch.plans.features.store import stored_features
from swipewatch.plans.prediction.batch import features_to_score
from swipewatch.session import run_concurrently
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.schemas import HISTORY_KEY
from swipewatch.sources.warehouse import Output, Warehouse

# Relative tolerance for treating two feature values as equal.
TOLERANCE = 1e-9


def compare_features(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Return the mismatch count and maximum difference per numeric feature, over payments in both DataFrames.

    Feature rows compress well, so join partitions are sized by the ``training`` row count instead of shuffle bytes.
    """
    row_count = training.count()

    def pack_and_repartition(features: DataFrame, alias: str) -> DataFrame:
        return repartition_by_row_count(
            features.select(*HISTORY_KEY, array(*NUMERIC_INPUTS).alias(alias)),
            HISTORY_KEY,
            row_count,
        )

    joined = pack_and_repartition(training, "trained").join(
        pack_and_repartition(serving, "served"), list(HISTORY_KEY)
    )
    with_names = joined.withColumn("input_name", lit(list(NUMERIC_INPUTS)))
    by_feature = with_names.select(
        inline(arrays_zip("input_name", "trained", "served"))
    ).groupBy("input_name")
    difference = F.abs(col("served") - col("trained"))
    is_mismatch = difference > TOLERANCE * (1 + F.abs("trained"))
    return by_feature.agg(
        count("*").alias("compared_rows"),
        count_if(is_mismatch).alias("differing_rows"),
        F.max(when(is_mismatch, difference)).alias("max_difference"),
    )


def feature_parity_report(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Compare each payment's batch scoring features with those in the feature store.

    Both come from the same code, so a mismatch indicates a data issue: the store is stale, the two history copies
    are inconsistent, or a retry that scoring deduplicates was counted twice in training.
    """
    training, serving = run_concurrently(
        spark,
        lambda: stored_features(Warehouse.of(spark, output), inputs),
        lambda: features_to_score(spark, inputs),
    )
    return compare_features(training, serving)
