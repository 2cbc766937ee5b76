"""Feature drift between incoming payments and the history the model was trained on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, ln, when

from swipewatch.functions.clock import utc_hour
from swipewatch.functions.flags import zero_if_null
from swipewatch.plans.ingestion.decoding import read_messages
from swipewatch.session import create_small_dataframe
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.messages import last_per_transaction
from swipewatch.sources.scratch import materialize

MONITORED_FEATURES = (
    "amount",
    "hour_of_day",
    "card_present",
    "card_type",
    "merchant",
    "location",
)
# Upper edges of the amount bins.
AMOUNT_BIN_EDGES = (0, 10, 50, 100, 500, 1000, 2000)
# Additive smoothing for bin counts, which keeps the PSI finite when a bin is empty in one dataset.
SMOOTHING = 0.5


def _bin_features(payments: DataFrame, is_new: bool) -> DataFrame:
    amount_bin = sum((col("amount") > edge).cast("int") for edge in AMOUNT_BIN_EDGES)
    binned = payments.withColumns({"amount": amount_bin, "hour_of_day": utc_hour()})
    string_bins = binned.select(
        lit(is_new).alias("is_new"),
        *(col(name).cast("string") for name in MONITORED_FEATURES),
    )
    return string_bins.unpivot("is_new", None, "input_name", "bin")


def _smoothed_proportion(count_col: str) -> Column:
    return (col(count_col) + SMOOTHING) / (
        col(f"all_{count_col}") + SMOOTHING * col("bin_count")
    )


def population_stability(baseline: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute each monitored feature's population stability index (``psi``) and count incoming rows in unseen bins."""
    by_bin = (
        _bin_features(baseline, is_new=False)
        .union(_bin_features(incoming, is_new=True))
        .groupBy("input_name", "bin")
    )
    counts = by_bin.agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    counts = materialize(counts.drop("bin"))
    totals = counts.groupBy("input_name").agg(
        count("*").alias("bin_count"),
        F.sum("old").alias("all_old"),
        F.sum("new").alias("all_new"),
    )
    expected = _smoothed_proportion("old")
    actual = _smoothed_proportion("new")
    # The totals are safe to broadcast: they have one row per monitored feature.
    metrics = (
        counts.join(broadcast(totals), "input_name")
        .groupBy("input_name", "bin_count")
        .agg(
            F.sum((expected - actual) * ln(expected / actual)).alias("psi"),
            zero_if_null(F.sum(when(col("old") == 0, col("new")))).alias("unseen_rows"),
        )
    )
    feature_names = create_small_dataframe(
        baseline.sparkSession,
        [(name,) for name in MONITORED_FEATURES],
        "input_name string",
    )
    return feature_names.join(metrics, "input_name", "left").fillna(0)


def input_drift_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure per-feature drift between the topic's payments and the stored history."""
    incoming = last_per_transaction(read_messages(spark, inputs))
    return population_stability(
        read_input(spark, inputs, "transactions_by_user"), incoming
    )
