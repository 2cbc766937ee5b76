"""Exact binary classification metrics, computed for any number of scorers or periods in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from swipewatch.functions.flags import zero_if_null
from swipewatch.functions.rules import is_alert
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.skew import find_hot_keys
from swipewatch.session import create_small_dataframe
from swipewatch.sources.scratch import materialize_with_stats


def evaluate(scored: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix at the alert threshold, ``auc`` and ``f1`` against a 0/1 ``label``, grouped ``by``.

    ``auc`` is the fraction of positive-negative pairs that the score ranks correctly, with ties counting as half;
    it is null unless both classes are present. ``f1`` is the support-weighted mean of the per-class F1 scores.
    """
    label = col("label")
    positives = col("positives")
    negatives = col("negatives")
    score_counts = scored.groupBy(*by, score_col).agg(
        count_if(label == 1).alias("positives"), count_if(label == 0).alias("negatives")
    )
    score_counts, stats = materialize_with_stats(score_counts, rows=count("*"))
    by_score = OrderedGroups(
        score_counts,
        by,
        [score_col],
        hot=find_hot_keys(score_counts, by, stats["rows"]),
    )
    negatives_below = col("negatives_so_far") - negatives / 2

    is_flagged = is_alert(col(score_col))
    confusion_matrix = {
        "true_positives": when(is_flagged, positives),
        "false_positives": when(is_flagged, negatives),
        "false_negatives": when(~is_flagged, positives),
        "true_negatives": when(~is_flagged, negatives),
    }
    grouped = by_score.with_running_sum("negatives_so_far", negatives).groupBy(*by)
    metrics = grouped.agg(
        *(
            zero_if_null(F.sum(cell)).alias(name)
            for name, cell in confusion_matrix.items()
        ),
        try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("auc"),
    )
    return metrics.withColumn("f1", _weighted_f1(*map(col, confusion_matrix)))


def _weighted_f1(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    errors = fp + fn
    fraud_f1, genuine_f1 = (
        zero_if_null(try_divide(2 * correct, 2 * correct + errors))
        for correct in (tp, tn)
    )
    return try_divide(fraud_f1 * (tp + fn) + genuine_f1 * (tn + fp), tp + tn + errors)


def threshold_sweep(
    scored: DataFrame,
    score_col: str,
    is_fraud: Column,
    threshold_percents: Sequence[int],
) -> DataFrame:
    """Compute alert counts, precision and recall at each ascending threshold. A null ``is_fraud`` means undecided."""
    thresholds = lit(list(threshold_percents))
    num_exceeded = array_size(
        F.filter(thresholds, lambda percent: col(score_col) > percent / 100)
    )
    counts = scored.groupBy(
        num_exceeded.alias("passed"), is_fraud.alias("is_fraud")
    ).count()
    # Add a zero-count row so that every threshold appears in the result even when the input is empty.
    counts = counts.union(
        create_small_dataframe(
            scored.sparkSession,
            [(0, None, 0)],
            "passed int, is_fraud boolean, count bigint",
        )
    )

    def count_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("count"))))

    is_flagged = col("passed") > col("step")
    fraud = col("is_fraud")
    confirmed = count_where(is_flagged & fraud)
    cleared = count_where(is_flagged & ~fraud)
    exploded = counts.select(
        "*", posexplode(thresholds).alias("step", "threshold_percent")
    )
    return exploded.groupBy("threshold_percent").agg(
        count_where(is_flagged).alias("alert_count"),
        confirmed.alias("confirmed_count"),
        cleared.alias("cleared_count"),
        try_divide(confirmed, confirmed + cleared).alias("precision"),
        try_divide(confirmed, count_where(fraud)).alias("recall"),
    )
