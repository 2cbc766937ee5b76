"""Unsupervised payment anomaly detection using a multivariate Gaussian over a few behavioural signals."""

import math
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    covar_pop,
    lit,
    log1p,
    sin,
    sqrt,
    try_divide,
)

from swipewatch.functions.flags import is_card_not_present, zero_if_null
from swipewatch.sources import files

# Principal components with variance at or below this threshold carry no information and are dropped.
MIN_VARIANCE = 1e-9


def _with_signals(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add per-payment signal columns and return the DataFrame with their names.

    Window aggregates are excluded because they would flag high-volume accounts as anomalous.
    """
    hour_angle = col("hour_of_day") * (math.tau / 24)
    signals = {
        "_size": log1p(F.abs("amount")),
        "_size_for_user": log1p(F.abs("amount_vs_avg_ratio")),
        "_remote": is_card_not_present().cast("double"),
        "_stayed": col("same_as_prev_location").cast("double"),
        "_new_merchant": zero_if_null(try_divide(lit(1.0), "user_merchant_txn_count")),
        "_hour_sine": sin(hour_angle),
        "_hour_cosine": cos(hour_angle),
    }
    return features.withColumns(signals), list(signals)


@dataclass(frozen=True)
class AnomalyModel:
    """The signals' mean, and the principal axes of their covariance, each scaled to unit variance."""

    centre: list[float]
    axes: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame) -> "AnomalyModel":
        """Fit the model, computing the mean and covariance in a single pass over ``features``."""
        signals_df, signal_cols = _with_signals(features)
        covariance_exprs = (
            zero_if_null(covar_pop(a, b))
            for a, b in combinations_with_replacement(signal_cols, 2)
        )
        means, upper_triangle = signals_df.agg(
            array(*(zero_if_null(avg(name)) for name in signal_cols)),
            array(*covariance_exprs),
        ).first()
        covariance = np.zeros((len(signal_cols), len(signal_cols)))
        covariance[np.triu_indices(len(signal_cols))] = upper_triangle
        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        is_informative = variances > MIN_VARIANCE
        return cls(
            means,
            (
                eigenvectors[:, is_informative] / np.sqrt(variances[is_informative])
            ).T.tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AnomalyModel":
        """Load a model written by :meth:`save`."""
        return cls(**files.read_json(spark, f"{folder}/model.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted parameters to a new folder."""
        files.publish_json(spark, f"{folder}/model.json", asdict(self))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, the Mahalanobis distance from the training mean."""
        signals_df, signal_cols = _with_signals(features)
        deviations = [col(name) - mean for name, mean in zip(signal_cols, self.centre)]
        projections = (
            sum(deviation * weight for deviation, weight in zip(deviations, axis))
            for axis in self.axes
        )
        distance = sqrt(sum((projection**2 for projection in projections), lit(0.0)))
        return signals_df.select(*features.columns, distance.alias("anomaly_score"))
