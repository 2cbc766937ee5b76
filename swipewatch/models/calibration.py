"""Calibration of alert scores to fraud probabilities."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class ScoreCalibration:
    """An isotonic regression (non-decreasing least-squares fit) of the confirmed fraud rate on the alert score."""

    curve: IsotonicRegressionModel

    @classmethod
    def fit(cls, score_counts: DataFrame) -> "ScoreCalibration":
        """Fit on one row per ``score`` with its ``alert_count`` and ``confirmed_count``."""
        regression = IsotonicRegression(
            featuresCol="score",
            labelCol="rate",
            weightCol="alert_count",
            predictionCol="calibrated_probability",
        )
        return cls(
            regression.fit(
                score_counts.withColumn(
                    "rate", col("confirmed_count") / col("alert_count")
                )
            )
        )

    @classmethod
    def load(cls, folder: str) -> "ScoreCalibration":
        """Load a model written by :meth:`save`."""
        return cls(IsotonicRegressionModel.load(folder))

    def save(self, folder: str) -> None:
        """Save the fitted parameters to a new folder."""
        self.curve.save(folder)

    def apply(self, alerts: DataFrame) -> DataFrame:
        """Add ``calibrated_probability``, interpolated between the fitted scores; null for a null score."""
        imputed = alerts.withColumn("_score", coalesce("score", lit(0.0)))
        calibrated = self.curve.transform(imputed, {self.curve.featuresCol: "_score"})
        probability = when(col("score").isNotNull(), col("calibrated_probability"))
        return calibrated.withColumn("calibrated_probability", probability).drop(
            "_score"
        )
