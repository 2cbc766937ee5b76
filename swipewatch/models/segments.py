"""K-means user segmentation on purchase count, average amount and card-not-present ratio."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    ln,
)

from swipewatch.features.scaling import Scaling
from swipewatch.functions.flags import is_card_not_present
from swipewatch.functions.money import amount_in_cents, mean
from swipewatch.models.splits import SEED
from swipewatch.sources import files

log = logging.getLogger(__name__)

SEGMENTS = 6
CLUSTERING_FEATURES = ("log_count", "log_amount", "card_not_present_ratio")
MAX_INITIALIZATIONS = 5


def spending_behaviour(history: DataFrame) -> DataFrame:
    """Compute each user's purchase count, mean amount and card-not-present ratio, using positive amounts only."""
    purchase_count = count("*")
    by_user = history.filter(col("amount") > 0).groupBy("user_id")
    return by_user.agg(
        purchase_count.alias("transaction_count"),
        mean(F.sum(amount_in_cents()), purchase_count).alias("avg_amount"),
        (count_if(is_card_not_present()) / purchase_count).alias(
            "card_not_present_ratio"
        ),
    )


def _with_clustering_features(behaviour: DataFrame) -> DataFrame:
    return behaviour.withColumns(
        {"log_count": ln("transaction_count"), "log_amount": ln("avg_amount")}
    )


@dataclass(frozen=True)
class SegmentModel:
    """Fitted feature scaling and k-means cluster centres in the scaled feature space."""

    scaling: Scaling
    centres: list[list[float]]

    @classmethod
    def fit(cls, behaviour: DataFrame) -> "SegmentModel":
        """Fit on :func:`spending_behaviour` output, retrying with a new seed if a cluster is empty."""
        user_features = _with_clustering_features(behaviour)
        scaling = Scaling.fit(user_features, CLUSTERING_FEATURES)
        if user_features.isEmpty():
            return cls(scaling, [[0.0] * len(CLUSTERING_FEATURES)])
        vectors = user_features.select(
            array_to_vector(array(*scaling.standardized().values())).alias("features")
        )
        for attempt in range(MAX_INITIALIZATIONS):
            model = KMeans(
                k=SEGMENTS,
                seed=SEED + attempt,
                initSteps=SEGMENTS - 1,
                maxIter=100,
                tol=0.01,
            ).fit(vectors)
            centres = [centre.tolist() for centre in model.clusterCenters()]
            if all(model.summary.clusterSizes[: len(centres)]):
                break
        else:
            log.warning(
                "each of %d starts left a segment empty; keeping the last",
                MAX_INITIALIZATIONS,
            )
        return cls(
            scaling,
            sorted(
                centres,
                key=lambda centre: centre[CLUSTERING_FEATURES.index("log_amount")],
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        """Load a model written by :meth:`save`."""
        return cls(
            Scaling.load(spark, model_dir),
            **files.read_json(spark, f"{model_dir}/centres.json"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaling and cluster centres to a new directory."""
        self.scaling.save(spark, model_dir)
        files.publish_json(
            spark, f"{model_dir}/centres.json", {"centres": self.centres}
        )

    def assign(self, behaviour: DataFrame) -> DataFrame:
        """Add the index of the nearest centre as ``segment``. Segments are numbered by ascending mean amount."""
        features = self.scaling.standardized().values()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        segment = array_position(distances, array_min(distances)) - 1
        return _with_clustering_features(behaviour).select(
            *behaviour.columns, segment.cast("int").alias("segment")
        )
