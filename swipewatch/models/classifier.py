"""The fraud classifier: feature vector assembly, supported estimators and the fitted model."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, xxhash64

from swipewatch.features.vocabulary import Vocabulary
from swipewatch.models.forest import make_scorer
from swipewatch.models.slots import DIGIT_SUFFIX, SLOT_VALUES_COLUMN, Slot, build_slots
from swipewatch.models.splits import SEED
from swipewatch.models.stock_forest import RandomForest, read_forest
from swipewatch.models.store import ModelStore
from swipewatch.sources import files
from swipewatch.sources.schemas import HISTORY_KEY
from swipewatch.sources.scratch import scratch_path

# Training rows per task: small datasets are spread over a few cores; for large ones the task count scales with size.
MIN_TASK_ROWS = 3_000
MAX_TASK_ROWS = 250_000
FEW_TASKS = 8

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        RandomForestClassificationModel,
        GBTClassificationModel,
        PipelineModel,
    )
}


def random_forest(
    num_trees: int = 100, max_depth: int = 10, impurity: str = "gini", seed: int = SEED
) -> RandomForest:
    """Create the random forest estimator used in production."""
    return RandomForest(num_trees, max_depth, impurity, seed)


def gradient_boosted_trees() -> Estimator:
    """Create a gradient-boosted trees estimator. Trees are trained sequentially, so it uses a few shallow ones."""
    return GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=SEED)


class _OneHotLogisticRegression(Estimator):
    """Logistic regression that one-hot encodes all nominal digit columns, which a linear model cannot use directly."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        digit_cols = _digit_columns(dataset)
        one_hot_cols = [f"{name}_indicators" for name in digit_cols]
        numeric_indices = [
            slot["idx"]
            for slot in dataset.schema["features"].metadata["ml_attr"]["attrs"][
                "numeric"
            ]
        ]
        stages = [
            VectorSlicer(
                inputCol="features", outputCol="quantities", indices=numeric_indices
            ),
            OneHotEncoder(inputCols=digit_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=["quantities", *one_hot_cols], outputCol="linear_features"
            ),
            LogisticRegression(
                featuresCol="linear_features", regParam=0.01, maxIter=50
            ),
        ]
        return Pipeline(stages=stages).fit(dataset)


def logistic_regression() -> Estimator:
    """Create the logistic regression baseline estimator."""
    return _OneHotLogisticRegression()


def _nominal_metadata(num_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def _digit_columns(vectors: DataFrame) -> list[str]:
    return [name for name in vectors.columns if name.endswith(DIGIT_SUFFIX)]


def with_slots(df: DataFrame, slot_exprs: Mapping[Slot, Column]) -> DataFrame:
    """Add the ``features`` vector, slot value array and nominal digit columns, given one expression per slot."""
    attributes = {
        "numeric": [
            {"idx": index} for index, slot in enumerate(slot_exprs) if not slot.values
        ],
        "nominal": [
            {"idx": index, "num_vals": slot.values}
            for index, slot in enumerate(slot_exprs)
            if slot.values
        ],
    }
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(slot_exprs)}}
    digit_cols = (
        expr.alias(slot.name, metadata=_nominal_metadata(slot.values))
        for slot, expr in slot_exprs.items()
        if slot.values
    )
    slots_df = df.select(
        "*", *digit_cols, array(*slot_exprs.values()).alias(SLOT_VALUES_COLUMN)
    )
    return slots_df.select(
        "*",
        array_to_vector(col(SLOT_VALUES_COLUMN)).alias("features", metadata=metadata),
    )


def with_vectors(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode feature rows as input vectors. Null and unseen values are also encoded, so no rows are dropped."""
    encoded = with_slots(
        vocabulary.index(df),
        {slot: F.expr(slot.sql) for slot in build_slots(vocabulary.lengths)},
    )
    return encoded.select(
        *df.columns, *_digit_columns(encoded), SLOT_VALUES_COLUMN, "features"
    )


@contextmanager
def training_set(vectors: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Yield labelled vectors for Spark ML estimators, lazily cached with deterministic partitioning and row order.

    Spark samples and aggregates per partition. Fixing the partitioning and sort order makes a seeded fit
    reproducible across clusters and when a lost partition is recomputed. Similar payments are sorted together for
    locality, because they visit the same tree nodes.
    """
    if not row_count:
        raise ValueError("there are no rows to train on")
    num_partitions = max(
        math.ceil(row_count / MAX_TASK_ROWS),
        min(FEW_TASKS, math.ceil(row_count / MIN_TASK_ROWS)),
    )
    label = col("label").alias("label", metadata=_nominal_metadata(2))
    partitioned_df = vectors.withColumn("_place", xxhash64(*HISTORY_KEY)).repartition(
        num_partitions, "_place"
    )
    sorted_df = partitioned_df.sortWithinPartitions("card_present", "amount", "_place")
    cached_df = sorted_df.select(label, "features", *_digit_columns(vectors)).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def fraud_probability() -> Column:
    """Extract the probability of the fraud class from a classifier's output."""
    return vector_to_array(col("probability"))[1]


@dataclass(frozen=True)
class FraudModel:
    """A fitted classifier with its training vocabulary and, once saved, its path."""

    vocabulary: Vocabulary
    classifier: Transformer
    saved_in: str | None = None

    @property
    def slots(self) -> list[Slot]:
        """The layout of the classifier's input vector."""
        return build_slots(self.vocabulary.lengths)

    @staticmethod
    def fit_vocabulary(train_df: DataFrame, folder: str) -> Vocabulary:
        """Fit the vocabulary for the model that will be saved in ``folder``."""
        return Vocabulary.fit(train_df, f"{folder}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FraudModel | None":
        """Load the current model, or return None if none has been saved. Raises if a saved model is unreadable."""
        folder = ModelStore(spark, model_dir).current()
        if folder is None:
            return None
        selection = cls.chosen(spark, folder)
        classifier_path = f"{folder}/classifiers/{selection['name']}"
        classifier = _MODEL_CLASSES[selection["class"]].load(classifier_path)
        return cls(
            Vocabulary.load(spark, f"{folder}/vocabulary"), classifier, classifier_path
        )

    def save(self, folder: str, name: str) -> "FraudModel":
        """Save the classifier as candidate ``name`` next to the vocabulary in ``folder`` and return the saved model."""
        saved_model = replace(self, saved_in=f"{folder}/classifiers/{name}")
        self.classifier.save(saved_model.saved_in)
        return saved_model

    def choose(self, folder: str, name: str) -> None:
        """Select this saved candidate as the model that :meth:`load` returns."""
        selection = {"name": name, "class": type(self.classifier).__name__}
        files.publish_json(self.vocabulary.spark, f"{folder}/chosen.json", selection)

    @staticmethod
    def chosen(spark: SparkSession, folder: str) -> dict[str, str]:
        """Return the ``name`` and ``class`` of the selected candidate in ``folder``."""
        return files.read_json(spark, f"{folder}/chosen.json")

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to feature rows."""
        scored = self.with_probability(
            with_vectors(features, self.vocabulary), "_probability"
        )
        return scored.select(
            *features.columns, col("_probability").alias("fraud_probability")
        )

    def with_probability(self, vectors: DataFrame, output_col: str) -> DataFrame:
        """Add the fraud probability as ``output_col`` to rows produced by :func:`with_slots`."""
        if self._forest_scorer:
            return vectors.withColumn(
                output_col, self._forest_scorer(col(SLOT_VALUES_COLUMN))
            )
        return self.classifier.transform(vectors).select(
            *vectors.columns, fraud_probability().alias(output_col)
        )

    @cached_property
    def _forest_scorer(self) -> Callable[[Column], Column] | None:
        """A vectorized scoring UDF built from a forest's saved nodes, or None to fall back to Spark ML."""
        if (
            not isinstance(self.classifier, RandomForestClassificationModel)
            or self.classifier.numClasses != 2
        ):
            return None
        spark = self.vocabulary.spark
        folder = self.saved_in
        if folder is None:
            self.classifier.save(folder := scratch_path(spark))
        forest = read_forest(spark, folder, self.classifier.numFeatures)
        return forest and make_scorer(*forest)
