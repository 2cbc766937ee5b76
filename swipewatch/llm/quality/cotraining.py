"""Document quality classification with co-training (Blum and Mitchell 1998).

One classifier uses content features and the other uses page metadata. In each round, both score every unlabelled
document, and each one's most confident predictions become pseudo-labels for the other. Validation on a holdout set
prevents a weak view from degrading a strong one. The same holdout set is then used to calibrate both classifiers and
fit their blend weights.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from swipewatch.llm.quality.logistic import (
    LogisticModel,
    calibrate,
    fit_logistic,
    sigmoid,
)
from swipewatch.llm.quality.views import (
    VIEW_WIDTHS,
    decode_feature_matrix,
    extract_views,
)
from swipewatch.llm.tasks import prepare_workers
from swipewatch.operators.joins import join_smaller
from swipewatch.sources.scratch import materialize

RIDGE_PENALTIES = {"content": 0.03, "metadata": 3.0}
CALIBRATION_RIDGE_PENALTY = 0.01
HOLDOUT_INTERVAL = 4
MAX_LOSS_RATIO = 1.25
NUM_MERGE_TASKS = 16

_PSEUDO_LABEL_SCHEMA = pa.schema(
    {
        "pupil": pa.string(),
        "label": pa.int64(),
        "margin": pa.float32(),
        "key": pa.int64(),
        "features": pa.binary(),
    }
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits on the data used for co-training.

    Up to ``max_labelled`` labelled rows, sampled by hash, are collected for fitting and calibration. In each round,
    each view pseudo-labels up to ``growth`` documents with confidence of at least ``min_confidence``, stratified by
    class. These limits only apply to fitting: all documents are candidates, and all are scored.
    """

    rounds: int = 3
    growth: int = 500
    min_confidence: float = 0.9
    max_labelled: int = 20_000


@dataclass(frozen=True)
class QualityModel:
    """The classifier, calibration and accepted pseudo-label count for each view, plus the model that blends them."""

    classifiers: Mapping[str, LogisticModel]
    calibrations: Mapping[str, LogisticModel]
    blend: LogisticModel
    pseudo_labels: Mapping[str, int]

    def scores(self, features: Column) -> Column:
        """Return a struct of good-quality probabilities: ``content_score``, ``metadata_score``, ``quality_score``."""

        @arrow_udf(
            "struct<content_score: double, metadata_score: double, quality_score: double>"
        )
        def score(views: pa.Array) -> pa.Array:
            logits = [
                self.calibrations[view].log_odds(
                    classifier.log_odds(decode_feature_matrix(views.field(view), view))[
                        :, None
                    ]
                )
                for view, classifier in self.classifiers.items()
            ]
            probs = [
                sigmoid(x)
                for x in (*logits, self.blend.log_odds(np.column_stack(logits)))
            ]
            return pa.StructArray.from_arrays(
                probs, ["content_score", "metadata_score", "quality_score"]
            )

        return score(features)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Train a model and return ``doc_id``, the three :meth:`QualityModel.scores` and ``kept`` for every row.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad; other values are ignored). Multiple
    labels for a document are resolved by majority vote, and ties are left unlabelled. ``threshold`` is inclusive.

    Texts are read once and never truncated. A null text is treated as empty, null metadata as its own value, and a
    null id as unlabelled. Duplicate rows get the same scores. Other columns are not read. If either class has no
    labels, training is skipped and every score is 0.5. Empty input returns an empty result.
    """
    features_df = featurize_with_labels(documents, labels)
    scores = co_train(features_df, config).scores(struct(*VIEW_WIDTHS))
    scored_df = features_df.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored_df.withColumn("kept", col("quality_score") >= threshold)


def filter_high_quality_documents(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the input rows that :func:`classify_quality` marks ``kept``. Texts are read twice to avoid a shuffle."""
    model = co_train(featurize_with_labels(documents, labels), config)
    return documents.where(
        model.scores(extract_views(documents))["quality_score"] >= threshold
    )


def featurize_with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, both feature views, a hash ``key`` and a nullable ``label`` for every document."""
    votes_df = labels.select(
        "doc_id", col("quality").try_cast("double").alias("vote")
    ).where("vote IN (0, 1)")
    majority_df = (
        votes_df.groupBy("doc_id").agg(avg("vote").alias("vote")).where("vote != 0.5")
    )
    resolved_labels_df = majority_df.select(
        "doc_id", F.round("vote").cast("long").alias("label")
    )
    features_df = documents.select(
        "doc_id", extract_views(documents).alias("views")
    ).select("doc_id", "views.*")
    keyed_df = features_df.withColumn("key", xxhash64("doc_id", *VIEW_WIDTHS))
    return materialize(
        join_smaller(keyed_df, resolved_labels_df, ["doc_id"], "left", like=documents)
    )


def co_train(
    features_df: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train both classifiers on the output of :func:`featurize_with_labels`."""
    prepare_workers(features_df.sparkSession)
    sample = _collect_labelled_sample(features_df, config.max_labelled)
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return _build_neutral_model()
    training, held_out = _train_calibration_split(labels)
    learners = {
        view: _ViewLearner(
            view, decode_feature_matrix(sample[view], view), labels, training, held_out
        )
        for view in VIEW_WIDTHS
    }

    positive_quota = round(config.growth * labels.mean())
    quotas = {1: positive_quota, 0: config.growth - positive_quota}
    used_keys = np.empty(0, np.int64)
    unlabelled_df = features_df.where(col("label").isNull()).select("key", *VIEW_WIDTHS)
    for _ in range(config.rounds):
        teachers = {view: learner.classifier for view, learner in learners.items()}
        candidates = _collect_pseudo_labels(
            unlabelled_df, teachers, used_keys, quotas, config.min_confidence
        )
        if not len(candidates):
            break
        used_keys = np.append(used_keys, candidates["key"].to_numpy())
        for view, learner in learners.items():
            learner.receive(candidates.filter(pc.equal(candidates["pupil"], view)))

    raw_logits = {
        view: learner.held_out_odds()[:, None] for view, learner in learners.items()
    }
    calibrations = {
        view: calibrate(logits, labels[held_out], CALIBRATION_RIDGE_PENALTY)
        for view, logits in raw_logits.items()
    }
    calibrated_logits = np.column_stack(
        [calibrations[view].log_odds(logits) for view, logits in raw_logits.items()]
    )
    return QualityModel(
        {view: learner.classifier for view, learner in learners.items()},
        calibrations,
        calibrate(calibrated_logits, labels[held_out], CALIBRATION_RIDGE_PENALTY),
        {view: learner.pseudo_labels for view, learner in learners.items()},
    )


class _ViewLearner:
    """The classifier and accumulated training set for one view."""

    def __init__(
        self,
        view: str,
        features: np.ndarray,
        labels: np.ndarray,
        training: np.ndarray,
        held_out: np.ndarray,
    ):
        self._view, self.pseudo_labels = view, 0
        self._examples = features[training]
        self._targets = labels[training]
        self._held_out = features[held_out], labels[held_out]
        self.classifier = fit_logistic(
            self._examples, self._targets, RIDGE_PENALTIES[view]
        )

    def held_out_odds(self) -> np.ndarray:
        return self.classifier.log_odds(self._held_out[0])

    def receive(self, candidates: pa.Table) -> None:
        """Refit with the pseudo-labels, rejecting the update if the holdout loss ratio exceeds ``MAX_LOSS_RATIO``."""
        examples = np.concatenate(
            [self._examples, decode_feature_matrix(candidates["features"], self._view)]
        )
        targets = np.concatenate([self._targets, candidates["label"].to_numpy()])
        new_classifier = fit_logistic(
            examples, targets, RIDGE_PENALTIES[self._view], self.classifier
        )
        if new_classifier.loss(
            *self._held_out
        ) <= MAX_LOSS_RATIO * self.classifier.loss(*self._held_out):
            self._examples, self._targets, self.classifier = (
                examples,
                targets,
                new_classifier,
            )
            self.pseudo_labels += len(candidates)


def _build_neutral_model() -> QualityModel:
    classifiers = {
        view: LogisticModel(np.zeros(width), 0.0) for view, width in VIEW_WIDTHS.items()
    }
    neutral = LogisticModel(np.zeros(1), 0.0)
    return QualityModel(
        classifiers,
        dict.fromkeys(VIEW_WIDTHS, neutral),
        neutral,
        dict.fromkeys(VIEW_WIDTHS, 0),
    )


def _collect_labelled_sample(features_df: DataFrame, limit: int) -> pa.Table:
    """Collect the ``limit`` labelled rows with the smallest keys. A key prefilter means most tasks send no rows."""
    labelled_df = features_df.where(col("label").isNotNull()).select(
        "key", "label", *VIEW_WIDTHS
    )
    fraction = 2 * limit / max(labelled_df.count(), 1)
    return (
        labelled_df.where(col("key") / 2.0**64 + 0.5 <= fraction)
        .orderBy("key")
        .limit(limit)
        .toArrow()
    )


def _train_calibration_split(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stratified training and calibration masks. A class too small to split is included in both."""
    training = np.ones(len(labels), bool)
    held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        holdout_indices = class_indices[HOLDOUT_INTERVAL - 1 :: HOLDOUT_INTERVAL]
        training[holdout_indices] = False
        held_out[holdout_indices if len(holdout_indices) else class_indices] = True
    return training, held_out


def _collect_pseudo_labels(
    unlabelled_df: DataFrame,
    teachers: Mapping[str, LogisticModel],
    used_keys: np.ndarray,
    quotas: Mapping[int, int],
    min_confidence: float,
) -> pa.Table:
    """Collect each view's most confident predictions on unused documents, along with the other view's features.

    Each partition emits only its top candidates and a fixed number of tasks merges them, which bounds the data
    collected to the driver.
    """
    min_margin = math.log(min_confidence / (1 - min_confidence))

    def generate_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_unused = ~np.isin(batch["key"].to_numpy(), used_keys)
        for teacher, student in zip(teachers, reversed(teachers)):
            logits = teachers[teacher].log_odds(
                decode_feature_matrix(batch[teacher], teacher)
            )
            columns = [
                [student] * len(logits),
                (logits > 0).astype(np.int64),
                np.abs(logits),
                batch["key"],
                batch[student],
            ]
            yield pa.record_batch(columns, schema=_PSEUDO_LABEL_SCHEMA).filter(
                is_unused & (np.abs(logits) >= min_margin)
            )

    def merge_top_k(candidates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _select_top_candidates(candidates, quotas).to_batches()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_top_k(
            candidates for batch in batches for candidates in generate_candidates(batch)
        )

    schema = from_arrow_schema(_PSEUDO_LABEL_SCHEMA)
    merged_df = (
        unlabelled_df.mapInArrow(score_partition, schema)
        .repartition(NUM_MERGE_TASKS)
        .mapInArrow(merge_top_k, schema)
    )
    return _select_top_candidates(
        merged_df.toArrow().cast(_PSEUDO_LABEL_SCHEMA).to_batches(), quotas
    )


def _select_top_candidates(
    candidates: Iterable[pa.RecordBatch], quotas: Mapping[int, int]
) -> pa.Table:
    top_k = _PSEUDO_LABEL_SCHEMA.empty_table()
    for batch in candidates:
        ranked = pa.concat_tables([top_k, pa.table(batch)]).sort_by(
            [("margin", "descending"), ("key", "ascending")]
        )
        top_k = pa.concat_tables(
            ranked.filter(
                pc.and_(
                    pc.equal(ranked["pupil"], view), pc.equal(ranked["label"], label)
                )
            )[:quota]
            for view in VIEW_WIDTHS
            for label, quota in quotas.items()
        )
    return top_k
