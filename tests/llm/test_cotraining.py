"""Test the co-trained quality classifier by measuring accuracy on held-out labels."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, struct

from swipewatch.llm.quality.cotraining import (
    CoTrainingConfig,
    classify_quality,
    co_train,
    featurize_with_labels,
    filter_high_quality_documents,
)
from swipewatch.llm.quality.logistic import fit_logistic, sigmoid
from swipewatch.llm.queries import read_table
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_junk, generate_prose

PAGE_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, sample):
    labels = read_table(spark, sample, "labels")
    scored = classify_quality(
        read_table(spark, sample, "documents"), labels.filter("doc_id % 3 > 0")
    )
    held_out = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    for quality in (0, 1):
        assert (
            fmean(
                row.kept == bool(quality) for row in held_out if row.quality == quality
            )
            >= 0.9
        )
    assert fmean((row.quality_score - row.quality) ** 2 for row in held_out) < 0.02


def test_content_view_learns_unlabelled_junk_type_from_metadata_pseudo_labels(spark):
    rows = [(doc_id, generate_prose(doc_id, 120), "library") for doc_id in range(200)]
    rows += [
        (doc_id, generate_junk(4 * doc_id, 120), "farm") for doc_id in range(200, 300)
    ]
    rows += [
        (doc_id, generate_prose(doc_id, 120).replace("a", "aq"), "farm")
        for doc_id in range(300, 400)
    ]
    rows += [
        (doc_id, generate_prose(doc_id, 120).replace("a", "#"), "farm")
        for doc_id in range(400, 500)
    ]
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id in [*range(150), *range(200, 230), *range(400, 500)]
    ]
    features = featurize_with_labels(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )

    def mean_unlabelled_junk_score(model):
        score = model.scores(struct("content", "metadata"))["content_score"]
        return (
            features.filter("doc_id BETWEEN 300 AND 399")
            .select(score.alias("score"))
            .agg(avg("score"))
            .first()[0]
        )

    baseline, co_trained = (
        co_train(features, CoTrainingConfig(rounds=rounds, growth=400))
        for rounds in (0, 2)
    )
    assert (
        mean_unlabelled_junk_score(baseline)
        > 0.5
        > mean_unlabelled_junk_score(co_trained)
    )
    # The content view misclassified that junk as high quality, so the pseudo-labels it proposed were rejected.
    assert (
        co_trained.pseudo_labels["content"] >= 100
        and co_trained.pseudo_labels["metadata"] == 0
    )


def test_metadata_view_learns_unlabelled_source_from_content_pseudo_labels(spark):
    rows = [
        (
            doc_id,
            (
                generate_prose(doc_id, 120)
                if doc_id % 2
                else generate_junk(4 * doc_id, 120)
            ),
            f"source {doc_id % 2}",
        )
        for doc_id in range(100)
    ]
    rows += [
        (doc_id, generate_junk(4 * doc_id, 120), "newcomer")
        for doc_id in range(100, 200)
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABEL_SCHEMA
    )
    model = co_train(
        featurize_with_labels(spark.createDataFrame(rows, PAGE_SCHEMA), labels),
        CoTrainingConfig(rounds=1),
    )
    assert model.pseudo_labels["metadata"] == 100


def test_scores_edge_case_rows_and_preserves_high_quality_documents(spark, as_if_huge):
    rows = [
        (
            doc_id,
            (
                generate_prose(doc_id, 80)
                if doc_id % 2
                else generate_junk(doc_id // 2, 80)
            ),
            None,
            "mine",
        )
        for doc_id in range(120)
    ]
    edge_cases = [
        (None, generate_prose(1, 80)),
        (1, generate_prose(1, 80)),
        (200, generate_prose(2, 150_000)),
        (201, None),
        (202, ""),
    ]
    documents = spark.createDataFrame(
        rows + [(*row, None, "mine") for row in edge_cases],
        f"{PAGE_SCHEMA}, label string",
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(90)] + [
        (None, 1),
        (95, None),
        (96, 7),
        (97, 0),
        (97, 1),
        (1, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    config = CoTrainingConfig(rounds=1, max_labelled=70)
    scored = classify_quality(documents, labels, config).collect()
    assert len(scored) == 125 and all(0 <= row.quality_score <= 1 for row in scored)
    assert all(
        row.kept == bool(row.doc_id % 2) for row in scored if row.doc_id in range(120)
    )
    assert len({row.quality_score for row in scored if row.doc_id in (None, 1)}) == 1
    filtered = filter_high_quality_documents(documents.repartition(3), labels, config)
    assert filtered.columns == documents.columns
    assert sorted(str(row.doc_id) for row in filtered.collect()) == sorted(
        str(row.doc_id) for row in scored if row.kept
    )


def test_keeps_all_documents_when_a_label_class_is_missing(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], DOCUMENT_SCHEMA)
    labels = spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
    assert [
        (row.quality_score, row.kept)
        for row in classify_quality(documents, labels).collect()
    ] == [(0.5, True)] * 2
    assert classify_quality(documents.limit(0), labels.limit(0)).isEmpty()


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50_000, 3))
    model = fit_logistic(
        features, rng.random(50_000) < sigmoid(features @ [2, -1, 0] + 0.5), ridge=0.01
    )
    assert (*model.weights, model.bias) == pytest.approx((2, -1, 0, 0.5), abs=0.06)
