"""Tests for the auxiliary models: feature scaling, anomaly detection, segmentation and score calibration."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipewatch import jobs
from swipewatch.features.columns import NUMERIC_INPUTS
from swipewatch.features.scaling import Scaling
from swipewatch.models.anomaly import AnomalyModel
from swipewatch.models.calibration import ScoreCalibration
from swipewatch.models.segments import SegmentModel
from swipewatch.models.store import ModelStore
from swipewatch.session import create_small_dataframe
from swipewatch.sources.schemas import HISTORY_KEY
from swipewatch.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    column_by_key,
    run_specification,
    read_input_rows,
    job_name,
    pairwise_auc,
    make_payment,
    to_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Share one warehouse across the sample-data tests so the feature store is built only once."""
    return Warehouse(spark, tmp_path_factory.mktemp("side_models"))


def _get_current_model_path(warehouse: Warehouse, name: str) -> str:
    return ModelStore(warehouse.spark, warehouse.model_dir(name)).current()


def _standardize(values: np.ndarray) -> np.ndarray:
    stddev = values.std(axis=0, ddof=1)
    return np.divide(
        values - values.mean(axis=0),
        stddev,
        out=np.zeros_like(values),
        where=stddev > 0,
    )


def test_standardized_features_match_z_scores(spark, tmp_path):
    def to_feature_matrix(table: pa.Table) -> np.ndarray:
        return (
            table.to_pandas()
            .sort_values(list(HISTORY_KEY))[list(NUMERIC_INPUTS)]
            .to_numpy(float)
        )

    without_profiles = write_inputs(
        tmp_path / "in",
        transactions_by_user=generate_edge_case_tables()["transactions_by_user"],
    )
    output = Warehouse(spark, tmp_path / "out")
    features = to_feature_matrix(
        run_specification("history_features", without_profiles)
    )
    actual = to_feature_matrix(
        jobs.standardized_features(spark, without_profiles, output).toArrow()
    )
    np.testing.assert_allclose(actual, _standardize(features), atol=1e-9)
    scaling = Scaling.load(spark, _get_current_model_path(output, "scaling"))
    assert list(scaling.means.values()) == pytest.approx(features.mean(axis=0))
    assert scaling.deviations["risk_score"] == 0


def test_anomaly_scores_predict_fraud_and_flag_top_one_percent(
    spark, sample, warehouse
):
    rows = to_rows(jobs.transaction_anomaly_scores(spark, sample, warehouse))
    ranked = sorted(
        rows,
        key=lambda row: (-row["anomaly_score"], *(row[name] for name in HISTORY_KEY)),
    )
    outlier_count = math.ceil(len(rows) / 100)
    assert [row["is_outlier"] for row in ranked] == [True] * outlier_count + [False] * (
        len(rows) - outlier_count
    )

    fraud_ids = {
        row["transaction_id"]
        for row in read_input_rows(sample, "transactions_by_user")
        if row["is_confirmed_fraud"]
    }
    assert (
        pairwise_auc(
            [row | {"label": row["transaction_id"] in fraud_ids} for row in rows],
            "anomaly_score",
        )
        >= 0.7
    )
    rescored_df = AnomalyModel.load(
        spark, _get_current_model_path(warehouse, "anomaly")
    ).score(warehouse.keyed("feature_store").read())
    assert (
        rescored_df.agg(F.max("anomaly_score")).first()[0] == ranked[0]["anomaly_score"]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_outlier_ties_are_broken_by_smallest_key(spark, tmp_path):
    history = [make_payment("t", at(), user_id=f"user{i:03d}") for i in range(101)]
    scored_df = jobs.transaction_anomaly_scores(
        spark, write_inputs(tmp_path, transactions_by_user=history)
    )
    assert column_by_key(
        scored_df.where("is_outlier"), "anomaly_score", by="user_id"
    ) == {"user000": 0.0, "user001": 0.0}


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample, warehouse
):
    segmented_df = jobs.user_spending_segments(spark, sample, warehouse)
    assert_same_rows(
        segmented_df.drop("segment"), run_specification("spending_behaviour", sample)
    )

    users = segmented_df.toArrow().to_pandas()
    points = np.column_stack(
        [
            np.log(users.transaction_count),
            np.log(users.avg_amount),
            users.card_not_present_ratio,
        ]
    )
    points, segments = _standardize(points), users.segment.to_numpy()
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2
    saved_model = SegmentModel.load(
        spark, _get_current_model_path(warehouse, "segments")
    )
    assert_same_rows(saved_model.assign(segmented_df.drop("segment")), segmented_df)


@pytest.mark.parametrize("kinds", [0, 1, 3, 6])
def test_segment_count_matches_distinct_spending_patterns(spark, tmp_path, kinds):
    history = [
        make_payment("t", at(), f"{2**kind}.00", user_id=f"{kind}-{user_index}")
        for kind in range(kinds)
        for user_index in range(1 if kind else 50)
    ]
    segmented_df = jobs.user_spending_segments(
        spark, write_inputs(tmp_path, transactions_by_user=history)
    )
    assert {row["segment"] for row in to_rows(segmented_df)} == set(range(kinds))


@pytest.mark.parametrize("inputs", ["sample", "awkward"])
def test_calibration_matches_isotonic_minimax_formula(spark, tmp_path, request, inputs):
    inputs = request.getfixturevalue(inputs)
    output = Warehouse(spark, tmp_path)
    expected = to_rows(run_specification("verdicts_per_score", inputs))
    cum_alerts, cum_frauds = (
        [0, *accumulate(row[name] for row in expected)]
        for name in ("alert_count", "confirmed_count")
    )
    for i, row in enumerate(expected):
        ends = range(i + 1, len(cum_alerts))
        row["calibrated_probability"] = max(
            min(
                (cum_frauds[end] - cum_frauds[start])
                / (cum_alerts[end] - cum_alerts[start])
                for end in ends
            )
            for start in range(i + 1)
        )
    assert_same_rows(jobs.alert_score_calibration(spark, inputs, output), expected)

    new_scores_df = create_small_dataframe(spark, [(None,), (2.0,)], "score double")
    calibrated_df = ScoreCalibration.load(
        _get_current_model_path(output, "calibration")
    ).apply(new_scores_df)
    assert [row[-1] for row in calibrated_df.collect()] == [
        None,
        pytest.approx(expected[-1]["calibrated_probability"]),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.standardized_features,
        jobs.transaction_anomaly_scores,
        jobs.alert_score_calibration,
    ],
    ids=job_name,
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
