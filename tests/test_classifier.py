"""Tests for fraud classifier training and scoring. One model is trained on the sample and shared across tests."""

import math
from itertools import product
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, expr, lit

from swipewatch import jobs
from swipewatch.features.columns import MODEL_INPUTS
from swipewatch.models.classifier import FraudModel, fraud_probability, with_vectors
from swipewatch.models.splits import is_train, with_label_and_split
from swipewatch.models.store import ModelStore
from swipewatch.plans.prediction import retraining
from swipewatch.sources.schemas import HISTORY_KEY
from swipewatch.sources.tables import Table
from swipewatch.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    at,
    column_by_key,
    run_specification,
    read_input_rows,
    pairwise_auc,
    make_payment,
    to_rows,
    write_inputs,
)


class TrainingRun(NamedTuple):
    warehouse: Warehouse
    rows: list[dict]

    @property
    def model_dir(self) -> str:
        return self.warehouse.model_dir()


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory) -> TrainingRun:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("trained"))
    return TrainingRun(
        warehouse, to_rows(jobs.model_training_job(spark, sample, warehouse))
    )


def _index_by_history_key(rows: list[dict], column: str) -> dict:
    return {tuple(row[key_col] for key_col in HISTORY_KEY): row[column] for row in rows}


def _assert_predictions_match_threshold(
    rows: list[dict], probability_col: str, prediction_col: str
) -> None:
    assert rows and all(
        0 <= row[probability_col] <= 1
        and row[prediction_col] == (row[probability_col] > 0.5)
        for row in rows
    )


def test_train_test_split_depends_only_on_transaction_id(
    spark, sample, tmp_path, trained
):
    rows = to_rows(jobs.train_test_split(spark, sample))
    assert _index_by_history_key(rows, "split") == _index_by_history_key(
        trained.rows, "split"
    )
    for label in 0.0, 1.0:
        splits = list(
            {
                row["transaction_id"]: row["split"]
                for row in rows
                if row["label"] == label
            }.values()
        )
        assert abs(splits.count("test") - 0.2 * len(splits)) <= 2 * math.sqrt(
            len(splits)
        )

    expected_splits = {row["transaction_id"]: row["split"] for row in rows[::100]}
    subset_inputs = write_inputs(
        tmp_path,
        transactions_by_user=[make_payment(txn_id, at()) for txn_id in expected_splits],
    )
    assert (
        column_by_key(jobs.train_test_split(spark, subset_inputs), "split")
        == expected_splits
    )


def test_model_detects_held_out_fraud_and_reports_exact_metrics(spark, trained):
    _assert_predictions_match_threshold(trained.rows, "fraud_probability", "prediction")
    held_out = [row for row in trained.rows if row["split"] == "test"]
    predictions_df = spark.createDataFrame(
        pa.Table.from_pylist(held_out).select(["label", "prediction"])
    )
    ((auc, f1),) = {(row["auc"], row["f1"]) for row in trained.rows}
    assert (
        auc == pytest.approx(pairwise_auc(held_out, "fraud_probability"))
        and auc >= 0.75
    )
    assert f1 == pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions_df)
    )

    runs_df = (
        trained.warehouse.plain("training_runs")
        .read()
        .select("training_data_size", "test_data_size", "auc", "f1")
    )
    assert [tuple(row) for row in runs_df.collect()] == [
        (len(trained.rows) - len(held_out), len(held_out), auc, f1)
    ]


def test_failed_training_preserves_existing_model(spark, empty, trained):
    with pytest.raises(ValueError, match="no rows to train on"):
        jobs.model_training_job(spark, empty, model_dir=trained.model_dir)
    model = FraudModel.load(spark, trained.model_dir)
    assert (
        len(model.classifier.trees),
        model.classifier.getMaxDepth(),
        model.classifier.getSeed(),
    ) == (100, 10, 42)
    rescored = to_rows(model.score(trained.warehouse.keyed("feature_store").read()))
    assert _index_by_history_key(
        rescored, "fraud_probability"
    ) == _index_by_history_key(trained.rows, "fraud_probability")


def test_equally_frequent_merchants_get_distinct_feature_vectors(spark, tmp_path):
    input_columns = dict.fromkeys(MODEL_INPUTS, lit("1")) | {
        "merchant": col("id").cast("string")
    }
    df = spark.range(1001).withColumns(input_columns)
    vocabulary = FraudModel.fit_vocabulary(df.filter("id < 1000"), str(tmp_path))
    assert (
        len({tuple(row.features) for row in with_vectors(df, vocabulary).collect()})
        == 1001
    )


def test_portable_model_uses_only_spark_ml_stages_and_preserves_probabilities(
    spark, awkward, tmp_path, trained
):
    export_dir = str(tmp_path / "exported")
    scored = to_rows(
        jobs.portable_model_job(
            spark, awkward, model_dir=trained.model_dir, to=export_dir
        )
    )
    _assert_predictions_match_threshold(scored, "exported_probability", "prediction")
    assert column_by_key(scored, "exported_probability") == pytest.approx(
        column_by_key(scored, "fraud_probability"), abs=1e-12
    )

    pipeline = PipelineModel.load(export_dir)
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
    )
    features_df = (
        trained.warehouse.keyed("feature_store")
        .read()
        .withColumn("card_present", expr("int(card_present)"))
    )
    rescored = to_rows(
        pipeline.transform(features_df).select(
            *HISTORY_KEY, fraud_probability().alias("exported")
        )
    )
    assert _index_by_history_key(rescored, "exported") == pytest.approx(
        _index_by_history_key(trained.rows, "fraud_probability"), abs=1e-12
    )


def test_training_accepts_valid_external_feature_table_and_rejects_invalid(
    spark, tmp_path, trained
):
    features_df = trained.warehouse.keyed("feature_store").read()
    features_df.withColumn("is_flagged_fraud", col("hour_of_day") > 11).write.orc(
        str(tmp_path / "table")
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    scored_df = jobs.train_on_feature_table(
        spark, str(tmp_path / "table"), warehouse, table_format="orc", fit_rows=1000
    )
    assert scored_df.count() == len(trained.rows) and scored_df.first().auc > 0.99
    assert warehouse.plain(
        "training_runs"
    ).read().first().training_data_size == pytest.approx(1000, rel=0.15)

    features_df.drop("risk_score").write.parquet(str(tmp_path / "incomplete"))
    with pytest.raises(ValueError, match="lacks the columns: risk_score"):
        jobs.train_on_feature_table(spark, str(tmp_path / "incomplete"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.train_on_feature_table(spark, str(tmp_path / "missing"))


def test_tuning_reports_every_combination_in_default_grid(spark, tmp_path):
    history = [
        make_payment(
            f"p{n}",
            at(hours=n),
            "5000.00" if n % 2 else "10.00",
            user_id=f"u{n}",
            is_flagged_fraud=n % 2 == 1,
        )
        for n in range(90)
    ]
    report = to_rows(
        jobs.model_tuning_job(
            spark, write_inputs(tmp_path, transactions_by_user=history)
        )
    )
    evaluated_params = sorted(
        (row["num_trees"], row["max_depth"], row["impurity"]) for row in report
    )
    assert evaluated_params == list(
        product((50, 100, 200), (5, 10, 15), ("entropy", "gini"))
    )
    assert [row["cv_auc"] for row in report] == pytest.approx([1.0] * 18, abs=0.02)
    assert sum(row["is_best"] for row in report) == 1


@pytest.fixture
def counted_columns(spark, monkeypatch) -> list[str]:
    """Record the column names of every DataFrame on which count() is called."""
    df_class = type(spark.range(0))
    recorded_columns = []
    original_count = df_class.count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: recorded_columns.extend(df.columns) or original_count(df),
    )
    return recorded_columns


def _write_two_month_history(input_dir) -> str:
    history = [
        make_payment(f"p{n}", at(days=n), f"{n % 9}.00", is_flagged_fraud=n % 9 > 6)
        for n in range(50)
    ]
    return write_inputs(input_dir, transactions_by_user=history)


def test_training_counts_rows_without_encoding_features(
    spark, tmp_path, counted_columns
):
    ranked = to_rows(jobs.feature_importance(spark, _write_two_month_history(tmp_path)))
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)
    assert "features" not in counted_columns


def test_importances_cover_all_inputs(spark, sample, trained):
    ranked = to_rows(
        jobs.feature_importance(spark, sample, trained.warehouse).orderBy(
            "importance_rank"
        )
    )
    importances = column_by_key(ranked, "importance", by="input_name")
    assert sorted(importances) == sorted(MODEL_INPUTS) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert min(importances["amount"], importances["amount_vs_avg_ratio"]) > max(
        importances["day_of_week"], importances["is_weekend"]
    )


def test_threshold_sweep_evaluates_held_out_rows(spark, sample, trained):
    held_out = [row for row in trained.rows if row["split"] == "test"]
    sweep = to_rows(jobs.model_threshold_sweep(spark, sample, trained.warehouse))
    assert len(sweep) == 19
    for metrics in sweep:
        labels = [
            row["label"]
            for row in held_out
            if row["fraud_probability"] > metrics["threshold_percent"] / 100
        ]
        assert (metrics["alert_count"], metrics["confirmed_count"]) == (
            len(labels),
            sum(labels),
        )
        assert metrics["recall"] == pytest.approx(
            sum(labels) / sum(row["label"] for row in held_out)
        )


def test_batch_predictions_detect_flagged_payments_and_alerts_have_explanations(
    spark, sample, trained
):
    predictions = to_rows(
        jobs.batch_model_prediction_job(spark, sample, model_dir=trained.model_dir)
    )
    _assert_predictions_match_threshold(
        predictions, "fraud_probability", "is_fraud_prediction"
    )
    labels = column_by_key(
        run_specification("latest_versions", sample), "is_flagged_fraud"
    )
    assert column_by_key(predictions, "status").keys() == labels.keys()
    labelled = [row | {"label": labels[row["transaction_id"]]} for row in predictions]
    assert pairwise_auc(labelled, "fraud_probability") >= 0.75

    explanations = to_rows(
        jobs.alert_explanations(spark, sample, model_dir=trained.model_dir)
    )
    alerts = [row for row in predictions if row["status"] == "NEW"]
    assert alerts and column_by_key(explanations, "fraud_probability") == column_by_key(
        alerts, "fraud_probability"
    )
    for row in explanations:
        assert row["reason"] == f"Unusual {', '.join(row['top_inputs'])}"
        assert row["contributions"] == sorted(row["contributions"], reverse=True)
        assert (
            0 < row["contributions"][-1]
            and row["contributions"][0] <= row["fraud_probability"]
        )


def test_streaming_predictions_score_large_card_not_present_payments_higher(
    spark, sample, trained
):
    predictions = to_rows(
        jobs.stream_model_prediction_job(spark, sample, model_dir=trained.model_dir)
    )
    _assert_predictions_match_threshold(
        predictions, "fraud_probability", "is_fraud_prediction"
    )
    assert column_by_key(predictions, "amount") == column_by_key(
        run_specification("arriving_payment_predictions", sample), "amount"
    )
    assert all(
        row["status"] == "NEW" for row in predictions if row["is_fraud_prediction"]
    )
    high_risk_scores = [
        row["fraud_probability"]
        for row in predictions
        if row["card_present"] is False and row["amount"] > 1000
    ]
    low_risk_scores = [
        row["fraud_probability"]
        for row in predictions
        if row["card_present"] and row["amount"] < 100
    ]
    assert fmean(high_risk_scores) > 5 * fmean(low_risk_scores)


def test_model_rollover_scores_each_message_exactly_once(spark, small_sample):
    score_log = to_rows(jobs.stream_model_rollover(spark, small_sample))
    _assert_predictions_match_threshold(score_log, "score", "is_fraud")
    arrival_times = [
        row["received_at"] for row in read_input_rows(small_sample, "raw_transactions")
    ]
    midpoint = min(arrival_times) + (max(arrival_times) - min(arrival_times)) / 2
    messages = to_rows(run_specification("usable_messages", small_sample))
    log_by_offset = {
        (row["topic_partition"], row["topic_offset"]): row for row in score_log
    }
    assert len(score_log) == len(messages)
    for message in messages:
        row = log_by_offset[message["topic_partition"], message["topic_offset"]]
        assert row["scorer"] == (
            "rules" if message["received_at"] < midpoint else "model"
        )
        assert row["scorer"] == "model" or row["score"] == message["score"]


def test_classifier_comparison_saves_best_model(spark, sample, tmp_path, trained):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.keyed("feature_store").seed(
        trained.warehouse.keyed("feature_store").read().repartition(3)
    )
    report = to_rows(jobs.classifier_comparison(spark, sample, warehouse))
    aucs = column_by_key(report, "auc", by="model")
    version_dir = ModelStore(spark, warehouse.model_dir()).current()
    assert (
        len(aucs) == warehouse.plain("training_runs").read().count() == 3
        and min(aucs.values()) >= 0.65
    )
    assert aucs["random_forest"] == pytest.approx(
        trained.rows[0]["auc"]
    ), "the fit depends on the layout of the store"
    for model_name, auc in aucs.items():
        stored_scores = to_rows(
            Table(spark, f"{version_dir}/test_scores/{model_name}").read()
        )
        assert pairwise_auc(stored_scores, "fraud_probability") == pytest.approx(auc)

    assert [row["auc"] for row in report if row["is_best"]] == [max(aucs.values())]
    held_out_df = with_label_and_split(warehouse.keyed("feature_store").read()).filter(
        ~is_train()
    )
    rescored = to_rows(FraudModel.load(spark, warehouse.model_dir()).score(held_out_df))
    assert pairwise_auc(rescored, "fraud_probability") == pytest.approx(
        max(aucs.values())
    )


def test_backtest_does_not_leak_future_data(spark, tmp_path):
    tables = generate_edge_case_tables()
    history = tables["transactions_by_user"]
    cutoff = at(days=35)
    rows = to_rows(
        jobs.walk_forward_backtest(spark, write_inputs(tmp_path / "all", **tables))
    )
    for month, start in {"2025-02": at(days=31), "2025-03": at(days=59)}.items():
        scored = [row for row in rows if row["month"] == month]
        assert len(scored) == sum(
            f"{row['timestamp']:%Y-%m}" == month for row in history
        )
        assert {row["training_data_size"] for row in scored} == {
            sum(row["timestamp"] < start for row in history)
        }
        assert scored[0]["month_auc"] == pytest.approx(
            pairwise_auc(scored, "fraud_probability")
        )

    truncated_history = [row for row in history if row["timestamp"] < cutoff]
    relabelled = [
        row | {"is_flagged_fraud": True} if row["timestamp"] >= at(days=31) else row
        for row in truncated_history
    ]
    truncated_inputs = write_inputs(
        tmp_path / "past", **tables | {"transactions_by_user": relabelled}
    )
    actual = _index_by_history_key(
        to_rows(jobs.walk_forward_backtest(spark, truncated_inputs)),
        "fraud_probability",
    )
    assert actual and actual == _index_by_history_key(
        [row for row in rows if row["timestamp"] < cutoff], "fraud_probability"
    )


def test_backtest_counts_training_rows_without_encoding_features(
    spark, tmp_path, counted_columns
):
    scored_df = jobs.walk_forward_backtest(spark, _write_two_month_history(tmp_path))
    assert column_by_key(scored_df, "training_data_size") == {
        f"p{n}": 31 for n in range(31, 50)
    }
    assert "features" not in counted_columns


def test_retraining_resumes_from_failed_stage(
    spark, small_sample, tmp_path, monkeypatch
):
    def fail(*args):
        raise OSError("the cluster went away")

    warehouse = Warehouse(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(retraining, "predict_stored_payments", fail)
        jobs.retrain_and_compare_job(spark, small_sample, warehouse)
    monkeypatch.setattr(retraining, "feature_store_job", fail)
    monkeypatch.setattr(retraining, "train_on_feature_store", fail)
    daily_rows = to_rows(jobs.retrain_and_compare_job(spark, small_sample, warehouse))

    rule_predictions = column_by_key(
        run_specification("stored_payment_predictions", small_sample),
        "is_fraud_prediction",
    )
    model_predictions = column_by_key(
        warehouse.keyed("predictions").read(), "is_fraud_prediction"
    )
    expected_totals = {
        "transaction_count": len(rule_predictions),
        "rule_alert_count": sum(rule_predictions.values()),
        "model_alert_count": sum(model_predictions.values()),
        "shared_alert_count": sum(
            rule_predictions[txn_id] * model_predictions[txn_id]
            for txn_id in rule_predictions
        ),
    }
    assert {
        column: sum(row[column] for row in daily_rows) for column in expected_totals
    } == expected_totals
