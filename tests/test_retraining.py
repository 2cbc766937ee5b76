"""Tests for comparing a retrained model's alerts with rule-based alerts."""

from swipewatch.plans.prediction.retraining import _compare_with_rules
from swipewatch.session import create_small_dataframe
from tests.support import at, make_payment, physical_plan, write_inputs


def test_latest_payment_version_is_selected_once_for_label_and_rule_alert(
    spark, tmp_path
):
    payments_by_time = [
        make_payment(
            "amended", at(), "10.00", date_bucket="2025-01-01", is_flagged_fraud=False
        ),
        make_payment(
            "amended",
            at(days=1),
            "2000.00",
            date_bucket="2025-01-02",
            is_flagged_fraud=True,
        ),
        make_payment("plain", at(), "10.00", date_bucket="2025-01-01"),
    ]
    inputs = write_inputs(
        tmp_path,
        transactions_by_time=payments_by_time,
        transactions_by_user=[make_payment("old", at(days=-1))],
    )
    scores = [("amended", 0.75), ("plain", 0.25)]
    predictions_df = create_small_dataframe(
        spark, scores, "transaction_id string, fraud_probability double"
    )
    daily_df = _compare_with_rules(spark, inputs, predictions_df)
    assert physical_plan(daily_df).count("partial_max_by") == 1
    assert sorted(map(tuple, daily_df.collect())) == [
        ("2025-01-01", 1, 0, 0, 0, 0, 0.25),
        ("2025-01-02", 1, 1, 1, 1, 1, 0.75),
    ]
