"""Tests that batch prediction avoids shuffling payments unnecessarily."""

from swipewatch import jobs
from tests.support import (
    at,
    column_by_key,
    make_payment,
    physical_plan,
    settings,
    write_inputs,
)


def _write_prediction_inputs(input_dir) -> str:
    payments = [
        make_payment(f"p{n}", at(minutes=n), date_bucket="2025-01-01")
        for n in range(50)
    ]
    payments.append(
        make_payment("p7", at(minutes=7), "2000.00", date_bucket="2025-01-02")
    )
    return write_inputs(
        input_dir,
        transactions_by_time=payments,
        transactions_by_user=[make_payment("old", at(days=-1))],
    )


def test_joining_small_alert_set_does_not_shuffle_predictions(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions = jobs.prediction_job(
            spark, _write_prediction_inputs(tmp_path), mode="batch"
        )
        assert "hashpartitioning" not in physical_plan(predictions)
        assert column_by_key(predictions, "status") == {
            f"p{n}": "NEW" if n == 7 else None for n in range(50)
        }
