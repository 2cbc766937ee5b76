"""Tests for feature parity between training and serving."""

import pytest

from swipewatch import jobs
from swipewatch.features.columns import NUMERIC_INPUTS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    at,
    column_by_key,
    make_payment,
    to_rows,
    write_inputs,
)


def _get_deduplicated_payments() -> list[dict]:
    return list(
        {
            row["transaction_id"]: row
            for row in generate_edge_case_tables()["transactions_by_user"]
        }.values()
    )


def test_parity_report_identifies_features_affected_by_source_mismatch(spark, tmp_path):
    history = [
        *_get_deduplicated_payments(),
        make_payment("first", at(), user_id="eve"),
        make_payment("second", at(days=1), user_id="eve"),
    ]
    by_time = [row | {"date_bucket": "any"} for row in history[100:]]
    by_time[-1]["location"] = "Elsewhere"
    inputs = write_inputs(
        tmp_path, transactions_by_user=history, transactions_by_time=by_time
    )

    report = to_rows(jobs.feature_parity_report(spark, inputs))
    assert column_by_key(report, "compared_rows", by="input_name") == dict.fromkeys(
        NUMERIC_INPUTS, len(by_time)
    )
    actual_diffs = {
        row["input_name"]: (row["differing_rows"], row["max_difference"])
        for row in report
    }
    expected_diffs = dict.fromkeys(
        ["same_as_prev_location", "unique_locations_last_30days"], (1, 1.0)
    )
    assert actual_diffs == dict.fromkeys(NUMERIC_INPUTS, (0, None)) | expected_diffs
