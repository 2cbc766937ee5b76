"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from swipewatch.plans.statistics.estimates import (
    approx_amount_percentiles,
    approx_merchant_statistics,
    approx_trailing_active_users,
)
from swipewatch.sources.warehouse import Warehouse
from swipewatch.streaming.ingest import HEAVY_HITTER_COUNTERS, approx_heavy_hitters
from tests.awkward import generate_edge_case_tables
from tests.support import (
    at,
    column_by_key,
    append_input_file,
    run_specification,
    read_input_rows,
    make_message,
    make_payment,
    to_rows,
    write_inputs,
)


@pytest.fixture(params=["sample", "awkward"])
def inputs(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_close_counts(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 1)
        for key, count in exact.items()
    )


def test_distinct_users_per_merchant(spark, inputs):
    estimates = to_rows(approx_merchant_statistics(spark, inputs))
    exact = [
        row
        for row in to_rows(run_specification("history_statistics", inputs))
        if row["scope"] == "merchant"
    ]
    _assert_close_counts(
        column_by_key(estimates, "unique_users", by="merchant"),
        column_by_key(exact, "unique_users", by="merchant"),
    )
    for column in "transaction_count", "total_amount", "avg_amount":
        assert column_by_key(estimates, column, by="merchant") == pytest.approx(
            column_by_key(exact, column, by="merchant")
        )


def test_percentiles_are_observed_amounts_within_rank_error(spark, tmp_path):
    rng = random.Random(1)
    hot_key_payments = [
        make_payment(f"busy{i}", at(), f"{rng.lognormvariate(3, 1):.2f}")
        for i in range(30_000)
    ]
    history = hot_key_payments + generate_edge_case_tables()["transactions_by_user"]
    amounts = defaultdict(list)
    for row in history:
        if row["amount"] is not None:
            amounts[row["merchant"]].append(float(row["amount"]))

    estimates = to_rows(
        approx_amount_percentiles(
            spark, write_inputs(tmp_path, transactions_by_user=history)
        )
    )
    assert column_by_key(estimates, "amount_count", by="merchant") == {
        merchant: len(values) for merchant, values in amounts.items()
    }
    for row, (column, quantile) in product(
        estimates, {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ):
        values = amounts[row["merchant"]]
        assert row[column] in values
        assert sum(value < row[column] for value in values) <= (quantile + 0.002) * len(
            values
        )
        assert sum(value <= row[column] for value in values) >= (
            quantile - 0.002
        ) * len(values)


def test_active_users_per_location_and_trailing_window(spark, inputs):
    daily_users = defaultdict(set)
    for row in read_input_rows(inputs, "transactions_by_user"):
        if row["location"] is not None:
            daily_users[row["location"], (row["timestamp"] - at()).days].add(
                row["user_id"]
            )

    def count_active_users(location: str, day: int, window_days: int) -> int:
        return len(
            set().union(
                *(
                    daily_users.get((location, day - lag), ())
                    for lag in range(window_days)
                )
            )
        )

    estimates = to_rows(approx_trailing_active_users(spark, inputs))
    for column, window_days in {
        "users_1day": 1,
        "users_7days": 7,
        "users_30days": 30,
    }.items():
        exact = {
            (location, f"{at(days=day):%Y-%m-%d}"): count_active_users(
                location, day, window_days
            )
            for location, day in daily_users
        }
        _assert_close_counts(
            {(row["location"], row["date"]): row[column] for row in estimates}, exact
        )


def test_heavy_hitters_are_detected_with_bounded_state_across_restarts(spark, tmp_path):
    """Distinct users far outnumber the counters. One user is frequent only in the first batch, another only in the last."""
    inputs, warehouse, sent_users = (
        str(tmp_path / "in"),
        Warehouse(spark, tmp_path / "out"),
        [],
    )
    for frequent_counts in (
        {"early": 130, "steady": 42},
        {"steady": 42, "modest": 90},
        {"steady": 42, "late": 900},
    ):
        users = list(Counter(frequent_counts).elements())
        users += [f"rare{len(sent_users) + i // 2}" for i in range(4000 - len(users))]
        payments = (
            make_payment("t", at(), user_id=user, merchant=None) for user in users
        )
        append_input_file(
            inputs,
            "raw_transactions",
            [
                make_message(offset, row)
                for offset, row in enumerate(payments, len(sent_users))
            ],
        )
        sent_users += users
        heavy_hitters_df = approx_heavy_hitters(spark, inputs, warehouse)

    exact = {user: sent_users.count(user) for user in ("early", "steady", "late")} | {
        "Town": len(sent_users)
    }
    assert column_by_key(
        heavy_hitters_df, "estimated_count", by="dimension_value"
    ) == pytest.approx(exact, abs=len(sent_users) / 1000)
    assert warehouse.plain("frequent_values").read().count() < HEAVY_HITTER_COUNTERS
