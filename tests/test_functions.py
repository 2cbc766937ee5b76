"""Boundary-value tests for column expressions."""

import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from swipewatch.functions.clock import calendar_features, utc_date
from swipewatch.functions.money import (
    amount_in_cents,
    stddev_from_sums,
    ratio_to_mean,
    stored_amount,
)
from swipewatch.functions.rules import (
    amount_location_rules,
    amount_ratio_score,
    alert_prediction,
)
from swipewatch.session import create_small_dataframe
from tests.support import at


def _evaluate_expressions(
    spark, rows: list[tuple], schema: str, *expressions: Column
) -> list[tuple]:
    return [
        tuple(row)
        for row in create_small_dataframe(spark, rows, schema)
        .select(*expressions)
        .collect()
    ]


def test_amount_rule_takes_precedence_over_location_and_threshold_is_exclusive(spark):
    cases = {
        (1000.01, "FOREIGN"): (0.7, "High amount transaction"),
        (1000.0, "FOREIGN"): (0.6, "Foreign transaction"),
        (None, "FOREIGN"): (0.6, "Foreign transaction"),
        (1000.0, "foreign"): (0.1, "Normal transaction"),
        (None, None): (0.1, "Normal transaction"),
    }
    actual = _evaluate_expressions(
        spark,
        list(cases),
        "amount double, location string",
        *amount_location_rules().values(),
    )
    assert actual == list(cases.values())


def test_alert_requires_both_additive_rules(spark):
    score = amount_ratio_score(col("ratio"))
    rows = [(None, None), (2000.0, 5.0), (1000.0, 5.1), (2000.0, 5.1)]
    actual = _evaluate_expressions(
        spark, rows, "amount double, ratio double", score, alert_prediction(score)
    )
    assert actual == [(0.1, 0.0), (0.4, 0.0), (0.5, 0.0), (0.8, 1.0)]


def test_ratio_is_exact_at_five_times_the_mean(spark):
    rows = [
        (5 * mean_cents / 100, 3 * mean_cents, 3)
        for mean_cents in range(20_001, 20_400)
    ]
    assert set(
        _evaluate_expressions(
            spark,
            rows,
            "amount double, total bigint, n bigint",
            ratio_to_mean("total", "n"),
        )
    ) == {(5.0,)}


def test_amounts_round_half_up_and_overflow_to_null(spark):
    actual = _evaluate_expressions(
        spark,
        [(1.005,), (-2.675,), (5e11,), (1e300,)],
        "amount double",
        amount_in_cents(),
        stored_amount(),
    )
    assert actual == [
        (101, Decimal("1.01")),
        (-268, Decimal("-2.68")),
        (5 * 10**13, None),
        (None, None),
    ]


def test_stddev_is_numerically_stable_for_large_amounts(spark):
    groups = [
        [999_999_999_999] * 3,
        [999_999_999_999, 999_999_999_998],
        [-501, 20, 7],
        [42],
    ]
    sums = [
        (sum(group), Decimal(sum(value**2 for value in group)), len(group))
        for group in groups
    ]
    actual = _evaluate_expressions(
        spark,
        sums,
        "total bigint, squares decimal(38,0), n bigint",
        stddev_from_sums("total", "squares", "n"),
    )
    expected = [
        0.0,
        *(
            pytest.approx(statistics.stdev(group) / 100, rel=1e-12)
            for group in groups[1:3]
        ),
        None,
    ]
    assert [value for (value,) in actual] == expected


def test_calendar_features_use_utc_and_start_week_on_sunday(spark):
    cases = {
        at(days=4, microseconds=-1): ("2025-01-04", 23, 7, 1),
        at(days=4): ("2025-01-05", 0, 1, 1),
        at(days=-20089, microseconds=-1): ("1969-12-31", 23, 4, 0),
    }
    rows = [(timestamp,) for timestamp in cases]
    actual = _evaluate_expressions(
        spark, rows, "timestamp timestamp", utc_date(), *calendar_features().values()
    )
    assert actual == list(cases.values())
