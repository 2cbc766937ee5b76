"""Tests for scoring a message backlog that is too large to broadcast."""

import statistics

import pytest

from swipewatch.features.pairs import pair_rollup
from tests.support import at, physical_plan


@pytest.mark.parametrize("base", [-20, 20, 999_999_999_000])
def test_message_amount_stddev_uses_64_bit_division_unless_total_overflows(spark, base):
    n_rows = 100_001
    payments = spark.range(n_rows).selectExpr(
        "'u' AS user_id", "'m' AS merchant", f"double({base} + id % 7 / 4) AS amount"
    )
    result = pair_rollup(sent=True).of(payments).select("user_merchant_stddev_amount")
    assert "try_cast(" in physical_plan(result)
    assert result.first()[0] == pytest.approx(
        statistics.stdev(n % 7 / 4 for n in range(n_rows)), rel=1e-12
    )
