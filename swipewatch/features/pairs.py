"""Spending statistics per user-merchant pair: count, mean, maximum and standard deviation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, when

from swipewatch.functions.money import (
    amount_sums,
    amount_in_cents,
    stddev_from_sums,
    mean,
    square_sums,
    cents_to_units,
)
from swipewatch.operators.rollup import Rollup
from swipewatch.operators.spread_windows import with_time_windows
from swipewatch.operators.time_windows import TimeWindow

PAIR_KEYS = ("user_id", "merchant")


def _null_if_merchant_missing(measures: dict[str, Column]) -> dict[str, Column]:
    has_merchant = isnotnull("merchant")
    return {name: when(has_merchant, value) for name, value in measures.items()}


def pair_rollup(prefix: str = "user_merchant", *, sent: bool = False) -> Rollup:
    """Build the user-merchant rollup. Payments with a null merchant are unrelated, so they do not contribute."""
    return Rollup(
        PAIR_KEYS,
        sums=_null_if_merchant_missing(
            {f"{prefix}_txn_count": lit(1), **amount_sums(sent), **square_sums(sent)}
        ),
        maxima=_null_if_merchant_missing({"max_cents": amount_in_cents(sent)}),
        derived={
            f"{prefix}_avg_amount": mean("amount_cents", "amount_count"),
            f"{prefix}_max_amount": cents_to_units("max_cents"),
            f"{prefix}_stddev_amount": stddev_from_sums(
                "amount_cents", "amount_squares", "amount_count", sent
            ),
        },
    )


def with_cumulative_pair_statistics(
    payments: DataFrame, prefix: str, *, strict: bool
) -> DataFrame:
    """Add cumulative statistics as of each payment. ``strict`` excludes the payment itself and timestamp ties."""
    rollup = pair_rollup(prefix)
    cumulative_window = TimeWindow(
        back=None, strict=strict, sums=rollup.sums, maxima=rollup.maxima
    )
    enriched = with_time_windows(payments, PAIR_KEYS, [cumulative_window]).withColumns(
        dict(rollup.derived)
    )
    return enriched.select(*payments.columns, f"{prefix}_txn_count", *rollup.derived)
