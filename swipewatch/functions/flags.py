"""Null-safe flags and defaults. Null conditions are treated as false throughout the library."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def is_true(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def as_indicator(condition: Column | str) -> Column:
    """Return 1 where the condition is true, else 0."""
    return is_true(condition).cast("int")


def zero_if_null(column: Column | str) -> Column:
    """Replace null with a zero of the column's type."""
    return coalesce(column, lit(0))


def is_card_not_present() -> Column:
    """Check whether the payment is card-not-present. Returns false if ``card_present`` is null."""
    return is_true(~col("card_present"))


def fraud_label() -> Column:
    """Return the training label: 1.0 for a flagged payment, else 0.0."""
    return is_true("is_flagged_fraud").cast("double")
