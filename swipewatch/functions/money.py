"""Exact arithmetic on the payment ``amount`` column.

Amounts are summed as integer cents and converted to doubles only at the end. Totals therefore do not depend on
partitioning or row order, and partial aggregates can be merged and subtracted without floating-point drift.

Stored amounts have 12 digits, and their cents are summed as 64-bit integers. Message amounts (``sent=True``) are
doubles of any magnitude, and their cents are summed as 38-digit decimals. To avoid overflow, their magnitude is capped
at :data:`MAX_SUMMABLE_AMOUNT` in aggregates; rules and the model still receive the uncapped amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

MAX_SUMMABLE_AMOUNT = 1e25
# Below this amount, billions of payments can be summed in cents without overflowing 64 bits.
LARGE_AMOUNT_THRESHOLD = 1e7

# Message amounts in cents are split into high and low parts at this base, so their squares fit in three exact sums.
_SPLIT_BASE = 10**14


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def stored_amount() -> Column:
    """Cast the amount to the payment tables' decimal type, rounding half up to cents; null on overflow."""
    return expr("try_cast(amount AS decimal(12,2))")


def rounded_amount() -> Column:
    """Round the amount half up to cents, regardless of magnitude."""
    return F.round("amount", 2)


def has_message_amounts(payments: DataFrame) -> bool:
    """Check whether ``amount`` is a double, meaning that some values may come from messages."""
    return payments.schema["amount"].dataType.typeName() == "double"


def _fast_path_cents() -> Column:
    """Convert a message amount to cents without decimal arithmetic; null if it is too large or needs rounding."""
    scaled = "rint(double(amount) * 100)"
    return expr(
        f"if(abs(amount) < {LARGE_AMOUNT_THRESHOLD}D AND {scaled} / 100 = double(amount), bigint({scaled}), NULL)"
    )


def _decimal_cents() -> Column:
    capped = f"if(abs(amount) > {MAX_SUMMABLE_AMOUNT}D, sign(amount) * {MAX_SUMMABLE_AMOUNT}D, amount)"
    return expr(f"cast(cast({capped} AS decimal(28,2)) * 100 AS decimal(28,0))")


def amount_in_cents(sent: bool = False) -> Column:
    """Convert the amount to integer cents, rounding half up."""
    if not sent:
        return expr("bigint(try_cast(amount AS decimal(15,2)) * 100)")
    return coalesce(_fast_path_cents(), _decimal_cents())


def square_sums(sent: bool = False) -> dict[str, Column]:
    """Return the per-row terms of the exact sum of squares used by :func:`stddev_from_sums`."""
    if not sent:
        decimal_cents = amount_in_cents().cast("decimal(15,0)")
        return {"amount_squares": decimal_cents * decimal_cents}
    fast_cents = _fast_path_cents()
    decimal_cents = _decimal_cents()
    high = (
        when(fast_cents.isNull(), call_function("div", decimal_cents, lit(_SPLIT_BASE)))
        .otherwise(0)
        .cast("decimal(14,0)")
    )
    low = coalesce(fast_cents, decimal_cents % _SPLIT_BASE).cast("decimal(14,0)")
    return {
        "amount_squares": low * low,
        "mixed_amount_squares": high * low,
        "high_amount_squares": high * high,
    }


def amount_sums(sent: bool = False) -> dict[str, Column]:
    """Return the per-row terms to sum for exact totals and means: the amount in cents and a non-null indicator."""
    return {
        "amount_cents": amount_in_cents(sent),
        "amount_count": isnotnull("amount").cast("int"),
    }


def has_large_sums() -> Column:
    """Check whether aggregated :func:`amount_sums` and :func:`square_sums` imply a large RMS message amount."""
    squares_threshold = col("amount_count") * (100 * LARGE_AMOUNT_THRESHOLD) ** 2
    return (col("high_amount_squares") > 0) | (
        col("amount_squares") >= squares_threshold
    )


def cents_to_units(cents: Column | str) -> Column:
    """Convert cents to a double in currency units."""
    return _to_column(cents) / 100.0


def mean(total: Column | str, count: Column | str) -> Column:
    """Compute the mean in currency units from ``total`` cents and ``count``; null if the count is zero."""
    return try_divide(total, _to_column(count) * 100.0)


def stddev_from_sums(
    total: str, squares: str, count: str, sent: bool = False
) -> Column:
    """Compute the sample standard deviation in currency units from exact sums; null for fewer than two amounts.

    The sum of squares is first centred on the mean, truncated to cents, in integer arithmetic. This avoids the naive
    formula's catastrophic cancellation, so equal amounts give exactly 0. The naive formula is only used for amounts
    of a trillion or more.
    """
    n = f"if({count} > 1, {count}, NULL)"
    quotient = f"({total} div {n})"
    remainder = f"bigint({total} % {n})"
    if sent:
        # 38-digit decimal division is slow, so use it only for totals that overflow 64 bits.
        bigint_total = f"try_cast({total} AS bigint)"
        quotient = f"coalesce({bigint_total} div {n}, {quotient})"
        remainder = f"coalesce({bigint_total} % {n}, {remainder})"
    centred = f"{squares} - cast({quotient} AS decimal(15,0)) * cast({total} + {remainder} AS decimal(22,0))"
    sum_sq_deviations = f"double({centred}) - {remainder} * ({remainder} / {n})"
    if sent:
        total_squares = f"(double(high_{squares}) * {_SPLIT_BASE} + 2 * double(mixed_{squares})) * {_SPLIT_BASE} + {squares}"
        sum_sq_deviations = f"if(high_{squares} = 0, {sum_sq_deviations}, abs({total_squares} - pow({total}, 2) / {n}))"
    return expr(f"sqrt(({sum_sq_deviations}) / ({n} - 1)) / 100")


def ratio_to_mean(total: str, count: str) -> Column:
    """Compute the ratio of the amount to the mean given by ``total`` cents and ``count``; null if the mean is zero.

    For whole-cent amounts this is a single division of integer values, so five times the mean gives exactly
    5.0 and rounding error cannot push it over a threshold.
    """
    scaled = "double(amount) * 100"
    cents = f"if(rint({scaled}) / 100 = double(amount), rint({scaled}), {scaled})"
    return expr(f"try_divide({cents} * {count}, {total})")
