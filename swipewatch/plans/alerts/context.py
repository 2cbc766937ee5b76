"""User activity in the time windows before and after an alerted payment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from swipewatch.functions.clock import DAY
from swipewatch.functions.flags import as_indicator, zero_if_null
from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.operators.joins import filter_by_batch_keys
from swipewatch.operators.spread_windows import with_time_windows
from swipewatch.operators.stacking import union_by_name
from swipewatch.operators.time_windows import TimeWindow
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ID_COLUMNS, USER_KEY

OWN_PAYMENT_KEY = ("user_id", "transaction_id")


def _context_totals(
    alerts: DataFrame, payments: DataFrame, keys: Sequence[str], sign: int
) -> DataFrame:
    """Sum payments by key over the day before each alert and over one day either side, multiplied by ``sign``."""
    measures = {
        "count": as_indicator(isnull("alert_id")),
        "cents": amount_in_cents(),
        "flagged": as_indicator("is_flagged_fraud"),
    }
    before_window = TimeWindow(
        DAY, sums={f"{name}_before": sign * value for name, value in measures.items()}
    )
    around_window = TimeWindow(
        DAY,
        ahead=DAY,
        sums={f"{name}_around": sign * value for name, value in measures.items()},
    )
    windowed = with_time_windows(
        union_by_name([payments, alerts]), keys, [before_window, around_window]
    )
    return windowed.filter(isnotnull("alert_id")).select(
        "alert_id", *before_window.sums, *around_window.sums
    )


def _sum_before(measure: str) -> Column:
    return zero_if_null(F.sum(f"{measure}_before"))


def _after(measure: str) -> Column:
    return zero_if_null(F.sum(f"{measure}_around")) - _sum_before(measure)


def alert_context(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate the user's spending in the day before and after each alerted payment, excluding that payment.

    Joining alerts to payments would be quadratic for high-volume accounts. Instead, alerts are unioned with the
    payments and take their user's window totals, minus the totals for their own transaction id.
    """
    alerts = read_input(spark, inputs, "fraud_alerts").select("alert_id", *ID_COLUMNS)
    payments = read_input(spark, inputs, "transactions_by_user").select(
        *ID_COLUMNS, "amount", "is_flagged_fraud"
    )
    valid_alerts = alerts.dropna(subset=["user_id", "timestamp"])
    totals = [
        alerts.select("alert_id"),
        _context_totals(valid_alerts, payments, USER_KEY, 1),
        _context_totals(
            valid_alerts,
            filter_by_batch_keys(payments, alerts, ["transaction_id"]),
            OWN_PAYMENT_KEY,
            -1,
        ),
    ]
    by_alert = union_by_name(totals).groupBy("alert_id")
    return by_alert.agg(
        _sum_before("count").alias("count_before"),
        cents_to_units(_sum_before("cents")).alias("amount_before"),
        _after("count").alias("count_after"),
        cents_to_units(_after("cents")).alias("amount_after"),
        _after("flagged").alias("flagged_after"),
    )
