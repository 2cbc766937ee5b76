"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from swipewatch.functions.clock import micros_between, period_index


def time_bucket(gap: int) -> Column:
    """Return the index of the time bucket, ``gap`` microseconds wide, that contains ``timestamp``."""
    return period_index(unix_micros("timestamp"), gap).alias("slot")


def spans(
    events: DataFrame, keys: Sequence[str], gap: int, *aggregates: Column
) -> DataFrame:
    """Pre-aggregate events per key and time bucket into intervals from ``first_time`` to ``last_time``.

    Events in one bucket are less than ``gap`` apart, so they always belong to the same session. After this step a
    key's row count is bounded by the time range covered, regardless of how many events it had.
    """
    time_bounds = F.min("timestamp").alias("first_time"), F.max("timestamp").alias(
        "last_time"
    )
    return events.groupBy(*keys, time_bucket(gap)).agg(*time_bounds, *aggregates)


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add the session start, ``run_start``, to :func:`spans` output or existing sessions, which may overlap.

    A gap of exactly ``gap`` does not start a new session.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("first_time")
    previous_end = F.max("last_time").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        micros_between(previous_end, "first_time") > gap
    )
    marked = intervals.withColumn("run_start", when(is_new_session, col("first_time")))
    return marked.withColumn("run_start", F.max("run_start").over(ordered_window))
