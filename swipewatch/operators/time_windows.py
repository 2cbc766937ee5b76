"""Exact sliding time window aggregates per key, at the cost of a few sorts.

Spark recomputes a sliding ``RANGE`` frame for each row, which is quadratic on a high-volume account. Expanding
frames take constant time per row, so every aggregate here is built from those:

* a sum is the running sum at the window's end minus the running sum before its start;
* a distinct count is the number of *intervals* that have started minus the number that have ended, where an interval
  is a sequence of occurrences of one value with no gap longer than the window;
* a maximum cannot be subtracted, so time is divided into blocks as long as the window. A window then consists of
  a suffix of one block and a prefix of the next: one backward and one forward running maximum (van Herk 1992;
  Gil and Werman 1993).

This module processes each key in one task. :mod:`swipewatch.operators.spread_windows` also handles hot keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    struct,
    unix_micros,
    when,
)

from swipewatch.functions.clock import period_index
from swipewatch.functions.flags import zero_if_null

EVENT_MICROS = "_at"


@dataclass(frozen=True)
class TimeWindow:
    """Aggregates, by output column name, from ``back`` microseconds before a row to ``ahead`` microseconds after it.

    Both bounds are inclusive unless ``strict`` is set, and ``back=None`` means unbounded. Nulls are ignored. Sums
    require integer or decimal types. Sums and ``distinct`` counts are 0 when the window has no values.
    """

    back: int | None
    ahead: int = 0
    strict: bool = False
    sums: Mapping[str, Column] = field(default_factory=dict)
    maxima: Mapping[str, Column] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.distinct and self.back is None:
            raise ValueError("distinct counts need a window of limited length")

    @property
    def start(self) -> int:
        """The inclusive start offset from the current row, in microseconds."""
        return int(self.strict) - self.back

    @property
    def end(self) -> int:
        """The inclusive end offset from the current row, in microseconds."""
        return self.ahead - int(self.strict)

    @property
    def length(self) -> int:
        """The window length in microseconds, including both ``start`` and ``end``."""
        return self.end - self.start + 1


def with_event_micros(rows: DataFrame) -> DataFrame:
    """Add :data:`EVENT_MICROS`, the ``timestamp`` in epoch microseconds, if it is missing."""
    return (
        rows
        if EVENT_MICROS in rows.columns
        else rows.withColumn(EVENT_MICROS, unix_micros("timestamp"))
    )


def with_measures(rows: DataFrame, windows: Sequence[TimeWindow]) -> DataFrame:
    """Add each row's inputs to the sums and maxima, under their output column names."""
    return rows.withColumns(
        {
            name: value
            for window in windows
            for name, value in {**window.sums, **window.maxima}.items()
        }
    )


def stay_end(name: str) -> str:
    """Return the interval end marker column name for the distinct count ``name``. ``name`` itself marks the start."""
    return f"_{name}_ends"


def with_interval_markers(
    rows: DataFrame, keys: Sequence[str], window: TimeWindow, name: str
) -> DataFrame:
    """Mark the first and last occurrence in each interval with a 1."""
    value_col = window.distinct[name]
    event_micros = col(EVENT_MICROS)
    value_window = Window.partitionBy(*keys, value_col).orderBy(EVENT_MICROS)
    gaps = {
        name: event_micros - lag(event_micros).over(value_window),
        stay_end(name): lead(event_micros).over(value_window) - event_micros,
    }
    markers = {
        marker: when(isnull(value_col) | (gap < window.length), 0).otherwise(1)
        for marker, gap in gaps.items()
    }
    return rows.withColumns(markers)


def _window_until(partition_cols: Sequence[str], offset: int) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(EVENT_MICROS)
        .rangeBetween(Window.unboundedPreceding, offset)
    )


def _window_since(partition_cols: Sequence[str], offset: int) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(desc(EVENT_MICROS))
        .rangeBetween(Window.unboundedPreceding, -offset)
    )


def totals(window: TimeWindow, partition_cols: Sequence[str]) -> dict[str, Column]:
    """Return the window's sum and distinct count expressions. Requires the measure and interval marker columns."""
    exit_cols = {name: name for name in window.sums} | {
        name: stay_end(name) for name in window.distinct
    }
    through_end = _window_until(partition_cols, window.end)
    running_sums = {
        name: zero_if_null(F.sum(name).over(through_end)) for name in exit_cols
    }
    if window.back is None:
        return running_sums
    before_start = _window_until(partition_cols, window.start - 1)
    return {
        name: running_sums[name] - zero_if_null(F.sum(exit_col).over(before_start))
        for name, exit_col in exit_cols.items()
    }


def _block_maximum(
    name: str, frame: WindowSpec, length: int, offset: int, direction: int
) -> Column:
    """Return the maximum over the part of ``frame`` in the same block as the timestamp at ``offset``.

    Values are compared by block first, so the running maximum resets at each block boundary.
    """
    event_micros = col(EVENT_MICROS)
    block_value = struct(
        (direction * period_index(event_micros, length)).alias("block"),
        col(name).alias("value"),
    )
    running_max = F.max(block_value).over(frame)
    return when(
        running_max["block"] == direction * period_index(event_micros + offset, length),
        running_max["value"],
    )


def _plan_window_passes(
    partition_cols: Sequence[str], windows: Sequence[TimeWindow]
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the column expressions for the forward pass over time and for the backward pass that follows it."""
    forward_cols, backward_cols = {}, {}
    for window in windows:
        forward_cols |= totals(window, partition_cols)
        through_end = _window_until(partition_cols, window.end)
        for name in window.maxima:
            if window.back is None:
                forward_cols[name] = F.max(name).over(through_end)
                continue
            forward_cols[f"_{name}_head"] = _block_maximum(
                name, through_end, window.length, window.end, 1
            )
            suffix_max = _block_maximum(
                name,
                _window_since(partition_cols, window.start),
                window.length,
                window.start,
                -1,
            )
            backward_cols[name] = greatest(f"_{name}_head", suffix_max)
    return forward_cols, backward_cols


def with_aggregates(
    rows: DataFrame, partition_cols: Sequence[str], windows: Sequence[TimeWindow]
) -> DataFrame:
    """Replace the measures and interval markers with their aggregates, using one ascending and one descending sort."""
    forward_cols, backward_cols = _plan_window_passes(partition_cols, windows)
    return rows.withColumns(forward_cols).withColumns(backward_cols)


def result_columns(
    rows: DataFrame, windows: Sequence[TimeWindow], previous: Mapping[str, str]
) -> list[str]:
    """Return the input, lag and aggregate column names, excluding intermediate columns."""
    return [
        *rows.columns,
        *previous,
        *(
            name
            for window in windows
            for name in (*window.sums, *window.maxima, *window.distinct)
        ),
    ]


def unsplit_key_windows(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Sequence[TimeWindow],
    ties: str,
    previous: Mapping[str, str],
) -> DataFrame:
    """Add the aggregates of ``windows`` and the lag columns in ``previous``, ordering by ``timestamp`` and ``ties``.

    Input that is already partitioned by ``keys`` is not shuffled again.
    """
    result = with_event_micros(rows)
    for window in windows:
        for name in window.distinct:
            result = with_interval_markers(result, keys, window, name)
    forward_cols, backward_cols = _plan_window_passes(keys, windows)
    newest_first = Window.partitionBy(*keys).orderBy(desc(EVENT_MICROS), desc(ties))
    lag_cols = {
        name: lead(source).over(newest_first) for name, source in previous.items()
    }
    result = (
        with_measures(result, windows)
        .withColumns(forward_cols)
        .withColumns(lag_cols)
        .withColumns(backward_cols)
    )
    return result.select(*result_columns(rows, windows, previous))
