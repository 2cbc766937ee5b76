"""Skew-aware running aggregates, row numbers and lag values per key.

``Window.partitionBy(key)`` sends all rows of a key to the same task. Here the rows of a hot key are split into
consecutive ranges. The window runs within each range, and state from earlier ranges is carried over using a
one-row summary per range. Without hot keys the plan is a regular window.

Rows are sorted by ``order``, ascending. Ties are ordered arbitrarily.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    max_by,
    struct,
)

from swipewatch.functions.flags import zero_if_null
from swipewatch.operators.joins import equi_join
from swipewatch.operators.pieces import (
    RANGE_ID,
    compute_range_boundaries,
    with_range_id,
)
from swipewatch.operators.skew import HotKeys, find_hot_keys

_CARRY_OVER = "_carried"


class OrderedGroups:
    """Window operations over rows grouped by ``keys`` and sorted by ``order``, ascending.

    If given, ``like`` is a similar but cheaper DataFrame from which hot keys and range boundaries are estimated.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        hot: HotKeys | None = None,
        like: DataFrame | None = None,
    ):
        reference_df = rows if like is None else like
        hot = hot or find_hot_keys(reference_df, keys)
        self._hot = hot
        self._rows = (
            with_range_id(
                rows, hot, order, compute_range_boundaries(reference_df, hot, order)
            )
            if hot.found
            else rows
        )
        self._piece = [*keys, RANGE_ID] if hot.found else list(keys)
        self._order = order
        self._within_piece = Window.partitionBy(*self._piece).orderBy(*order)
        self._across_pieces = Window.partitionBy(*keys).orderBy(RANGE_ID)

    def with_running_sum(self, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value`` per key, including the current row. Nulls count as 0."""
        running_sum = zero_if_null(self._so_far(F.sum(value)))
        if not self._hot.found:
            return self._rows.withColumn(name, running_sum)
        return self._with_carried(
            self._earlier_pieces(F.sum(F.sum(value))),
            name,
            running_sum + zero_if_null(_CARRY_OVER),
        )

    def with_running_max(self, name: str, value: Column) -> DataFrame:
        """Add the running maximum of ``value`` per key, including the current row."""
        running_max = self._so_far(F.max(value))
        if not self._hot.found:
            return self._rows.withColumn(name, running_max)
        return self._with_carried(
            self._earlier_pieces(F.max(F.max(value))),
            name,
            greatest(running_max, _CARRY_OVER),
        )

    def with_row_number(self, name: str) -> DataFrame:
        """Add a 64-bit row number per key, starting at 1."""
        return self.with_running_sum(name, lit(1))

    def with_previous(self, columns: Mapping[str, str]) -> DataFrame:
        """Add lag columns, given as ``{output name: source column}``. They are null for each key's first row."""
        values = struct(*(col(source).alias(name) for name, source in columns.items()))
        lagged = lag(values).over(self._within_piece)
        if self._hot.found:
            previous_range_end = lag(max_by(values, struct(*self._order))).over(
                self._across_pieces
            )
            result = self._with_carried(
                previous_range_end, "_before", coalesce(lagged, _CARRY_OVER)
            )
        else:
            result = self._rows.withColumn("_before", lagged)
        return result.select("*", "_before.*").drop("_before")

    def _so_far(self, aggregate: Column) -> Column:
        return aggregate.over(
            self._within_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def _earlier_pieces(self, aggregate: Column) -> Column:
        return aggregate.over(
            self._across_pieces.rowsBetween(Window.unboundedPreceding, -1)
        )

    def _with_carried(self, carry_over: Column, name: str, result: Column) -> DataFrame:
        summaries = (
            self._rows.filter(self._hot.is_hot())
            .groupBy(*self._piece)
            .agg(carry_over.alias(_CARRY_OVER))
        )
        # Safe to broadcast: one row per hot-key range, at most MAX_HOT_KEYS + 2 * MAX_SPLITS regardless of data size.
        joined = equi_join(
            self._rows, broadcast(summaries), self._piece, "left", match_nulls=True
        )
        return joined.withColumn(name, result).drop(_CARRY_OVER, RANGE_ID)
