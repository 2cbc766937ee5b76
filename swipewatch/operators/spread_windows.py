"""Skew-aware time windows for hot keys that are too large for one task.

Splitting a hot key into time buckets would replicate a full window of rows into every bucket. Instead it is split
into ranges by *time of day*. A window of whole days starts and ends at the current row's time of day, so both of its
bounds fall in that row's range, and each day of any other range is either fully inside or fully outside it::

               range 0   range 1   range 2
    day d-2   .........|....eeeee|#########        e  rows in the current range, read individually
    day d-1   #########|eeeeeeeee|#########        #  other ranges, read as one summary row per day
    day d     #########|eeeeR....|.........        R  the current row

A row's aggregate is therefore the regular window within its range, combined with the carry-over from the
summaries. No rows are replicated, and the result is exact.

A window shorter than a day needs a shorter cycle, which would produce too many summaries. In that case the key is
first split into time buckets several windows long, which replicates few rows. Only buckets that are still hot are
split further.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    isnotnull,
    last,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from swipewatch.functions.clock import DAY, period_index
from swipewatch.operators.joins import join_smaller
from swipewatch.operators.pieces import (
    RANGE_ID,
    compute_range_boundaries,
    add_isolating_boundaries,
    with_range_id,
)
from swipewatch.operators.skew import HotKeys, find_hot_keys, estimate_task_count
from swipewatch.operators.stacking import union_by_name
from swipewatch.operators.time_windows import (
    EVENT_MICROS,
    TimeWindow,
    result_columns,
    stay_end,
    totals,
    unsplit_key_windows,
    with_aggregates,
    with_measures,
    with_interval_markers,
    with_event_micros,
)
from swipewatch.session import shuffle_partitions, run_concurrently
from swipewatch.sources.scratch import materialize

WINDOWS_PER_TIME_BUCKET = 16

_CYCLE = "_cycle"
_PHASE = "_phase"
_ROW = "_row"
_CARRIED = "_carried"
_STRETCH = "_stretch"


def with_time_windows(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Sequence[TimeWindow],
    *,
    hot: HotKeys | None = None,
    ties: str = "transaction_id",
) -> DataFrame:
    """Add the aggregates of ``windows`` per key, using ``timestamp`` as the event time.

    ``rows`` is scanned up to three times and should be cheap to read. The tiebreaker column ``ties`` allows rows with
    the same timestamp to be split across tasks.
    """
    hot = hot or find_hot_keys(rows, keys)
    non_hot_result = unsplit_key_windows(
        rows.filter(~hot.is_hot()).repartition(*keys), keys, windows, ties, {}
    )
    if not hot.found:
        return non_hot_result
    hot_rows = rows.filter(hot.is_hot())
    if _STRETCH not in keys and all(
        window.back is not None and window.length < DAY for window in windows
    ):
        return non_hot_result.unionByName(
            _windows_by_time_bucket(hot_rows, keys, windows, ties)
        )
    return non_hot_result.unionByName(
        hot_key_windows(materialize(hot_rows), hot, windows, ties, {})
    )


def _windows_by_time_bucket(
    rows: DataFrame, keys: Sequence[str], windows: Sequence[TimeWindow], ties: str
) -> DataFrame:
    """Compute windows per key and time bucket, replicating rows into adjacent buckets whose windows include them."""
    lookback = max(window.back for window in windows)
    lookahead = max(window.ahead for window in windows)
    event_micros = unix_micros("timestamp")
    bucket_width = WINDOWS_PER_TIME_BUCKET * max(lookback + lookahead, 1)
    bucket_ids = sequence(
        period_index(event_micros - lookahead, bucket_width),
        period_index(event_micros + lookback, bucket_width),
    )
    bucketed = materialize(rows.withColumn(_STRETCH, explode(bucket_ids)))
    result = with_time_windows(bucketed, [*keys, _STRETCH], windows, ties=ties)
    return result.filter(
        col(_STRETCH) == period_index(event_micros, bucket_width)
    ).drop(_STRETCH)


def hot_key_windows(
    rows: DataFrame,
    hot: HotKeys,
    windows: Sequence[TimeWindow],
    ties: str,
    previous: Mapping[str, str],
) -> DataFrame:
    """Like :func:`~swipewatch.operators.time_windows.unsplit_key_windows`, for the materialized rows of ``hot`` keys."""
    spark = rows.sparkSession
    range_keys = [*hot.keys, RANGE_ID]
    order = [_PHASE, ties]
    cycle_micros = math.gcd(
        DAY,
        *(offset or 0 for window in windows for offset in (window.back, window.ahead)),
    )
    cycle_cols = {
        _CYCLE: period_index(col(EVENT_MICROS), cycle_micros),
        _PHASE: pmod(EVENT_MICROS, lit(cycle_micros)),
    }
    timed = with_event_micros(rows)
    boundaries, *marker_dfs = run_concurrently(
        spark,
        lambda: add_isolating_boundaries(
            compute_range_boundaries(timed.withColumns(cycle_cols), hot, order), _PHASE
        ),
        *(
            partial(_interval_marker_rows, timed, hot.keys, window, name)
            for window in windows
            for name in window.distinct
        ),
    )

    measures = with_measures(timed, windows).withColumn(
        _ROW, struct(EVENT_MICROS, ties, *previous.values())
    )
    ranged_rows = with_range_id(
        union_by_name([measures, *marker_dfs]).withColumns(cycle_cols),
        hot,
        order,
        boundaries,
    )
    carry_over = materialize(
        _compute_carry_over(
            ranged_rows, hot.keys, windows, cycle_micros, with_last_row=bool(previous)
        )
    )

    result = join_smaller(
        ranged_rows, carry_over, [*range_keys, _CYCLE], "left", match_nulls=True
    )
    result = result.repartition(
        max(
            shuffle_partitions(spark),
            estimate_task_count(spark, sum(hot.row_counts.values())),
        ),
        *range_keys,
    )
    if previous:
        preceding_window = (
            Window.partitionBy(*range_keys)
            .orderBy(EVENT_MICROS, ties)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        previous_row = greatest(
            last(_ROW, ignorenulls=True).over(preceding_window), col(_CARRIED)[_ROW]
        )
        result = result.withColumns(
            {name: previous_row[source] for name, source in previous.items()}
        )
    result = with_aggregates(result, range_keys, windows).filter(isnotnull("timestamp"))
    return result.withColumns(_combine_aggregates(windows)).select(
        *result_columns(rows, windows, previous)
    )


def _interval_marker_rows(
    timed: DataFrame, keys: Sequence[str], window: TimeWindow, name: str
) -> DataFrame:
    """Return interval start and end markers as separate rows, because an interval spans many ranges.

    An interval cannot break within a block as long as the window, so only a value's first and last occurrence in each
    block matter. This reduces even the most frequent value to two rows per block before the shuffle.
    """
    value_col = window.distinct[name]
    by_block = timed.dropna(subset=value_col).groupBy(
        *keys, value_col, period_index(col(EVENT_MICROS), window.length)
    )
    time_bounds = by_block.agg(
        array_distinct(array(F.min(EVENT_MICROS), F.max(EVENT_MICROS))).alias(
            "_extremes"
        )
    )
    marked = with_interval_markers(
        time_bounds.select(*keys, value_col, explode("_extremes").alias(EVENT_MICROS)),
        keys,
        window,
        name,
    )
    return materialize(
        marked.filter(col(name) + col(stay_end(name)) > 0).select(
            *keys, EVENT_MICROS, name, stay_end(name)
        )
    )


def _summarize_ranges(
    ranged_rows: DataFrame,
    keys: Sequence[str],
    windows: Sequence[TimeWindow],
    cycle_micros: int,
) -> DataFrame:
    """Aggregate to one row per range and cycle, timestamped at the start of the range in that cycle."""
    aggregates = [
        F.min(_PHASE).alias("_first"),
        F.max(_PHASE).alias("_last"),
        F.max(_ROW).alias(_ROW),
    ]
    for window in windows:
        sum_cols = (*window.sums, *window.distinct, *map(stay_end, window.distinct))
        aggregates += [F.sum(name).alias(name) for name in sum_cols]
        aggregates += [F.max(name).alias(name) for name in window.maxima]
    range_window = Window.partitionBy(*keys, RANGE_ID)
    range_start = F.min("_first").over(range_window)
    range_end = F.max("_last").over(range_window)
    summaries = ranged_rows.groupBy(*keys, RANGE_ID, _CYCLE).agg(*aggregates)
    return summaries.withColumns(
        {
            EVENT_MICROS: col(_CYCLE) * cycle_micros + range_start,
            "_is_instant": range_start == range_end,
        }
    )


def _compute_carry_over(
    ranged_rows: DataFrame,
    keys: Sequence[str],
    windows: Sequence[TimeWindow],
    cycle_micros: int,
    with_last_row: bool,
) -> DataFrame:
    """For each range and cycle, compute the other ranges' window contributions and, optionally, the preceding row.

    For totals this is the window over all summaries minus the window over the range's own. For maxima the summaries
    at the window bounds are excluded, as they only partly overlap it, unless the range covers a single instant.
    """
    range_totals = {}
    inner_maxima = {}
    inner_windows = []
    carry_over_cols = []
    for window in windows:
        for name, total in totals(window, [*keys, RANGE_ID]).items():
            range_totals[f"_own_{name}"] = total
            carry_over_cols.append((col(name) - col(f"_own_{name}")).alias(name))
        inner_cols = {f"_inner_{name}": col(name) for name in window.maxima}
        inner_maxima |= inner_cols
        inner_windows.append(
            TimeWindow(window.back, window.ahead, strict=True, maxima=inner_cols)
        )
        for name in window.maxima:
            carry_over_cols.append(
                when(col("_is_instant"), col(name))
                .otherwise(col(f"_inner_{name}"))
                .alias(name)
            )
    if with_last_row:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(_CYCLE, RANGE_ID)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over_cols.append(F.max(_ROW).over(preceding_window).alias(_ROW))

    summaries = _summarize_ranges(ranged_rows, keys, windows, cycle_micros).withColumns(
        range_totals | inner_maxima
    )
    cross_range_aggs = with_aggregates(summaries, keys, [*windows, *inner_windows])
    return cross_range_aggs.select(
        *keys, RANGE_ID, _CYCLE, struct(*carry_over_cols).alias(_CARRIED)
    )


def _combine_aggregates(windows: Sequence[TimeWindow]) -> dict[str, Column]:
    carry_over, combined = col(_CARRIED), {}
    for window in windows:
        combined |= {
            name: col(name) + carry_over[name]
            for name in (*window.sums, *window.distinct)
        }
        combined |= {name: greatest(name, carry_over[name]) for name in window.maxima}
    return combined
