"""Range partitioning that splits the sorted rows of hot keys into ranges of roughly equal size.

Range boundaries are quantiles of a bounded sample, so bursts are split as evenly as steady traffic. They only affect
which task processes a row, never the result. They are embedded as a literal, so every pass over the data and every
task retry sees the same ranges, which ``repartitionByRange`` does not guarantee.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from swipewatch.functions.clock import JSON_TIME_OPTIONS
from swipewatch.operators.skew import HotKeys

RANGE_ID = "_piece"
SAMPLES_PER_RANGE = 16

_KEY_HASH = "_key_hash"
_SORT_KEY = "_position"


def _sort_key(hot: HotKeys, order: Sequence[str]) -> Column:
    return struct(hot.key_hash().alias(_KEY_HASH), *order).alias(_SORT_KEY)


def compute_range_boundaries(
    rows: DataFrame, hot: HotKeys, order: Sequence[str]
) -> list[dict]:
    """Return the boundaries at which new ranges start, as key hash and ``order`` values, in ascending order."""
    stride = min(SAMPLES_PER_RANGE, hot.piece_rows)
    expected_samples = stride * math.ceil(sum(hot.row_counts.values()) / hot.piece_rows)
    samples = (
        rows.filter(hot.is_hot())
        .select(_sort_key(hot, order))
        .sample(stride / hot.piece_rows, seed=0)
    )
    json_rows = (
        samples.orderBy(_SORT_KEY)
        .limit(2 * expected_samples)
        .select(to_json(_SORT_KEY, JSON_TIME_OPTIONS))
        .collect()
    )
    return [json.loads(boundary_json) for (boundary_json,) in json_rows[stride::stride]]


def add_isolating_boundaries(boundaries: list[dict], column: str) -> list[dict]:
    """Add boundaries so that ranges sharing a value of the leading integer ``column`` contain only that value."""
    result = []
    for (key_hash, value), group in groupby(
        boundaries, lambda boundary: (boundary[_KEY_HASH], boundary[column])
    ):
        result += [
            {_KEY_HASH: key_hash, column: value},
            *group,
            {_KEY_HASH: key_hash, column: value + 1},
        ]
    return result


def with_range_id(
    rows: DataFrame, hot: HotKeys, order: Sequence[str], boundaries: list[dict]
) -> DataFrame:
    """Add :data:`RANGE_ID`, the number of ``boundaries`` at or before the row, by binary search. Null for non-hot keys."""
    keyed = rows.select("*", _sort_key(hot, order))
    boundary_array = from_json(
        lit(json.dumps(boundaries)),
        ArrayType(keyed.schema[_SORT_KEY].dataType),
        JSON_TIME_OPTIONS,
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundary_array, index + step) <= col(_SORT_KEY), index + step
        ).otherwise(index)

    steps = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    range_id = when(hot.is_hot(), aggregate(lit(steps), lit(0), advance_search))
    return keyed.withColumn(RANGE_ID, range_id).drop(_SORT_KEY)
