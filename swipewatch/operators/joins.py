"""Skew-resistant joins against lookup tables with one row per join key."""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    when,
)

from swipewatch.operators.skew import SALT, HotKeys, find_hot_keys
from swipewatch.session import shuffle_partitions
from swipewatch.sources.scratch import materialize_with_stats

BROADCAST_BYTES_SETTING = "spark.swipewatch.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 24
FIELD_OVERHEAD_BYTES = 8
MAX_PUSHDOWN_VALUES = 1000


def estimate_broadcast_bytes(
    columns: Sequence[str], condition: Column | None = None
) -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size of ``columns`` in bytes."""
    data_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in columns))
    )
    row_bytes = data_bytes + (ROW_OVERHEAD_BYTES + FIELD_OVERHEAD_BYTES * len(columns))
    return coalesce(
        F.sum(row_bytes if condition is None else when(condition, row_bytes)), lit(0)
    )


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size``, from :func:`estimate_broadcast_bytes`, is within the broadcast limit."""
    return size <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    """Join on ``keys``, using null-safe equality if ``match_nulls`` is set."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, salting the hot keys.

    Adaptive query execution is not enough here: it skips skew join optimization when one side is an aggregate.
    """
    hot = hot or find_hot_keys(rows, keys)
    if not hot.found:
        return equi_join(rows, table, keys, how, match_nulls)
    return equi_join(
        hot.salted(rows), hot.once_per_salt(table), [*keys, SALT], how, match_nulls
    ).drop(SALT)


def join_smaller(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    size: int | None = None,
    like: DataFrame | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a table that is usually, but not always, small, such as the keys of a micro-batch.

    Broadcast the table if ``size`` (computed with :func:`estimate_broadcast_bytes` by default) is within the limit.
    Otherwise use :func:`lookup_join`, detecting hot keys on ``like``, a similar but cheaper DataFrame, if given.
    """
    if size is None:
        size = table.agg(estimate_broadcast_bytes(table.columns)).first()[0]
    if can_broadcast(rows.sparkSession, size):
        return equi_join(rows, broadcast(table), keys, how, match_nulls)
    hot_keys = find_hot_keys(rows if like is None else like, keys)
    return lookup_join(rows, table, keys, how, hot=hot_keys, match_nulls=match_nulls)


def filter_by_batch_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table to ``batch``, keeping the rows with a matching key."""
    return join_smaller(rows, batch.select(*keys).distinct(), keys, "left_semi")


def build_key_filter(
    batch: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that keeps rows whose string ``key`` is in ``batch``, or None if there are no non-null keys.

    Small batches use an ``IN`` predicate, which enables data skipping in scans and point lookups in keyed stores.
    """
    distinct_keys = batch.select(key).dropna().distinct()
    key_values = [value for (value,) in distinct_keys.take(MAX_PUSHDOWN_VALUES + 1)]
    if len(key_values) <= MAX_PUSHDOWN_VALUES:
        # A single SQL string avoids one JVM call per value, and hex literals need no escaping.
        literals = ", ".join(
            f"string(x'{value.encode().hex()}')" for value in key_values
        )
        return (
            (lambda rows: rows.filter(f"`{key}` IN ({literals})"))
            if key_values
            else None
        )
    distinct_keys, stats = materialize_with_stats(
        distinct_keys, size=estimate_broadcast_bytes([key])
    )
    return lambda rows: join_smaller(
        rows, distinct_keys, [key], "left_semi", size=stats["size"]
    )


def without_keys_of(
    rows: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Anti-join a large table to ``batch``, which must have one row per key."""
    return join_smaller(rows, batch.select(*keys), keys, "left_anti", like=like)


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to successive lookup tables, each with one numeric value per ``key``.

    Every broadcast passes through the driver, so the size limit applies to their cumulative size.
    Once it is exceeded, ``rows`` is salted, repartitioned, sorted and cached once for the remaining joins.
    """
    spark = rows.sparkSession
    join_keys = [key, SALT]
    call_counter = count(1)
    sizing_df = rows.groupBy(key).agg(lit(sys.maxsize).alias("number"))
    size = sizing_df.agg(estimate_broadcast_bytes(sizing_df.columns)).first()[0]

    @cache
    def partition_and_cache() -> tuple[HotKeys, DataFrame]:
        hot_keys = find_hot_keys(rows, [key])
        partitioned = (
            hot_keys.salted(rows)
            .repartition(shuffle_partitions(spark), *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        cleanup.callback(partitioned.unpersist)
        # Spark only reuses a cached DataFrame's partitioning once the cache is materialized.
        partitioned.count()
        return hot_keys, partitioned

    def join(table: DataFrame) -> DataFrame:
        if can_broadcast(spark, size * next(call_counter)):
            return rows.join(broadcast(table), key)
        hot_keys, partitioned = partition_and_cache()
        return partitioned.join(
            hot_keys.once_per_salt(table).hint("merge"), join_keys
        ).drop(SALT)

    with ExitStack() as cleanup:
        yield join
