"""Per-key row selection. Each task discards non-qualifying rows before the shuffle, so hot keys stay cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    first,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from swipewatch.operators.stacking import union_by_name

DIGEST_BYTES = 16

# Filters and partitions rows by a subset of their key columns, so several steps can share one shuffle.
Partitioner = Callable[[DataFrame], DataFrame]


def anywhere(rows: DataFrame) -> DataFrame:
    """No-op partitioner that keeps all rows and leaves partitioning to Spark."""
    return rows


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key. Nulls sort first."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order`` for each key. Nulls sort first."""
    return _select_row_per_key(rows, keys, order, max_by)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows for each key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1000 Spark applies the limit on both sides of the shuffle, so a task sends at most ``n``
    rows per key.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def upsert_rows(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    partitioner: Partitioner = anywhere,
) -> DataFrame:
    """Upsert ``changes`` into ``stored``. Both must have unique, non-null keys.

    Columns present in ``changes`` are overwritten, even with nulls. Other columns keep their value, or are null in
    inserted rows. The result preserves the partitioning applied by ``partitioner``.
    """
    update_cols = [
        name for name in changes.columns if name in stored.columns and name not in keys
    ]
    combined = partitioner(
        union_by_name(
            [stored, changes.select(*keys, struct(*update_cols).alias("_sent"))]
        )
    )
    key_window = Window.partitionBy(*keys)
    is_stored = isnull("_sent")
    change = col("_change")
    match_cols = {
        "_change": first("_sent", ignorenulls=True).over(key_window),
        "_known": bool_or(is_stored).over(key_window),
    }
    merged = combined.withColumns(match_cols).filter(is_stored | ~col("_known"))
    values = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in update_cols
    }
    return merged.withColumns(values).select(*stored.columns)


def digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of ``columns``, nulls included, truncated to 128 bits, to shuffle instead of the values."""
    row_json = to_json(
        struct(*columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"}
    )
    return unhex(substring(sha2(row_json, 256), 1, 2 * DIGEST_BYTES))


def changed_rows(
    current: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    partitioner: Partitioner = anywhere,
) -> DataFrame:
    """Return the rows of ``current`` that are new or changed compared to ``stored``.

    Only the ``keys`` and a digest of each stored row are shuffled. If ``current`` is already partitioned by these
    keys in the same way as ``partitioner``, its rows are not shuffled at all.
    """
    row_digest = digest(current.columns).alias("_digest")
    stored_digests = partitioner(
        stored.select(*keys, row_digest, lit(True).alias("_is_stored"))
    )
    combined = union_by_name(
        [
            current.select("*", row_digest, lit(False).alias("_is_stored")),
            stored_digests,
        ]
    )
    compared = combined.withColumn(
        "_is_stored", bool_or("_is_stored").over(Window.partitionBy(*keys, "_digest"))
    )
    return compared.filter(~col("_is_stored")).select(*current.columns)
