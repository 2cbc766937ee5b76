"""Data skew handling: detect and salt hot keys that are too large for one task."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from swipewatch.session import shuffle_partitions

SPLIT_ROWS_SETTING = "spark.swipewatch.minPieceRows"
DEFAULT_SPLIT_ROWS = 50_000
TASK_ROWS_SETTING = "spark.swipewatch.windowTaskRows"
DEFAULT_TASK_ROWS = 100_000

# A key outside the largest 4096 holds less than 1/4096 of the rows and is not split.
MAX_HOT_KEYS = 4096
MAX_SPLITS = 16_384
SPLITS_PER_PARTITION = 4
SAMPLED_ROWS_PER_SPLIT = 200

SALT = "_salt"


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to keep per-task sorts small in a chain of windows."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling partition count rather than partition size with the estimated ``row_count``.

    Adaptive query execution sizes partitions by compressed shuffle bytes. It does not account for windows widening
    the rows and buffering them once per sort.
    """
    num_tasks = estimate_task_count(rows.sparkSession, row_count)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)
        if num_tasks > 1
        else rows.repartition(*keys)
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have more than ``piece_rows`` rows, as hashes with estimated row counts.

    This only affects how work is distributed. Operators return the same result for any set of hot keys, so a set
    estimated from a stored table can be reused for DataFrames derived from it.
    """

    keys: tuple[str, ...]
    row_counts: dict[int, int]
    piece_rows: int

    @property
    def found(self) -> bool:
        """Whether any key is hot."""
        return bool(self.row_counts)

    def key_hash(self) -> Column:
        """Return the hash that identifies a row's key in ``row_counts``."""
        return expr(_hash_sql(self.keys))

    def is_hot(self) -> Column:
        """Return whether a row belongs to a hot key; never null."""
        return self._is_among(self.row_counts) if self.found else lit(False)

    def narrowed(self, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find hot keys for a superset of the key columns. Only rows of current hot keys can qualify and are counted."""
        if not self.found:
            return HotKeys(tuple(keys), {}, self.piece_rows)
        return find_hot_keys(rows.filter(self.is_hot()), keys)

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a salt to distribute each hot key's rows. The salt is a hash of the row, so it is stable across retries."""
        return rows.withColumn(SALT, pmod(F.hash(*rows.columns), self.salt_count()))

    def once_per_salt(self, table: DataFrame) -> DataFrame:
        """Replicate the other side of a :meth:`salted` join once per salt. Only hot-key rows are replicated."""
        return table.withColumn(SALT, explode(sequence(lit(0), self.salt_count() - 1)))

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"{_hash_sql(self.keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
        )

    def salt_count(self) -> Column:
        """Return a salt count proportional to the key's size. Rounding up to powers of two keeps the expression short."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, row_count in self.row_counts.items():
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(row_count / self.piece_rows))
            ].append(key_hash)
        cases = [
            when(self._is_among(hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ]
        return coalesce(*cases, lit(1))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Detect hot keys and estimate their row counts from a sample of the key columns.

    The scan is skipped if ``row_count`` is known and all rows would fit in one split.
    """
    spark = rows.sparkSession
    min_split_rows = int(spark.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS)))
    if row_count is not None and row_count <= min_split_rows:
        return HotKeys(tuple(keys), {}, min_split_rows)

    fraction = min(1.0, SAMPLED_ROWS_PER_SPLIT / min_split_rows)
    sampled = rows.selectExpr(f"{_hash_sql(keys)} AS key_hash").sample(fraction, seed=0)
    counts = (
        sampled.groupBy("key_hash")
        .count()
        .filter(col("count") > min_split_rows * fraction)
    )
    top_key_counts = {
        key: round(count / fraction)
        for key, count in counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    }

    num_tasks = max(
        shuffle_partitions(spark),
        estimate_task_count(spark, sum(top_key_counts.values())),
    )
    num_splits = min(SPLITS_PER_PARTITION * num_tasks, MAX_SPLITS)
    split_rows = max(
        min_split_rows, math.ceil(sum(top_key_counts.values()) / num_splits)
    )
    return HotKeys(
        tuple(keys),
        {key: size for key, size in top_key_counts.items() if size > split_rows},
        split_rows,
    )
