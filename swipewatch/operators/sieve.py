"""Bloom filtering that isolates the few rows needing a shuffle, so all other rows can skip it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from swipewatch.operators.picks import last_per_key

MAX_WORDS = 2_000_000


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``xxhash64`` of ``keys`` may be in ``hashes`` and those where it definitely is not.

    Each hash sets two bits in one of at most :data:`MAX_WORDS` broadcast words. The broadcast size is therefore bounded,
    and more hashes only raise the false positive rate: about 5% at 15 million hashes.
    """

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        bitmask = expr(
            "shiftleft(1L, int(_hash >> 52 & 63)) | shiftleft(1L, int(_hash >> 58 & 63))"
        )
        return df.withColumns(
            {"_word": pmod("_hash", lit(MAX_WORDS)), "_bits": bitmask}
        )

    bloom_filter = broadcast(
        with_bloom_bits(hashes.toDF("_hash"))
        .groupBy("_word")
        .agg(bit_or("_bits"))
        .toDF("_place", "_set")
    )
    hashed = with_bloom_bits(rows.withColumn("_hash", xxhash64(*keys)))
    might_contain = expr("_word = _place AND (_set & _bits) = _bits")
    candidates, unmatched = (
        hashed.join(bloom_filter, might_contain, how).select(*rows.columns)
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def deduplicate_keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`last_per_key`, but shuffle only a hash for unique keys, barring false positives.

    ``rows`` is scanned three times and should be cheap to read.
    """
    duplicate_hashes = (
        rows.groupBy(xxhash64(*keys).alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, keys, duplicate_hashes
    )
    return last_per_key(possible_duplicates, keys, order).unionByName(unique_rows)
