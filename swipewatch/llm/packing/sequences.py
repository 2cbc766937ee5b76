"""Assignment of token chunks to sequences. Only the histogram of chunk lengths is collected to the driver."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from swipewatch.llm.frames import AliasedFrame
from swipewatch.llm.packing.bins import PackingPattern, plan_bins
from swipewatch.session import create_small_dataframe, shuffle_partitions
from swipewatch.sources.scratch import materialize

_SLOT_SCHEMA = "length long, first_rank long, stop_rank long, per_bin long, first_sequence long, first_offset long"


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk from :func:`tokenize_and_chunk` a ``sequence_id`` and ``offset``, using as few sequences as possible.

    The corpus is solved as one bin packing problem, so packing efficiency does not depend on the number of executors.
    The n-th chunk of each length takes the n-th slot of that length. Offsets have no gaps, and sequence ids start at 0.

    Chunks of equal length are ordered by a hash, which mixes the documents deterministically. Duplicate rows each
    get their own slot. Other columns are preserved unless they share a name with an output column. Empty input
    produces an empty result. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    aliased = AliasedFrame(chunks)
    sort_key = xxhash64(aliased["doc_id"], aliased["piece"], aliased["ids_crc32"])
    df = materialize(aliased.rows).withColumns(
        {"length": aliased["length"].cast("long"), "order": sort_key}
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    # The slot table is small: at most a few patterns per length, each with fewer than sqrt(2 * capacity) runs.
    slots = create_small_dataframe(
        chunks.sparkSession, list(_slots(plan_bins(counts, capacity))), _SLOT_SCHEMA
    )
    index = col("rank") - col("first_rank")
    per_bin = col("per_bin")
    packed = (
        _rank_within_length(df)
        .join(broadcast(slots), "length")
        .filter((index >= 0) & (col("rank") < col("stop_rank")))
    )
    position_cols = {
        "sequence_id": col("first_sequence") + call_function("div", index, per_bin),
        "offset": col("first_offset") + index % per_bin * col("length"),
    }
    return aliased.restore(packed.withColumns(position_cols), *position_cols)


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 1. Lengths are salted because splitting documents skews them to the maximum."""
    salted = df.withColumn(
        "salt", pmod("order", lit(shuffle_partitions(df.sparkSession)))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", cumulative_count - col("count"))
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("before") + rank_in_salt
    )


def _slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each run of each pattern, allocating the next range of ranks for its length."""
    next_rank, sequence_id = {}, 0
    for runs, num_bins in patterns:
        offset = 0
        for length, per_bin in runs:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + per_bin * num_bins
            yield length, first_rank, next_rank[length], per_bin, sequence_id, offset
            offset += length * per_bin
        sequence_id += num_bins


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            flatten("parts.token_ids").alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
