"""Find and remove passages that repeat across documents.

A suffix array of the whole corpus does not fit on one machine, and almost none of its suffixes would start a maximal
repeat. It is therefore built as a sparse, partitioned suffix array:

1. Documents are hash-partitioned into blocks of a few megabytes. This is the only shuffle of the full text.
2. Anchors are counted across all blocks. A maximal repeat can only start at an anchor that occurs in multiple
   documents and whose left context varies.
3. The suffixes at those anchors are partitioned by anchor, which keeps every suffix array interval in one task.
   Each task sorts its suffixes, and a stack scan emits the left-diverse intervals with all their occurrences.
4. The occurrences are shuffled back to their blocks.

Repeats are verified by comparing bytes, so there are no false positives. A false negative would require a 56-bit
hash collision between the contexts of one anchor. Every step is deterministic and safe to recompute.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.llm.frames import AliasedFrame
from swipewatch.llm.repeats import steps
from swipewatch.llm.repeats.anchors import MAX_COUNT
from swipewatch.llm.tasks import prepare_workers
from swipewatch.operators.skew import find_hot_keys
from swipewatch.sources.scratch import materialize

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 10_000
BLOCK_BYTES = 2 * 2**20
ROW_BYTES = 64
BLOCKS_PER_ANCHOR_BUCKET = 4
MAX_SALTS = 4096


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes that appear in multiple documents.

    Returns ``repeat_id`` (a hash of the passage), ``length``, ``first_doc_id``, ``n_occurrences``, ``doc_id`` and
    ``start``, with lengths and offsets in UTF-8 bytes. Repeats can nest: a passage inside a longer repeat forms its
    own group if it has more occurrences. Text that occurs more than ``crowd`` times is split across tasks, and a
    repeat spanning it is reported as overlapping pieces. Edge cases are handled as in :func:`remove_repeats`.
    """
    blocks, search = _partition_corpus(
        AliasedFrame(documents.select("doc_id", "text")),
        min_length,
        crowd,
        block_bytes,
        uncut=True,
    )
    repeats = _apply_per_group(
        "bucket",
        search.find_repeats,
        steps.REPEAT_SCHEMA,
        *_build_segments(blocks, search),
    )
    return _apply_per_group(
        "block", search.list_occurrences, steps.OCCURRENCE_SCHEMA, blocks, repeats
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    whole_characters: bool = False,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every passage of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Every row is returned, with ``kept_bytes`` and ``removed_spans`` (maximal runs, as end-exclusive byte offsets)
    replacing ``text`` and any existing columns with those two names. A repeat may start or end inside a character;
    ``whole_characters`` then removes the entire character, so that ``kept_bytes`` is valid UTF-8.

    Only coverage matters here, so a repeat is split wherever another one may start instead of being extended to
    its end. This keeps the work linear on large groups of near-duplicates.

    Null texts stay null and empty texts stay empty. Texts are never truncated, and repetition within a single
    document is ignored. Rows that share an id, including duplicate rows, are not deduplicated against each other.
    Null ids sort last. Empty input produces an empty result.
    """
    aliased = AliasedFrame(documents)
    blocks, search = _partition_corpus(
        aliased, min_length, crowd, block_bytes, uncut=False
    )
    result_fields = StructType.fromDDL(
        "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
    )
    schema = StructType(
        [*blocks.drop("block", "doc_id", "text").schema.toNullable(), *result_fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_removals(block: pa.Table, block_removals: pa.Table) -> pa.Table:
        return search.remove_later(block, block_removals, whole_characters).cast(
            arrow_schema
        )

    removals = _apply_per_group(
        "bucket",
        search.find_removals,
        steps.REMOVAL_SCHEMA,
        *_build_segments(blocks, search),
    )
    return aliased.restore(
        _apply_per_group("block", apply_removals, schema, blocks, removals),
        *result_fields.names,
    )


def _partition_corpus(
    documents: AliasedFrame, min_length: int, crowd: int, block_bytes: int, uncut: bool
) -> tuple[DataFrame, steps.RepeatSearchSteps]:
    """Assign documents to blocks. Block and bucket counts scale with the measured corpus size to keep each small."""
    if min_length < 2 or not 0 < crowd < MAX_COUNT:
        raise ValueError(
            f"min_length must be at least 2, and crowd positive and below {MAX_COUNT}"
        )
    prepare_workers(documents.rows.sparkSession)
    columns = {
        "doc_id": documents["doc_id"].cast("long"),
        "text": documents["text"].cast("binary"),
    }
    df = documents.rows.withColumns(columns).drop(documents.alias("text"))
    row_count, text_bytes = df.agg(count("*"), F.sum(octet_length("text"))).first()
    num_blocks = ((text_bytes or 0) + ROW_BYTES * row_count) // block_bytes + 1
    search = steps.RepeatSearchSteps(
        min_length,
        crowd,
        uncut,
        num_blocks // BLOCKS_PER_ANCHOR_BUCKET + 1,
        num_blocks,
        MAX_SALTS,
    )

    def assign_blocks(subset_df: DataFrame, *hash_columns: Column | str) -> DataFrame:
        return subset_df.withColumn(
            "block", pmod(xxhash64(*hash_columns), lit(num_blocks))
        )

    hot_keys = find_hot_keys(df, ["doc_id"], row_count)
    blocks = assign_blocks(df.where(~hot_keys.is_hot()), "doc_id", "text")
    if hot_keys.found:
        # Identical rows hash to the same block, so hash a generated id instead. Materialize to keep it stable across steps.
        blocks = blocks.union(
            materialize(
                assign_blocks(
                    df.where(hot_keys.is_hot()), monotonically_increasing_id()
                )
            )
        )
    return (
        blocks.withColumn("text", arrow_udf(steps.compressed, "binary")("text")),
        search,
    )


def _build_segments(
    blocks: DataFrame, search: steps.RepeatSearchSteps
) -> tuple[DataFrame, DataFrame]:
    """Return the segments to build the suffix array from, and the totals for those salted across buckets."""
    anchor_stats = _apply_per_group(
        "block", search.tally_anchors, steps.TALLY_SCHEMA, blocks
    )
    anchor_flags = _apply_per_group(
        "bucket", search.judge_anchors, steps.VERDICT_SCHEMA, anchor_stats
    )
    segments = _apply_per_group(
        "block", search.cut_segments, steps.SEGMENT_SCHEMA, blocks, anchor_flags
    )
    return segments, _aggregate_hot_anchors(
        _apply_per_group(
            "bucket", search.count_crowds, steps.HOT_ANCHOR_SCHEMA, segments
        )
    )


def _aggregate_hot_anchors(partial_totals: DataFrame) -> DataFrame:
    """Compute global totals for each hot anchor's segments and replicate them to every bucket with that anchor."""
    totals = partial_totals.groupBy(*steps.SEGMENT_KEY_COLUMNS).agg(
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
        F.sum("copies").alias("copies"),
        collect_list("bucket").alias("buckets"),
    )
    anchor_buckets = array_distinct(
        flatten(collect_list("buckets").over(Window.partitionBy("anchor")))
    )
    repeated = totals.withColumn("buckets", anchor_buckets).where(
        (size("buckets") > 1) | (col("copies") > 1)
    )
    return repeated.withColumn("bucket", explode("buckets")).select(
        *steps.HOT_ANCHOR_SCHEMA.names
    )


def _apply_per_group(
    key: str,
    step: Callable[..., pa.Table],
    schema: pa.Schema | StructType,
    df: DataFrame,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Apply a step to each block or bucket. Steps that group the same DataFrame reuse its shuffle files."""
    output_schema = (
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
    # Both sides of the cogroup share lineage, so Spark needs fresh aliases to disambiguate their columns.
    grouped = df.toDF(*df.columns).groupBy(key)
    if other_df is None:
        return grouped.applyInArrow(lambda table: step(table), output_schema)
    other_grouped = other_df.toDF(*other_df.columns).groupBy(key)
    return grouped.cogroup(other_grouped).applyInArrow(
        lambda table, other: step(table, other), output_schema
    )
