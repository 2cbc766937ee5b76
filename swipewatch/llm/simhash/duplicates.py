"""Group and deduplicate near-duplicate documents.

Fingerprints are deduplicated before the search, so a million identical documents cost one probe. Texts are hashed
map-side, and only ids and fingerprints are shuffled to find the groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from swipewatch.llm.frames import AliasedFrame
from swipewatch.llm.simhash.fingerprints import with_fingerprints
from swipewatch.llm.simhash.links import find_hamming_neighbours
from swipewatch.operators.graph import connected_components
from swipewatch.operators.joins import (
    estimate_broadcast_bytes,
    join_smaller,
    lookup_join,
)
from swipewatch.sources.scratch import materialize, materialize_with_stats

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_ROW_KEY = ["doc_id", "text_hash"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_bits`` are linked, and each connected component is identified by its
    smallest ``doc_id``. Texts are never truncated. Null texts and texts with no words get fingerprint 0, which is
    linked like any other. Duplicate rows are all returned. Rows with a null id are linked but never supply the
    component id. Empty input produces an empty result. Other columns are ignored.
    """
    fingerprints = materialize(
        with_fingerprints(documents.select("doc_id", "text"), shingle_words)
    )
    with_roots = materialize(
        _with_component_roots(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
            max_bits,
        )
    )
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    component_lookup = lookup_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties between different texts are broken by the
    smaller text hash; among rows with the same id and text, an arbitrary one is kept.
    """
    aliased = AliasedFrame(documents)
    df = aliased.rows.withColumns(
        {"doc_id": aliased["doc_id"], "text_hash": xxhash64(aliased["text"])}
    )
    fingerprints = with_fingerprints(
        df.select(*_ROW_KEY, aliased["text"].alias("text")), shingle_words
    )
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), *_ROW_KEY, "count")
    ).alias("first")
    first_per_fingerprint = (
        fingerprints.groupBy("fingerprint", *_ROW_KEY)
        .count()
        .groupBy("fingerprint")
        .agg(first_row)
    )
    representatives = (
        _with_component_roots(first_per_fingerprint, max_bits)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    representatives, stats = materialize_with_stats(
        representatives.select(*_ROW_KEY, "count"),
        size=estimate_broadcast_bytes([*_ROW_KEY, "count"]),
        most=F.max("count"),
    )
    deduped_df = join_smaller(
        df, representatives, _ROW_KEY, "inner", size=stats["size"], match_nulls=True
    )
    if (stats["most"] or 0) > 1:
        deduped_df = deduped_df.filter(col("count") == 1).union(
            deduped_df.filter(col("count") > 1).dropDuplicates(_ROW_KEY)
        )
    return aliased.restore(deduped_df)


def _with_component_roots(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component. Expects one row per fingerprint."""
    fingerprints = materialize(fingerprints)
    roots = connected_components(
        find_hamming_neighbours(fingerprints, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
