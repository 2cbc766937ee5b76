"""Find all pairs of distinct fingerprints within a Hamming distance using a single probe-and-verify join."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, lit, pmod, posexplode

from swipewatch.llm.simhash import pigeonhole
from swipewatch.llm.simhash.pigeonhole import (
    BITS,
    MAX_DISTANCE,
    SKETCH_CELLS,
    SearchPlan,
)
from swipewatch.llm.tasks import prepare_workers

FINGERPRINTS_PER_BATCH = 2048


def find_hamming_neighbours(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return pairs of ``fingerprint`` and a smaller ``neighbour`` that differ in at most ``distance`` bits.

    ``fingerprints`` must be a materialized table with one row per ``fingerprint``. The result is not deduplicated:
    a pair may appear once per bit partition.
    """
    plan = plan_search(fingerprints, distance)
    probes = _expand_to_buckets(fingerprints, plan.probes, "fingerprint")
    entries = _expand_to_buckets(fingerprints, plan.entries, "neighbour")
    within_distance = (
        bit_count(col("fingerprint").bitwiseXOR(col("neighbour"))) <= distance
    )
    candidates = probes.join(entries.hint("merge"), ["mask", "value"])
    return candidates.filter(
        (col("neighbour") < col("fingerprint")) & within_distance
    ).select("fingerprint", "neighbour")


def plan_search(fingerprints: DataFrame, distance: int) -> SearchPlan:
    """Choose bit partitions and estimate their bucket sizes, using fixed-size statistics over all fingerprints."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    prepare_workers(fingerprints.sparkSession)
    num_fingerprints = max(fingerprints.count(), 1)
    num_partitions = pigeonhole.choose_partition_count(num_fingerprints, distance)
    masks = pigeonhole.group_correlated_bits(
        _count_bit_cooccurrences(fingerprints), num_fingerprints, num_partitions
    )

    cells = array(
        *(
            pmod(col("fingerprint").bitwiseAND(mask), lit(SKETCH_CELLS))
            for mask in masks
        )
    )
    expected_size = num_fingerprints / SKETCH_CELLS
    cell_sizes = (
        fingerprints.select(posexplode(cells).alias("partition", "cell"))
        .groupBy("partition", "cell")
        .count()
    )
    excess = np.zeros((num_partitions, SKETCH_CELLS), np.float32)
    for partition, cell, size in cell_sizes.filter(
        col("count") > expected_size + 4 * math.sqrt(expected_size) + 2
    ).collect():
        excess[partition, cell] = size - expected_size
    return SearchPlan(distance, num_fingerprints, masks, excess)


def _count_bit_cooccurrences(fingerprints: DataFrame) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((BITS, BITS), np.int64)
        for batch in _iter_fingerprint_batches(batches):
            bits = (batch[:, None] >> np.arange(BITS) & 1).astype(np.float32)
            totals += (bits.T @ bits).astype(np.int64)
        nonzero_pairs = np.flatnonzero(totals)
        yield pa.record_batch(
            {"pair": nonzero_pairs, "total": totals.ravel()[nonzero_pairs]}
        )

    cooccurrences = np.zeros(BITS * BITS)
    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        compute_partial_counts, "pair long, total long"
    )
    for pair, total in partial_counts.groupBy("pair").sum("total").collect():
        cooccurrences[pair] = total
    return cooccurrences.reshape(BITS, BITS)


def _iter_fingerprint_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), FINGERPRINTS_PER_BATCH):
            yield batch["fingerprint"].slice(start, FINGERPRINTS_PER_BATCH).to_numpy()


def _expand_to_buckets(
    fingerprints: DataFrame,
    bucket_fn: Callable[[np.ndarray], Iterator[tuple]],
    output_col: str,
) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_fingerprint_batches(batches):
            for mask, values, source_fingerprints in bucket_fn(batch):
                if len(values):
                    yield pa.record_batch(
                        {
                            "mask": np.full(len(values), mask),
                            "value": values,
                            output_col: source_fingerprints,
                        }
                    )

    return fingerprints.select("fingerprint").mapInArrow(
        expand, f"mask long, value long, {output_col} long"
    )
