"""The generalised pigeonhole principle for Hamming search (Qin et al. 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Two fingerprints within ``distance`` then differ in some partition by no more than its
threshold. Every such allocation finds all neighbours, so each fingerprint can use its lowest-cost allocation and
skip a skewed bucket entirely with a threshold of -1. The cost estimates affect performance only, never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

BITS = 64
ALL_BITS = -1
MAX_THRESHOLD = 2
MAX_DISTANCE = 8
SKETCH_CELLS = 65_521
# Estimated cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 2


def hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


@cache
def flips(mask: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``radius`` bits of ``mask``, in ascending order of bit count."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    flip_masks = [
        sum(subset)
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    ]
    return np.array(flip_masks, np.uint64).view(np.int64)


def allocate_thresholds(
    costs: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's optimal thresholds and their total cost, given ``costs[query, partition, threshold + 1]``.

    Uses dynamic programming over the partitions: a threshold t consumes t + 1 units of a budget of ``distance + 1``.
    """
    num_queries, num_partitions, num_options = costs.shape
    min_costs = np.full((num_queries, distance + 2), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for partition in range(num_partitions):
        totals = np.full((num_options, *min_costs.shape), np.inf)
        for units in range(min(num_options, distance + 2)):
            totals[units, :, units:] = (
                min_costs[:, : distance + 2 - units] + costs[:, partition, units, None]
            )
        choices.append(totals.argmin(axis=0))
        min_costs = totals.min(axis=0)
    remaining = np.full(num_queries, distance + 1)
    thresholds = np.empty((num_queries, num_partitions), np.int64)
    for partition in reversed(range(num_partitions)):
        units = choices[partition][np.arange(num_queries), remaining]
        thresholds[:, partition], remaining = units - 1, remaining - units
    return thresholds, min_costs[:, -1]


def _estimate_uniform_costs(width: int, num_fingerprints: int) -> np.ndarray:
    """Estimate the cost of each threshold from -1 up, assuming a uniform distribution over a partition's buckets."""
    return np.array(
        [hamming_ball_size(width, t) for t in range(-1, MAX_THRESHOLD + 1)]
    ) * (PROBE_COST + num_fingerprints / 2**width)


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Larger datasets favour fewer, wider partitions, which need more probes but have smaller buckets.
    """

    def estimate_cost(num_partitions: int) -> float:
        return allocate_thresholds(
            np.tile(
                _estimate_uniform_costs(BITS // num_partitions, num_fingerprints),
                (1, num_partitions, 1),
            ),
            distance,
        )[1][0]

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, num_fingerprints: int, num_partitions: int
) -> tuple[int, ...]:
    """Group correlated bits into partitions of near-equal width and return their masks.

    ``cooccurrences`` counts how often two bits are both set. Grouping confines skew to a few partitions, which the
    threshold allocation can avoid, and keeps the others selective.
    """
    bit_means = np.diag(cooccurrences) / num_fingerprints
    stddev = np.sqrt(bit_means * (1 - bit_means))
    scale = np.outer(stddev, stddev)
    covariance = np.abs(
        cooccurrences / num_fingerprints - np.outer(bit_means, bit_means)
    )
    # Treat constant bits as perfectly correlated with each other: like duplicate bits, they add no selectivity.
    correlation = np.divide(
        covariance,
        scale,
        out=np.outer(stddev == 0, stddev == 0).astype(float),
        where=scale > 0,
    )
    unassigned_bits, masks = list(range(BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        partition_bits = []
        for _ in range(math.ceil(len(unassigned_bits) / remaining_partitions)):
            partition_bits.append(
                unassigned_bits.pop(
                    correlation[
                        np.ix_(unassigned_bits, partition_bits or unassigned_bits)
                    ]
                    .sum(axis=1)
                    .argmax()
                )
            )
        masks.append(
            int(np.uint64(sum(1 << bit for bit in partition_bits)).astype(np.int64))
        )
    return tuple(masks)


@dataclass(frozen=True)
class SearchPlan:
    """Bit partition masks, each with a hashed sketch of how far its bucket sizes exceed a uniform distribution."""

    distance: int
    count: int
    masks: tuple[int, ...]
    excess: np.ndarray

    @property
    def ball_cost(self) -> float:
        """The cost of probing the full Hamming ball. It is independent of cluster density and caps any query's cost."""
        return PROBE_COST * hamming_ball_size(BITS, self.distance)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the probe and candidate verification cost per fingerprint, partition and threshold."""
        costs = np.zeros((len(fingerprints), len(self.masks), MAX_THRESHOLD + 2))
        for partition, mask in enumerate(self.masks):
            width = (mask % 2**BITS).bit_count()
            bucket_excess = self.excess[partition][
                (fingerprints[:, None] & mask ^ flips(mask, MAX_THRESHOLD))
                % SKETCH_CELLS
            ]
            radius_offsets = [
                hamming_ball_size(width, radius - 1)
                for radius in range(MAX_THRESHOLD + 1)
            ]
            costs[:, partition, 1:] = np.add.reduceat(
                bucket_excess, radius_offsets, axis=1
            ).cumsum(axis=1)
            costs[:, partition] += _estimate_uniform_costs(width, self.count)
        return costs

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the buckets to probe as tuples of mask, masked values and query fingerprints."""
        thresholds, cost = allocate_thresholds(self.costs(fingerprints), self.distance)
        is_dense = cost > self.ball_cost
        for query in fingerprints[is_dense]:
            neighbours = query ^ flips(ALL_BITS, self.distance)
            smaller_neighbours = neighbours[neighbours < query]
            yield ALL_BITS, smaller_neighbours, np.full(len(smaller_neighbours), query)
        for partition, mask in enumerate(self.masks):
            for threshold in range(MAX_THRESHOLD + 1):
                query = fingerprints[
                    ~is_dense & (thresholds[:, partition] == threshold)
                ]
                flip_masks = flips(mask, threshold)
                yield mask, (query[:, None] & mask ^ flip_masks).ravel(), query.repeat(
                    len(flip_masks)
                )

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index entries for each fingerprint.

        Buckets that cost more than ``ball_cost`` are never probed, so they are omitted.
        """
        yield ALL_BITS, fingerprints, fingerprints
        for partition, mask in enumerate(self.masks):
            indexed = fingerprints[
                self.excess[partition][(fingerprints & mask) % SKETCH_CELLS]
                <= self.ball_cost
            ]
            yield mask, indexed & mask, indexed
