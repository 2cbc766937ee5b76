"""Bin packing on a histogram of chunk lengths: Martello-Toth reduction, then best-fit decreasing.

Chunks of equal length are interchangeable, so the whole corpus is one problem instance with at most ``capacity``
distinct item sizes. The solution is a list of patterns with multiplicities, whose size depends only on the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``bins`` identical bins. ``runs`` holds its (length, chunk count) pairs."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together hold ``counts[length]`` chunks of each length from 1 to ``capacity``."""
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return bins of up to three chunks that belong to some optimal packing, and the histogram of remaining chunks.

    Removing chunks only eliminates alternatives, so a dominant set stays dominant until its chunks run out.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    fixed_patterns, previous_count = [], -1
    while len(fixed_patterns) > previous_count:
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while (
                histogram[length]
                and (
                    partners := _find_dominant_partners(
                        histogram, length, capacity - length
                    )
                )
                is not None
            ):
                runs = Counter([length, *partners])
                num_bins = min(
                    int(histogram[size]) // count for size, count in runs.items()
                )
                histogram[list(runs)] -= num_bins * np.array(list(runs.values()))
                fixed_patterns.append(PackingPattern(tuple(runs.items()), num_bins))
    return fixed_patterns, {
        length: int(histogram[length]) for length in np.flatnonzero(histogram).tolist()
    }


def _find_dominant_partners(
    histogram: np.ndarray, length: int, free_space: int
) -> list[int] | None:
    """Return up to two chunk lengths that dominate every other way to fill ``free_space``, or None if none are found.

    Set A dominates set B if B can be partitioned into subsets that are each no larger than a distinct member of A.
    Swapping those subsets with those members never makes a packing worse (Martello and Toth 1990).
    """
    available_counts = histogram[: free_space + 1] - (
        np.arange(free_space + 1) == length
    )
    candidates = np.repeat(np.arange(free_space + 1), available_counts.clip(max=3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    max_partners = np.searchsorted(np.cumsum(candidates[:3]), free_space, side="right")
    if max_partners == 1 or largest == free_space:
        return [largest]
    if max_partners == 3:
        return None
    partner_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[partner_idx])[partner_idx >= 0].max() <= largest:
        return [largest]
    if partner_idx[-1] < 0:
        return None
    second = int(candidates[partner_idx[-1]])
    alternatives = candidates[candidates > second][:2]
    return (
        [largest, second]
        if len(alternatives) < 2 or alternatives.sum() > free_space
        else None
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest bin that fits it. Identical bins are filled in bulk."""
    open_bins = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (runs, num_bins) = open_bins.pop(
                bisect_left(open_bins, length, key=itemgetter(0))
            )
            per_bin = min(free_space // length, remaining)
            filled = min(num_bins, remaining // per_bin)
            insort(
                open_bins,
                (
                    free_space - per_bin * length,
                    PackingPattern((*runs, (length, per_bin)), filled),
                ),
                key=itemgetter(0),
            )
            if filled < num_bins:
                insort(
                    open_bins,
                    (free_space, PackingPattern(runs, num_bins - filled)),
                    key=itemgetter(0),
                )
            remaining -= filled * per_bin
    return [pattern for _, pattern in open_bins if pattern.runs]
