"""Anchors determine which suffixes can start a maximal repeat, and which suffix array partition they belong to.

A window is a substring of the minimum repeat length. Its anchor is its minimizer: the substring of about half that
length with the smallest hash (winnowing, Schleimer et al. 2003). Equal windows have equal anchors, and adjacent
windows usually share one, so counting anchors across the corpus is much cheaper than counting windows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from swipewatch.llm.tasks import find_run_starts

# Anchor flags. SHARED: occurs in multiple rows. LEFT_DIVERSE: its left context varies. BRANCHING: its left or right
# context varies. CROWDED: a hot anchor, too frequent for a single task.
SHARED, LEFT_DIVERSE, BRANCHING, CROWDED = (np.uint8(1 << bit) for bit in range(4))
MAX_COUNT = np.iinfo(np.uint16).max

_CHUNK_WINDOWS = 2**15
_RIGHT_BITS = np.uint64(8)
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Anchors(NamedTuple):
    """Anchor occurrences: the row, position (``place``) and range ``[first, stop)`` of windows that selected each."""

    row: np.ndarray
    place: np.ndarray
    first: np.ndarray
    stop: np.ndarray


class Tally(NamedTuple):
    """Per-anchor statistics: the context hash of one occurrence, the occurrence count and the flags."""

    key: np.ndarray
    context: np.ndarray
    occurrences: np.ndarray
    flags: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Tally":
        return Tally(*(column[indices] for column in self))

    def merged(self, source_ids: np.ndarray) -> "Tally":
        """Aggregate to one entry per key. Keys must be sorted; different ``source_ids`` imply different rows."""
        starts = find_run_starts(self.key)
        sizes = np.diff(starts, append=len(self.key))
        context_diff = np.bitwise_or.reduceat(
            self.context ^ np.repeat(self.context[starts], sizes), starts
        )
        flags = np.bitwise_or.reduceat(
            self.flags | SHARED * (source_ids != np.repeat(source_ids[starts], sizes)),
            starts,
        )
        flags |= LEFT_DIVERSE * (context_diff >> _RIGHT_BITS > 0) | BRANCHING * (
            context_diff > 0
        )
        occurrences = np.add.reduceat(self.occurrences, starts, dtype=np.int64).clip(
            max=MAX_COUNT
        )
        return Tally(
            self.key[starts], self.context[starts], occurrences.astype(np.uint16), flags
        )


class TextBlock:
    """Texts concatenated with a one-byte separator. Positions are offsets into ``data``."""

    def __init__(self, texts: Sequence[bytes], window: int):
        self.window = window
        self.anchor_length = max(1, window // 2 - 1)
        sizes = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(sizes + 1)
        self.starts = self.ends - sizes
        self.data = b"\0".join([b"", *texts, bytes(window + 16)])
        self._words = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends[:-1], positions, side="right")

    def anchors(self) -> Anchors:
        """Return the anchors of all windows that lie within a single text, ordered by position."""
        data = np.frombuffer(self.data, np.uint8)
        chunks = [
            self._chosen(data, start)
            for start in range(0, int(self.ends[-1]), _CHUNK_WINDOWS)
        ]
        position, first = (np.concatenate(parts) for parts in zip(*chunks))
        run_starts = find_run_starts(position)
        position = position[run_starts]
        first = first[run_starts]
        row = self.row_at(position)
        stop = np.minimum(
            np.append(first[1:], len(data)), self.ends[row] - self.window + 1
        )
        first = np.maximum(first, self.starts[row])
        in_bounds = first < stop
        return Anchors(
            row[in_bounds], position[in_bounds], first[in_bounds], stop[in_bounds]
        )

    def _chosen(self, data: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor positions in a CPU-cache-sized chunk, and the first window that selected each."""
        chunk = data[start : start + _CHUNK_WINDOWS + self.window - 1].astype(np.uint32)
        hashes = (
            _sliding_reduce(
                chunk,
                self.anchor_length,
                lambda left, right: (left ^ left >> 15) * _MIX_32 + right,
            )
            * _MIX_32
        )
        indexed_hashes = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        minimizers = _sliding_reduce(
            indexed_hashes, self.window - self.anchor_length + 1, np.minimum
        )
        first = find_run_starts(minimizers)
        return (minimizers[first] & 2**31 - 1) + start, first + start

    def digest(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Compute 64-bit hashes of short byte ranges."""
        state = (np.zeros(len(start), np.int64) + length).astype(np.uint64) * _MIX_64
        for offset in range(0, int(np.max(length, initial=0)), 8):
            num_bytes = np.clip(length - offset, 0, 8)
            mixed = (
                state ^ self._words[start + offset] & _BYTE_MASKS[num_bytes]
            ) * _MIX_64
            mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX_64
            state = np.where(num_bytes > 0, mixed ^ mixed >> np.uint64(32), state)
        return state

    def keys(self, anchors: Anchors, num_buckets: int) -> np.ndarray:
        """Return keys of a bucket (high 32 bits) and a hash (low 32). Collisions add work but do not affect removals."""
        hashes = self.digest(anchors.place, self.anchor_length)
        return ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def tally(self, num_buckets: int) -> Tally:
        """Aggregate anchors, sorted by key. An anchor's context covers its windows plus one byte on each side."""
        row, position, first, stop = anchors = self.anchors()
        anchor_end = position + self.anchor_length
        left_hash = self.digest(first - 1, position - first + 1)
        right_hash = self.digest(anchor_end, stop + self.window - anchor_end)
        context = left_hash << _RIGHT_BITS | right_hash >> (64 - _RIGHT_BITS)
        flags = LEFT_DIVERSE * (first == self.starts[row])
        entries = Tally(
            self.keys(anchors, num_buckets),
            context,
            np.ones(len(row), np.uint16),
            flags,
        )
        order = np.argsort(entries.key)
        return entries.take(order).merged(row[order])


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
