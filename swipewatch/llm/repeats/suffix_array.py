"""Build one partition of the enhanced suffix array and traverse its longest common prefix (LCP) interval tree.

Uses the bottom-up traversal of Abouelhoda, Kurtz and Ohlebusch (2004). A suffix array interval whose suffixes
share a longer prefix with each other than with their neighbours is a repeat that cannot be extended to the
right. It is maximal if the bytes preceding its suffixes differ, so that it cannot be extended to the left either.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the preceding byte when there is none, or when it varies within an interval.
DIVERSE = -1


class Segment(NamedTuple):
    """A span of text, aggregated over all its copies. A suffix starts at each of its first ``starts`` bytes."""

    text: bytes
    starts: int
    before: int
    first_doc: int
    last_doc: int
    copies: int


class Suffix(NamedTuple):
    text: bytes
    segment: int
    offset: int


class Repeat(NamedTuple):
    """A maximal repeat. It occurs at each of ``suffixes`` in every copy of their segments."""

    text: bytes
    first_doc: int
    occurrences: int
    suffixes: Sequence[Suffix]


def find_maximal_repeats(
    segments: Sequence[Segment], min_length: int
) -> Iterator[Repeat]:
    """Yield the maximal repeats of at least ``min_length`` bytes that occur in more than one document."""
    subtrees = defaultdict(list)
    for index, segment in enumerate(segments):
        text = segment.text
        for offset in range(segment.starts):
            subtrees[text[offset : offset + min_length]].append((index, offset))
    for members in subtrees.values():
        # A subtree whose suffixes all have the same preceding byte has no left-diverse interval, so skip sorting it.
        if len(members) == 1 and members[0][1]:
            continue
        prev_bytes = {
            _byte_before(segments[index], offset) for index, offset in members
        }
        if len(prev_bytes) > 1 or DIVERSE in prev_bytes:
            suffixes = sorted(
                Suffix(segments[index].text[offset:], index, offset)
                for index, offset in members
            )
            yield from _scan_intervals(suffixes, segments)


def _byte_before(segment: Segment, offset: int) -> int:
    return segment.text[offset - 1] if offset else segment.before


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def _scan_intervals(
    suffixes: Sequence[Suffix], segments: Sequence[Segment]
) -> Iterator[Repeat]:
    """Traverse the LCP intervals in post-order. The stack holds the open intervals and their running aggregates."""
    lcp_array = [
        *(
            _common_prefix_length(left.text, right.text)
            for left, right in pairwise(suffixes)
        ),
        0,
    ]
    stack: list[tuple[int, ...]] = []
    for rank, (suffix, next_lcp) in enumerate(zip(suffixes, lcp_array)):
        segment = segments[suffix.segment]
        depth = len(suffix.text)
        start = rank
        prev_byte = _byte_before(segment, suffix.offset)
        first_doc = segment.first_doc
        last_doc = segment.last_doc
        copies = segment.copies
        while True:
            if stack and stack[-1][0] == depth:
                _, start, top_prev_byte, top_first_doc, top_last_doc, top_copies = (
                    stack.pop()
                )
                prev_byte = prev_byte if prev_byte == top_prev_byte else DIVERSE
                first_doc = min(first_doc, top_first_doc)
                last_doc = max(last_doc, top_last_doc)
                copies += top_copies
            if depth == next_lcp:
                break
            if prev_byte == DIVERSE and first_doc != last_doc:
                yield Repeat(
                    suffix.text[:depth], first_doc, copies, suffixes[start : rank + 1]
                )
            depth = max(next_lcp, stack[-1][0] if stack else 0)
        stack.append((depth, start, prev_byte, first_doc, last_doc, copies))
