"""Streaming Viterbi search that emits token ids as soon as no further input can change them."""

from collections.abc import Iterable, Iterator

from swipewatch.llm.pieces.vocabulary import NEG_INF, START, Vocabulary


def stream_ids(vocabulary: Vocabulary, chunks: Iterable[str]) -> Iterator[list[int]]:
    """Segment a stream of text chunks and yield ids as they become final. All characters must be in the alphabet.

    The next piece must start within one maximum piece length of the end, so only paths ending in that window
    survive. Once their backpointers converge on one boundary, everything before it is emitted and discarded.
    Memory usage therefore scales with the unresolved suffix rather than the full text.
    """
    may_follow = vocabulary.may_follow
    window = vocabulary.longest - 1
    # For each boundary since the last emit, track the best path's score and the id of its last piece.
    scores, backpointers, tail = [0.0], [START], ""
    for chunk in chunks:
        text, num_boundaries = tail + chunk, len(scores)
        offset = num_boundaries - len(tail)
        scores += [NEG_INF] * len(chunk)
        backpointers += [START] * len(chunk)
        for match_end, (piece_id, length, weight) in vocabulary.matcher.iter(text):
            end = match_end + offset
            score = scores[end - length] + weight
            if score > scores[end] and (
                may_follow is None or may_follow[backpointers[end - length], piece_id]
            ):
                scores[end], backpointers[end] = score, piece_id
        tail = text[max(0, len(text) - window) :]
        if len(backpointers) > window + 1 and (
            convergence_point := _find_convergence_point(
                vocabulary, backpointers, window
            )
        ):
            yield _backtrack(vocabulary, backpointers, convergence_point)
            del scores[:convergence_point], backpointers[:convergence_point]
    yield _backtrack(vocabulary, backpointers, len(backpointers) - 1)


def _find_convergence_point(
    vocabulary: Vocabulary, backpointers: list[int], window: int
) -> int:
    """Return the last boundary shared by all surviving paths."""
    frontier = set(range(len(backpointers) - 1 - window, len(backpointers)))
    while len(frontier) > 1:
        boundary = max(frontier)
        frontier.remove(boundary)
        frontier.add(boundary - len(vocabulary.texts[backpointers[boundary]]))
    return frontier.pop()


def _backtrack(
    vocabulary: Vocabulary, backpointers: list[int], boundary: int
) -> list[int]:
    path, piece_texts = [], vocabulary.texts
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(piece_texts[backpointers[boundary]])
    return path[::-1]
