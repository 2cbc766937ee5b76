"""The threshold algorithm (Fagin, Lotem and Naor 2003) for inner products, on one shard of integer vectors."""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_INT64_MAX = np.iinfo(np.int64).max


class Hits(NamedTuple):
    """Per-query results: the top-k ids and scores, padded with :data:`NO_SCORE`, and the number of vectors scored."""

    ids: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using floating point when it is lossless. Results saturate at 64 bits."""
    upper_bound = np.abs(left).sum(axis=1, dtype=float).max(initial=0) * np.abs(
        right
    ).max(initial=0)
    if upper_bound < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-_INT64_MAX, _INT64_MAX)
        .astype(np.int64)
    )


class SortedLists:
    """A shard's vectors, indexed by one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, axis=0)

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Hits:
        """Return the top ``k`` vectors for each query, excluding its own id and breaking ties by smaller id.

        A query scans a list in descending order if its weight is positive, and ascending otherwise. Each vector seen
        is fully scored. No unseen vector can score above the inner product with the values at the cursors, so a query
        stops once its k-th score exceeds that threshold; on a tie it continues, as a smaller id might follow. All
        queries advance together in steps of increasing size, so each step is scored with one matrix multiplication.
        """
        size = len(self.ids)
        shape = (len(queries), k)
        hits = Hits(
            np.zeros(shape, np.int64),
            np.full(shape, NO_SCORE),
            np.zeros(len(queries), np.int64),
        )
        seen = np.zeros(size, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active):
            weights = queries[active]
            next_depth = min(size, depth + max(1, depth // 2))
            is_candidate = np.zeros(size, bool)
            is_zero_query = ~weights.any(axis=1, keepdims=True)
            is_candidate[
                self.lists[size - next_depth : size - depth, (weights > 0).any(axis=0)]
            ] = True
            is_candidate[
                self.lists[
                    depth:next_depth, ((weights < 0) | is_zero_query).any(axis=0)
                ]
            ] = True
            self._score(
                np.flatnonzero(is_candidate & ~seen),
                active,
                query_ids[active],
                weights,
                hits,
            )
            seen, depth = seen | is_candidate, next_depth
            if seen.all():
                break
            weights_by_sign = np.hstack([weights.clip(min=0), weights.clip(max=0)])
            threshold = inner_products(
                weights_by_sign,
                np.hstack([self.values[-1 - depth], self.values[depth]])[None],
            )
            active = active[hits.scores[active, -1] <= threshold[:, 0]]
        return hits

    def _score(
        self,
        rows: np.ndarray,
        active: np.ndarray,
        query_ids: np.ndarray,
        weights: np.ndarray,
        hits: Hits,
    ) -> None:
        """Score the newly seen ``rows`` (the random access phase) and merge them into each active query's top k."""
        ids, k = self.ids[rows], hits.ids.shape[1]
        scores = inner_products(weights, self.vectors[rows])
        scores[query_ids[:, None] == ids] = NO_SCORE
        hits.scored[active] += len(rows)
        scores = np.hstack([hits.scores[active], scores])
        cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
        is_tied = scores == cutoff
        # New rows are already in id order, so a large group of duplicates does not need sorting.
        query, column = np.nonzero(
            (scores > cutoff)
            | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= 2 * k)
        )
        new_ids = np.concatenate([np.zeros(k, np.int64), ids])[column]
        candidate_ids = np.where(
            column < k, hits.ids[active[query], column % k], new_ids
        )
        candidate_scores = scores[query, column]
        order = np.lexsort((candidate_ids, ~candidate_scores, query))
        top_indices = order[
            np.searchsorted(query, np.arange(len(active)))[:, None] + np.arange(k)
        ]
        hits.ids[active], hits.scores[active] = (
            candidate_ids[top_indices],
            candidate_scores[top_indices],
        )
