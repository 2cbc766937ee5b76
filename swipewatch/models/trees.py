"""NumPy routines that :mod:`swipewatch.models.forest` tasks run for a single tree and shard of rows."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

MAX_BINS = 32
# Process rows in blocks small enough for their arrays to fit in the CPU cache.
BLOCK_ROWS = 100_000
# Fraud is rare, so splits are unbalanced and a few "busy" nodes hold most rows. At or above this fraction of rows,
# scanning a whole slot for a node is faster than per-row lookups. Indices of busy nodes and their children fit a byte.
BUSY_SHARE, MAX_BUSY_NODES = 1 / 32, 127
# Nodes with at least this fraction of rows count three slots per joint histogram instead of two.
DOMINANT_BIN_FRACTION = 1 / 5
# Bit offset of the fraud count, so that one sum packs both the genuine and fraud counts.
_FRAUD_BITS = 32

# Inverse CDF lookup that maps each of 2**16 uniform draws to a Poisson(1) bootstrap count.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
# Bit-packed row weights, indexed by 2 * bootstrap count + label.
_WEIGHTS = np.array(
    [k << label * _FRAUD_BITS for k in range(len(_POISSON_CDF)) for label in (0, 1)],
    np.int64,
)


def _count_weights(weight_indices: np.ndarray) -> np.ndarray:
    """Look up bit-packed row weights, with a dtype that enables the ``np.add.at`` fast path.

    The fast path requires NumPy's own dtype object. After unpickling in a task, the table only has an equal copy.
    """
    return _WEIGHTS.take(weight_indices, mode="clip").view(np.int64)


def weighted_impurity(
    genuine: np.ndarray, fraud: np.ndarray, impurity: str
) -> np.ndarray:
    """Compute Gini impurity or entropy from label counts, multiplied by the total count."""
    genuine, fraud = genuine.astype(float), fraud.astype(float)
    if impurity == "gini":
        return 2 * genuine * fraud / np.maximum(genuine + fraud, 1)
    total_term, *class_terms = (
        count * np.log2(np.maximum(count, 1))
        for count in (genuine + fraud, genuine, fraud)
    )
    return total_term - class_terms[0] - class_terms[1]


class Block(NamedTuple):
    """Up to :data:`BLOCK_ROWS` rows of a shard. ``bins`` has shape (slots, rows)."""

    hashes: np.ndarray
    labels: np.ndarray
    bins: np.ndarray


class Tree(NamedTuple):
    """A decision tree as level-order node arrays: depth, label counts, split slot, right-bin bitmask and left child.

    The right child is at ``left + 1``. Leaves have ``left == 0``.
    """

    depth: np.ndarray
    labels: np.ndarray
    slot: np.ndarray
    right_bins: np.ndarray
    left: np.ndarray

    @classmethod
    def leaves(cls, labels: np.ndarray, depth: int) -> "Tree":
        """Create leaf nodes with the given label counts and depth."""
        split_fields = (
            np.zeros(len(labels), dtype) for dtype in (np.int16, np.uint32, np.int32)
        )
        return cls(np.full(len(labels), depth, np.int8), labels, *split_fields)

    @classmethod
    def root(cls) -> "Tree":
        """Create a single-node tree with zero label counts."""
        return cls.leaves(np.zeros((1, 2), np.int64), 0)

    def open_nodes(self, depth: int) -> np.ndarray:
        """Return the nodes at ``depth`` that are eligible for splitting: impure nodes, or the root."""
        return np.flatnonzero(
            (self.depth == depth) & (self.labels.all(axis=1) | (depth == 0))
        )

    def shares(self) -> np.ndarray:
        """Return each node's class proportions, or zeros for an empty node."""
        sizes = self.labels.sum(axis=1, keepdims=True)
        return self.labels / np.where(sizes > 0, sizes, 1)

    def goes_right(self) -> np.ndarray:
        """Return a 0/1 array of shape (nodes, bins) indicating which bins go to the right child."""
        return self.right_bins[:, None] >> np.arange(MAX_BINS) & 1

    def cut(self, max_depth: int) -> "Tree":
        """Prune the tree to ``max_depth``. As in Spark ML, sibling leaves that predict the same class are merged."""
        is_split = (self.left > 0) & (self.depth < max_depth)
        predictions = self.labels.argmax(axis=1)
        for depth in reversed(range(max_depth)):
            parents = np.flatnonzero(is_split & (self.depth == depth))
            left = self.left[parents]
            is_split[parents] = (
                is_split[left]
                | is_split[left + 1]
                | (predictions[left] != predictions[left + 1])
            )
        retained_nodes = np.sort(
            np.concatenate([[0], self.left[is_split], self.left[is_split] + 1])
        )
        split_fields = (
            self.slot * is_split,
            self.right_bins * is_split,
            np.searchsorted(retained_nodes, self.left * is_split),
        )
        return Tree(
            *(
                field[retained_nodes]
                for field in (self.depth, self.labels, *split_fields)
            )
        )


def _is_among(bins: np.ndarray, bitmask: int) -> np.ndarray:
    """Return uint8 flags for the bins set in ``bitmask``. Continuous splits reduce to a threshold comparison."""
    lowest_bit = bitmask & -bitmask
    if bitmask + lowest_bit == 2**MAX_BINS:
        return (bins >= lowest_bit.bit_length() - 1).view(np.uint8)
    return (np.uint32(bitmask) >> bins).astype(np.uint8) & 1


class TreeRouter:
    """Vectorized tree traversal for a block of rows. ``bins`` has shape (slots, rows). Leaves route to themselves."""

    def __init__(self, tree: Tree):
        self._splits = tree.left > 0
        sizes = tree.labels.sum(axis=1)
        left_or_self = np.where(self._splits, tree.left, np.arange(len(tree.left)))
        self._slots = tree.slot.astype(np.intp)
        self._targets = (left_or_self[:, None] + tree.goes_right()).astype(
            np.min_scalar_type(len(left_or_self))
        )
        busy_nodes = np.flatnonzero(self._splits & (sizes >= BUSY_SHARE * sizes[0]))
        busy_nodes = set(
            busy_nodes[
                np.argsort(-sizes[busy_nodes], kind="stable")[:MAX_BUSY_NODES]
            ].tolist()
        )
        self._busy, queue = [], [0]
        for compact_id, node in enumerate(queue):
            if node in busy_nodes:
                self._busy.append(
                    (
                        compact_id,
                        int(tree.slot[node]),
                        int(tree.right_bins[node]),
                        len(queue),
                    )
                )
                queue += [int(tree.left[node]), int(tree.left[node]) + 1]
        self.marked = np.array(queue)

    def marks(self, bins: np.ndarray) -> np.ndarray:
        """Return the first non-busy node that each row reaches, as a one-byte index into ``marked``."""
        compact_ids = np.zeros(bins.shape[1], np.uint8)
        for compact_id, slot, right_bins, left_id in self._busy:
            compact_ids += (
                _is_among(bins[slot], right_bins) + (left_id - compact_id)
            ) * (compact_ids == compact_id).view(np.uint8)
        return compact_ids

    def step(self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the node that each row reaches one level below its entry in ``nodes``."""
        bin_offsets = (self._slots * bins.shape[1]).take(nodes, mode="wrap")
        bin_offsets += rows
        target_offsets = nodes * MAX_BINS
        target_offsets += bins.take(bin_offsets, mode="clip")
        return self._targets.take(target_offsets, mode="clip").astype(np.intp)

    def descend(
        self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Advance ``nodes`` in place to each row's leaf, skipping rows that have already reached one."""
        active = np.flatnonzero(self._splits.take(nodes, mode="clip"))
        while len(active):
            nodes[active] = children = self.step(
                bins, rows.take(active, mode="clip"), nodes.take(active, mode="clip")
            )
            active = active.compress(self._splits.take(children, mode="clip"))
        return nodes

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row in the block."""
        return self.descend(
            bins,
            np.arange(bins.shape[1]),
            self.marked.take(self.marks(bins), mode="clip"),
        )


def predict_fraud_probability(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Predict each row's fraud probability as the proportion of fraud in its leaf."""
    return tree.shares()[TreeRouter(tree).leaves(bins), 1]


class _JointHistogram:
    """Label counts for a large node. Counts several slots in one pass and derives per-slot histograms as marginals."""

    def __init__(self, slots: list[int], row_fraction: float):
        self._is_dominant = row_fraction >= DOMINANT_BIN_FRACTION
        self._groups = np.array_split(
            slots, math.ceil(len(slots) / (3 if self._is_dominant else 2))
        )
        self._tables = [
            np.zeros((MAX_BINS,) * len(group), np.int64) for group in self._groups
        ]

    def add(self, bins: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> None:
        """Accumulate the node's rows from a block. For a dominant node, combine whole slots before selecting rows."""
        for group, histogram in zip(self._groups, self._tables):
            cells, *remaining_bins = (
                bins[slot] if self._is_dominant else bins[slot].take(rows, mode="clip")
                for slot in group
            )
            for slot_bins in remaining_bins:
                cells = cells * np.uint16(MAX_BINS) + slot_bins
            cells = cells.take(rows, mode="clip") if self._is_dominant else cells
            np.add.at(histogram.ravel(), cells.astype(np.intp), weights)

    def by_slot(self) -> list[np.ndarray]:
        """Return the marginal histogram of each slot."""
        return [
            np.einsum(table, range(table.ndim), [axis])
            for table in self._tables
            for axis in range(table.ndim)
        ]


class TreeConfig(NamedTuple):
    """Training configuration for one tree. ``seed`` and ``number`` make its random draws identical across tasks."""

    seed: int
    number: int
    impurity: str
    is_nominal: np.ndarray

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, self.number, *stream_key])

    def candidates(self, num_nodes: int, depth: int) -> np.ndarray:
        """Sample ``ceil(sqrt(num_slots))`` candidate split slots for each open node at ``depth``."""
        num_slots = len(self.is_nominal)
        return (
            self._random(1, depth)
            .random((num_nodes, num_slots))
            .argsort(axis=1)[:, : math.ceil(math.sqrt(num_slots))]
        )

    def bootstrap(self, shard: Iterable[Block]) -> Iterator[list]:
        """Yield each block's bins, row indices, labels, bootstrap counts and a node cache that :meth:`count` fills."""
        multiplier = self._random(2).integers(2**64, dtype=np.uint64) | np.uint64(1)
        for hashes, labels, bins in shard:
            draws = hashes * multiplier
            draws >>= 48
            bootstrap_counts = _POISSON_LOOKUP.take(draws.view(np.int64), mode="clip")
            yield [bins, range(len(bootstrap_counts)), labels, bootstrap_counts, None]

    def count(self, tree: Tree, depth: int, sample: Iterable[list]) -> np.ndarray:
        """Count labels by candidate, open node and bin. ``sample`` must be new or last counted at ``depth - 1``."""
        nodes = tree.open_nodes(depth)
        router = TreeRouter(tree)
        sizes = np.maximum(tree.labels.sum(axis=1), 1)
        candidates = self.candidates(len(nodes), depth)
        node_positions = np.searchsorted(nodes, np.arange(len(sizes)))
        is_open = np.bincount(nodes, minlength=len(sizes)) > 0
        row_fractions = (is_open * sizes / sizes[0])[router.marked]
        joint_histograms = {
            compact_id: _JointHistogram(
                candidates[node_positions[router.marked[compact_id]]].tolist(),
                row_fractions[compact_id],
            )
            for compact_id in np.flatnonzero(row_fractions >= BUSY_SHARE).tolist()
        }
        packed_counts = np.zeros((candidates.shape[1], len(nodes), MAX_BINS), np.int64)
        for block in sample:
            bins, all_rows, labels, bootstrap_counts, cached_nodes = block
            compact_ids = router.marks(bins)
            is_pending = bootstrap_counts > 0
            weight_indices = bootstrap_counts * 2 + labels
            for compact_id, joint_histogram in joint_histograms.items():
                in_node = (compact_ids == compact_id) & is_pending
                is_pending ^= in_node
                rows = np.flatnonzero(in_node)
                joint_histogram.add(
                    bins, rows, _count_weights(weight_indices.take(rows, mode="clip"))
                )

            # The remaining rows belong to small nodes and need per-row lookups.
            rows = np.flatnonzero(is_pending)
            row_nodes = router.marked.take(
                compact_ids.take(rows, mode="clip"), mode="clip"
            )
            row_nodes = router.descend(
                bins,
                rows,
                (
                    row_nodes
                    if cached_nodes is None
                    else np.maximum(row_nodes, cached_nodes.take(rows))
                ),
            )
            block[-1] = np.zeros(len(all_rows), np.min_scalar_type(len(sizes)))
            block[-1][rows] = row_nodes
            open_indices = np.flatnonzero(is_open.take(row_nodes, mode="clip"))
            rows = rows.take(open_indices)
            row_nodes = node_positions.take(row_nodes.take(open_indices))
            node_offsets = row_nodes * MAX_BINS
            weights = _count_weights(weight_indices.take(rows, mode="clip"))
            for slot_offsets, histogram in zip(
                candidates.T * bins.shape[1], packed_counts
            ):
                bin_offsets = slot_offsets.take(row_nodes, mode="wrap")
                bin_offsets += rows
                np.add.at(
                    histogram.ravel(),
                    np.add(
                        node_offsets,
                        bins.take(bin_offsets, mode="clip"),
                        out=bin_offsets,
                    ),
                    weights,
                )
        for compact_id, joint_histogram in joint_histograms.items():
            packed_counts[:, node_positions[router.marked[compact_id]]] = (
                joint_histogram.by_slot()
            )
        return np.stack(
            [packed_counts & 2**_FRAUD_BITS - 1, packed_counts >> _FRAUD_BITS],
            axis=2,
            dtype=np.int32,
        )

    def split(self, tree: Tree, depth: int, counts: np.ndarray) -> Tree:
        """Grow the tree by one level from the :meth:`count` of all rows. Nominal bins are ordered by fraud count."""
        nodes = tree.open_nodes(depth)
        candidates = self.candidates(len(nodes), depth)
        node_positions = np.arange(len(nodes))
        counts = (
            counts.reshape(-1, len(nodes), 2, MAX_BINS)
            .transpose(2, 1, 0, 3)
            .astype(np.int64, order="C")
        )
        bin_order = np.broadcast_to(np.arange(MAX_BINS), counts.shape[1:]).copy()
        is_nominal = self.is_nominal[candidates]
        nominal_counts = counts[:, is_nominal]
        bin_order[is_nominal] = np.where(
            nominal_counts.any(axis=0), nominal_counts[1], np.inf
        ).argsort(kind="stable")
        counts[:, is_nominal] = np.take_along_axis(
            nominal_counts, bin_order[is_nominal][None], axis=-1
        )

        left_counts = counts.cumsum(axis=-1).reshape(2, len(nodes), -1)
        parent_counts = left_counts[:, :, -1]
        right_counts = parent_counts[:, :, None] - left_counts
        child_impurity = weighted_impurity(
            *left_counts, self.impurity
        ) + weighted_impurity(*right_counts, self.impurity)
        best_split = child_impurity.argmin(axis=1)
        has_gain = child_impurity[node_positions, best_split] < weighted_impurity(
            *parent_counts, self.impurity
        ) * (1 - 1e-12)
        best_candidate, last_left_bin = np.divmod(best_split, MAX_BINS)
        right_bins = (
            (np.arange(MAX_BINS) > last_left_bin[:, None])
            << bin_order[node_positions, best_candidate]
        ).sum(axis=1)

        child_counts = np.stack(
            [
                left_counts[:, node_positions, best_split].T,
                right_counts[:, node_positions, best_split].T,
            ],
            axis=1,
        )[has_gain].reshape(-1, 2)
        new_tree = Tree(
            *map(np.concatenate, zip(tree, Tree.leaves(child_counts, depth + 1)))
        )
        new_tree.labels[nodes] = parent_counts.T
        new_tree.slot[nodes[has_gain]] = candidates[node_positions, best_candidate][
            has_gain
        ]
        new_tree.right_bins[nodes[has_gain]] = right_bins[has_gain]
        new_tree.left[nodes[has_gain]] = np.arange(
            len(tree.left), len(new_tree.left), 2
        )
        return new_tree
