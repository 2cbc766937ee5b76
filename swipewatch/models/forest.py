"""Histogram-based random forest training on rows binned to one byte per slot.

Spark ML's trainer caches a bootstrap count and a node id per row and tree, more than a kilobyte per payment. This
module uses the same algorithm but derives a row's bootstrap counts from its hash, so only its bins are cached. Each
level takes one pass: tasks build label histograms per node and bin for their shard, and a shuffle by tree sums
them. The counts are integers, so the forest does not depend on how the rows are partitioned.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, sequence, xxhash64

from swipewatch.models import trees
from swipewatch.models.slots import SLOT_VALUES_COLUMN
from swipewatch.models.trees import (
    MAX_BINS,
    BLOCK_ROWS,
    Block,
    TreeConfig,
    TreeRouter,
    Tree,
    predict_fraud_probability,
)
from swipewatch.sources.schemas import HISTORY_KEY

# Pickle the task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_ROWS_SETTING = "spark.swipewatch.maxForestShardRows"
DEFAULT_SHARD_ROWS = 1_000_000
# As in Spark ML, bin edges are quantiles of a sample of about this many rows. The trees are fitted on all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000

Batches = Iterable[pa.RecordBatch]
Edges = list[np.ndarray | None]

_TREE_SCHEMA = "tree bigint, content binary"
_BLOCK_SCHEMA = "shard bigint, hashes binary, labels binary, bins binary"
_BLOCK_TYPES = {"hashes": np.uint64, "labels": np.uint8, "bins": np.uint8}


def slot_values(vectors: DataFrame) -> Column:
    """Return ``features`` as an array. Vector conversion is slow, so the source array column is used if present."""
    return (
        col(SLOT_VALUES_COLUMN)
        if SLOT_VALUES_COLUMN in vectors.columns
        else vector_to_array("features")
    )


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, MAX_BINS) * counts.sum() / MAX_BINS
    )
    return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]


def _assign_bins(slots: pa.Array, edges: Edges) -> np.ndarray:
    """Return bin indices with shape (slots, rows). As in Spark ML, NaN falls in the last bin."""
    bins = np.empty((len(edges), len(slots)), np.uint8)
    for index, (values, slot_edges) in enumerate(
        zip(_to_matrix(slots, len(edges)).T.copy(), edges)
    ):
        bins[index] = (
            values
            if slot_edges is None
            else len(slot_edges)
            - (values <= slot_edges[:, None]).sum(axis=0, dtype=np.uint8)
        )
    return bins


def _coalesce_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate bin arrays into full blocks. One Arrow batch has too few rows to amortize traversing every tree."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(bins.shape[1] for bins in buffer) >= BLOCK_ROWS:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _pack_blocks(edges: Edges, shards: int, batches: Batches) -> Batches:
    """Pack each batch into one row per shard, so later passes transfer binary blocks instead of individual rows."""
    for batch in filter(len, batches):
        hashes = batch["row_hash"].to_numpy()
        arrays = {
            "hashes": hashes,
            "labels": batch["label"].to_numpy(),
            "bins": _assign_bins(batch["slots"], edges).T,
        }
        order = np.argsort(hashes % shards)
        shard_ids, shard_starts = np.unique(hashes[order] % shards, return_index=True)
        indices_by_shard = np.split(order, shard_starts[1:])
        blocks = {
            name: [values[indices].tobytes() for indices in indices_by_shard]
            for name, values in arrays.items()
        }
        yield pa.record_batch({"shard": shard_ids, **blocks})


def _serialize_tree(tree_id: int, arrays: Iterable[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": [tree_id], "content": [pickle.dumps(tuple(arrays))]}
    )


def _read_shard_blocks(batches: Batches) -> tuple[int | None, list[Block]]:
    """Return the task's tree group id (``team``) and its shard's blocks, or ``(None, [])`` if the shard is empty."""
    buffers = {name: bytearray() for name in _BLOCK_TYPES}
    group_id = None
    for batch in filter(len, batches):
        group_id = batch["team"][0].as_py()
        for name, buffer in buffers.items():
            for block in batch[name]:
                buffer.extend(block.as_buffer())
    hashes, labels, bins = (
        np.frombuffer(buffers[name], dtype) for name, dtype in _BLOCK_TYPES.items()
    )
    row_slices = (
        slice(start, start + BLOCK_ROWS) for start in range(0, len(hashes), BLOCK_ROWS)
    )
    return group_id, [
        Block(hashes[rows], labels[rows], bins.reshape(len(hashes), -1)[rows].T.copy())
        for rows in row_slices
    ]


def _iter_bootstrap_samples(
    growths: Sequence[TreeConfig], teams: int, batches: Batches
) -> Iterator[tuple[TreeConfig, Iterator]]:
    """Yield the config of each tree in the task's tree group, with that tree's bootstrap sample of the shard."""
    group_id, blocks = _read_shard_blocks(batches)
    if blocks:
        for config in growths[group_id::teams]:
            yield config, config.bootstrap(blocks)


def _grow_full_trees(
    growths: Sequence[TreeConfig], teams: int, max_depth: int, batches: Batches
) -> Batches:
    for config, sample in _iter_bootstrap_samples(growths, teams, batches):
        tree, cached_sample = Tree.root(), list(sample)
        for depth in range(max_depth):
            if len(tree.open_nodes(depth)):
                tree = config.split(
                    tree, depth, config.count(tree, depth, cached_sample)
                )
        yield _serialize_tree(config.number, tree)


def _compute_level_histograms(
    growths: Sequence[TreeConfig],
    teams: int,
    growing: Broadcast,
    depth: int,
    batches: Batches,
) -> Batches:
    for config, sample in _iter_bootstrap_samples(growths, teams, batches):
        if config.number in growing.value:
            counts = config.count(
                Tree(*growing.value[config.number]), depth, sample
            ).ravel()
            yield _serialize_tree(
                config.number, (np.packbits(counts > 0), counts[counts > 0])
            )


def _split_level(
    growths: Sequence[TreeConfig], growing: Broadcast, depth: int, batches: Batches
) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(batch["tree"].to_pylist(), batch["content"])
    )
    for tree_id, shard_histograms in groupby(rows, itemgetter(0)):
        histogram = None
        for _, payload in shard_histograms:
            nonzero_bitmap, counts = pickle.loads(payload.as_buffer())
            histogram = (
                np.zeros(8 * len(nonzero_bitmap), np.int64)
                if histogram is None
                else histogram
            )
            histogram[
                np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))
            ] += counts
        yield _serialize_tree(
            tree_id,
            growths[tree_id].split(Tree(*growing.value[tree_id]), depth, histogram),
        )


def _score_stages(
    forest: Broadcast,
    edges: Edges,
    sizes: Sequence[int],
    depths: Sequence[int],
    batches: Batches,
) -> Batches:
    forests_by_depth = {
        depth: [Tree(*tree).cut(depth) for tree in forest.value] for depth in depths
    }
    for batch in batches:
        bins = _assign_bins(batch["slots"], edges)
        for depth, pruned_trees in forests_by_depth.items():
            votes = np.zeros(len(batch))
            for num_trees, tree in enumerate(pruned_trees, start=1):
                votes += predict_fraud_probability(tree, bins)
                if num_trees in sizes:
                    params = {
                        "num_trees": np.full(len(batch), num_trees),
                        "max_depth": np.full(len(batch), depth),
                    }
                    yield pa.record_batch(
                        {**params, "label": batch["label"], "score": votes / num_trees}
                    )


def make_scorer(forest: Sequence[Tree], edges: Edges) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps an array of slot values to the forest's fraud probability.

    Spark ML traverses each tree's node objects row by row. This UDF evaluates one tree at a time on a block of rows
    and sums the votes for both classes in the same order, so the probabilities are bitwise identical.
    """
    tree_tuples = [tuple(tree) for tree in forest]

    def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictors = [
            (TreeRouter(tree), tree.shares()) for tree in starmap(Tree, tree_tuples)
        ]
        for bins in _coalesce_blocks(_assign_bins(slots, edges) for slots in batches):
            votes = np.zeros((bins.shape[1], 2))
            for router, class_probabilities in predictors:
                votes += class_probabilities.take(
                    router.leaves(bins), axis=0, mode="clip"
                )
            yield pa.array(votes[:, 1] / (votes[:, 0] + votes[:, 1]))

    return arrow_udf(predict_probabilities, "double")


def _collect_trees(trees_df: DataFrame) -> dict[int, Tree]:
    return {
        tree_id: Tree(*pickle.loads(payload)) for tree_id, payload in trees_df.collect()
    }


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows in shards of bounded size, with each slot's bin ``edges`` (None for a nominal slot).

    If there are fewer shards than cores, trees are assigned round-robin to tree groups, each with its own replica
    of the shards. ``teams`` is the number of groups.
    """

    rows: DataFrame
    edges: Edges
    shards: int
    teams: int

    def grow(
        self, num_trees: int, max_depth: int, impurity: str, seed: int
    ) -> list[Tree]:
        """Train a forest. Its first trees and upper levels match those of any smaller forest with the same seed."""
        if impurity not in ("gini", "entropy") or num_trees < 1 or max_depth < 0:
            raise ValueError(
                f"cannot grow {num_trees} trees of depth {max_depth} by {impurity!r}"
            )
        sc = self.rows.sparkSession.sparkContext
        num_levels = max(max_depth, 1)
        is_nominal = np.array([slot_edges is None for slot_edges in self.edges])
        configs = [
            TreeConfig(seed, tree_id, impurity, is_nominal)
            for tree_id in range(num_trees)
        ]
        forest = dict.fromkeys(range(num_trees), Tree.root())
        if self.shards == 1:
            # With one shard there are no histograms to merge, so no shuffle is needed between levels.
            trees_df = self.rows.mapInArrow(
                partial(_grow_full_trees, configs, self.teams, num_levels), _TREE_SCHEMA
            )
            return list((forest | _collect_trees(trees_df)).values())
        for depth in range(num_levels):
            active_trees = {
                tree_id: tuple(tree)
                for tree_id, tree in forest.items()
                if len(tree.open_nodes(depth))
            }
            if not active_trees:
                break
            broadcast_trees = sc.broadcast(active_trees)
            histograms = self.rows.mapInArrow(
                partial(
                    _compute_level_histograms,
                    configs,
                    self.teams,
                    broadcast_trees,
                    depth,
                ),
                _TREE_SCHEMA,
            )
            num_partitions = min(num_trees, self.shards * self.teams)
            by_tree = histograms.repartitionById(
                num_partitions, col("tree").cast("int")
            ).sortWithinPartitions("tree")
            forest |= _collect_trees(
                by_tree.mapInArrow(
                    partial(_split_level, configs, broadcast_trees, depth), _TREE_SCHEMA
                )
            )
            broadcast_trees.destroy()
        return list(forest.values())

    def staged_scores(
        self,
        forest: Sequence[Tree],
        vectors: DataFrame,
        sizes: Sequence[int],
        depths: Sequence[int],
    ) -> DataFrame:
        """Score each labelled vector for every combination of ``sizes`` and ``depths``.

        Each ``score`` uses the first ``num_trees`` trees, pruned to ``max_depth``.
        """
        broadcast_forest = vectors.sparkSession.sparkContext.broadcast(
            [tuple(tree) for tree in forest]
        )
        return vectors.select("label", slot_values(vectors).alias("slots")).mapInArrow(
            partial(_score_stages, broadcast_forest, self.edges, sizes, depths),
            "num_trees bigint, max_depth bigint, label double, score double",
        )


@contextmanager
def binned_rows(vectors: DataFrame, row_count: int) -> Iterator[BinnedRows]:
    """Bin, shard and cache labelled vectors for forest training. ``vectors`` must include the history key columns."""
    if not row_count:
        raise ValueError("there are no rows to train on")
    spark = vectors.sparkSession
    ml_attr = vectors.schema["features"].metadata["ml_attr"]
    train_df = vectors.select(
        xxhash64(*HISTORY_KEY).alias("row_hash"),
        col("label").cast("byte"),
        slot_values(vectors).alias("slots"),
    )
    sample = (
        train_df.filter(pmod("row_hash", lit(row_count)) < BIN_EDGE_SAMPLE_ROWS)
        .select("slots")
        .toArrow()
    )
    nominal_indices = {slot["idx"] for slot in ml_attr["attrs"]["nominal"]}
    values_by_slot = _to_matrix(
        sample["slots"].combine_chunks(), ml_attr["num_attrs"]
    ).T
    edges = [
        None if index in nominal_indices else _compute_bin_edges(values)
        for index, values in enumerate(values_by_slot)
    ]

    num_cores = spark.sparkContext.defaultParallelism
    num_shards = math.ceil(
        row_count / int(spark.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))
    )
    num_groups = max(num_cores // num_shards, 1)
    if num_shards > 1:
        # Adjust the shard count so the last wave of tasks does not leave cores idle.
        num_shards = math.ceil(num_shards / num_cores) * num_cores // num_groups
    packed_df = train_df.mapInArrow(
        partial(_pack_blocks, edges, num_shards), _BLOCK_SCHEMA
    )
    replicated_df = packed_df.withColumn(
        "team", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    partitioned_df = replicated_df.repartitionById(
        num_shards * num_groups, (col("shard") * num_groups + col("team")).cast("int")
    )
    try:
        yield BinnedRows(partitioned_df.persist(), edges, num_shards, num_groups)
    finally:
        partitioned_df.unpersist()
