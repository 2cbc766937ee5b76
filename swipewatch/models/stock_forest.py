"""Random forest estimator that produces a standard Spark ML model, which any Spark job can load and apply."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from swipewatch.models.forest import Edges, binned_rows
from swipewatch.models.trees import MAX_BINS, Tree, weighted_impurity
from swipewatch.session import create_small_dataframe, run_concurrently
from swipewatch.sources import files
from swipewatch.sources.scratch import scratch_path

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


class RandomForest(Estimator):
    """Estimator for labelled vectors that include their history key. Input needs no caching or particular layout."""

    def __init__(self, num_trees: int, max_depth: int, impurity: str, seed: int):
        super().__init__()
        self.num_trees = num_trees
        self.max_depth = max_depth
        self.impurity = impurity
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        return self.fit_counted(dataset, dataset.count())

    def fit_counted(
        self, dataset: DataFrame, row_count: int
    ) -> RandomForestClassificationModel:
        """Fit with a known row count, avoiding a ``count()`` that would run every vocabulary join."""
        spark = dataset.sparkSession
        model_dir = scratch_path(dataset.sparkSession)
        with binned_rows(dataset, row_count) as binned:
            forest = binned.grow(
                self.num_trees, self.max_depth, self.impurity, self.seed
            )
        nominal_attrs = dataset.schema["features"].metadata["ml_attr"]["attrs"][
            "nominal"
        ]
        cardinalities = {attr["idx"]: attr["num_vals"] for attr in nominal_attrs}
        node_rows = [
            (tree_id, node)
            for tree_id, tree in enumerate(forest)
            for node in self._nodes(
                tree.cut(self.max_depth), binned.edges, cardinalities
            )
        ]
        tree_rows = [
            (tree_id, self._metadata(spark, "DecisionTree", {}), 1.0)
            for tree_id in range(self.num_trees)
        ]
        dimensions = {
            "numFeatures": len(binned.edges),
            "numClasses": 2,
            "numTrees": self.num_trees,
        }
        metadata = self._metadata(
            spark,
            "RandomForest",
            dimensions,
            numTrees=self.num_trees,
            featureSubsetStrategy="sqrt",
        )
        run_concurrently(
            spark,
            lambda: create_small_dataframe(spark, [(metadata,)], "value string")
            .coalesce(1)
            .write.text(f"{model_dir}/metadata"),
            lambda: create_small_dataframe(spark, tree_rows, _TREE_SCHEMA)
            .coalesce(1)
            .write.parquet(f"{model_dir}/treesMetadata"),
            lambda: create_small_dataframe(
                spark, node_rows, _NODE_SCHEMA
            ).write.parquet(f"{model_dir}/data"),
        )
        return RandomForestClassificationModel.load(model_dir)

    def _metadata(
        self,
        spark: SparkSession,
        model_type: str,
        dimensions: dict[str, int],
        **params: object,
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{model_type}Classifier_{files.unique_name()}",
            "paramMap": {
                "maxDepth": self.max_depth,
                "impurity": self.impurity,
                "seed": self.seed,
                **params,
            },
            "defaultParamMap": {},
        }
        return json.dumps(metadata | dimensions)

    def _nodes(
        self, tree: Tree, edges: Edges, cardinalities: dict[int, int]
    ) -> Iterator[tuple]:
        """Yield node rows in Spark ML's storage format. ``cardinalities`` maps nominal slots to category counts."""
        sizes = np.maximum(tree.labels.sum(axis=1), 1)
        weighted_impurities = weighted_impurity(*tree.labels.T, self.impurity)
        node_fields = zip(
            tree.labels.tolist(),
            tree.slot.tolist(),
            tree.left.tolist(),
            tree.goes_right(),
        )
        for node, (label_counts, slot, left, goes_right) in enumerate(node_fields):
            node_stats = (
                node,
                float(label_counts[1] > label_counts[0]),
                weighted_impurities[node] / sizes[node],
                label_counts,
                sum(label_counts),
            )
            if not left:
                yield *node_stats, -1.0, -1, -1, (-1, [], -1)
                continue
            left_bins = np.flatnonzero(goes_right == 0)
            if slot in cardinalities:
                split = (slot, left_bins.tolist(), cardinalities[slot])
            else:
                split = (slot, [edges[slot][left_bins[-1]]], -1)
            yield *node_stats, (
                weighted_impurities[node]
                - weighted_impurities[left]
                - weighted_impurities[left + 1]
            ) / sizes[node], left, left + 1, split


def read_forest(
    spark: SparkSession, model_dir: str, num_slots: int
) -> tuple[list[Tree], Edges] | None:
    """Read the trees and bin edges of a saved Spark ML forest. Return None if any slot has too many bins."""
    nodes_df = (
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
    )
    nodes = nodes_df.select(
        "treeID", "id", "impurityStats", "leftChild", "rightChild", "split.*"
    ).toArrow()
    edges = []
    for slot in range(num_slots):
        splits = nodes.filter(pc.equal(nodes["featureIndex"], slot))
        num_categories = splits["numCategories"].to_numpy().max(initial=0)
        thresholds = np.unique(
            pc.list_flatten(splits["leftCategoriesOrThreshold"]).to_numpy()
        )
        if (num_categories or len(thresholds) + 1) > MAX_BINS:
            return None
        edges.append(None if num_categories else thresholds)
    trees = (
        nodes.filter(pc.equal(nodes["treeID"], tree_id))
        for tree_id in np.unique(nodes["treeID"].to_numpy())
    )
    return [
        _to_level_order_tree(tree.sort_by("id").to_pylist(), edges) for tree in trees
    ], edges


def _to_level_order_tree(nodes: list[dict], edges: Edges) -> Tree:
    """Convert saved nodes, which are numbered depth-first, to a level-order :class:`Tree`."""
    queue, node_fields = [(nodes[0], 0)], []
    for node, depth in queue:
        split_fields = (0, 0, 0)
        if node["leftChild"] >= 0:
            slot, split_values = node["featureIndex"], node["leftCategoriesOrThreshold"]
            if edges[slot] is None:
                left_bitmask = sum(1 << int(category) for category in split_values)
            else:
                left_bitmask = (2 << int(edges[slot].searchsorted(split_values[0]))) - 1
            split_fields = (slot, 2**MAX_BINS - 1 - left_bitmask, len(queue))
            queue += [
                (nodes[node[child]], depth + 1) for child in ("leftChild", "rightChild")
            ]
        node_fields.append((depth, node["impurityStats"], *split_fields))
    return Tree(
        *map(
            np.array, zip(*node_fields), (np.int8, float, np.int16, np.uint32, np.int32)
        )
    )
