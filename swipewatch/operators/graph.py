"""Iterative graph algorithms on edge lists.

Neighbours are aggregated, never collected into lists, and joins on high-degree nodes are salted. Each iteration is
checkpointed to shared scratch storage, so losing an executor requires recomputing at most one iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from swipewatch.operators.joins import lookup_join, repeated_lookup
from swipewatch.operators.skew import HotKeys, find_hot_keys
from swipewatch.sources.scratch import materialize, materialize_with_stats


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where a component's root is its smallest node.

    ``pairs`` has two node columns. Uses the alternating large-star/small-star algorithm of Kiveris et al.
    (2014), which converges in a polylogarithmic number of iterations even on long chains.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    previous_stats = None
    while True:
        edges, stats = materialize_with_stats(
            edges.filter(col("node") != col("root")).distinct(),
            edges=count("*"),
            fingerprint=bit_xor(xxhash64("node", "root")),
        )
        if stats == previous_stats or not stats["edges"]:
            return edges
        previous_stats = stats
        hot_keys = find_hot_keys(
            edges.select(explode(array("node", "root")).alias("hub")),
            ["hub"],
            stats["edges"],
        )
        edges = _small_star(_large_star(edges, hot_keys), hot_keys)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("hub")).agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges.withColumnRenamed("root", "hub"),
        _min_neighbours(edges),
        ["hub"],
        hot=hot_keys,
    )
    return joined.select("node", coalesce("smallest", "hub").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    joined = lookup_join(
        edges.withColumnRenamed("node", "hub"), min_neighbours, ["hub"], hot=hot_keys
    )
    return joined.select("root", "smallest").union(min_neighbours).toDF("node", "root")


def _aggregate_h_index(messages: DataFrame, dst_col: str) -> DataFrame:
    """Compute each destination node's h-index: the largest h such that h of its incoming values are at least h."""
    # A node receives at most sqrt(2 * edges) distinct values, which bounds the window partition size.
    counts = messages.groupBy(dst_col, "core_number").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(dst_col).orderBy(desc("core_number"))
    )
    candidates = counts.select(
        dst_col, least("core_number", cumulative_count).alias("supported")
    )
    return candidates.groupBy(dst_col).agg(F.max("supported").alias("core_number"))


def _aggregate_mean(messages: DataFrame, dst_col: str) -> DataFrame:
    return messages.groupBy(dst_col).agg(avg("value").alias("value"))


class BipartiteGraph:
    """Graph of a two-column DataFrame's distinct pairs. Results have ``node_type`` (the column name) and ``node``.

    Each iteration sends node values along the edges. Only the values are transferred; edges are not reshuffled.
    """

    def __init__(self, pairs: DataFrame):
        self.left, self.right = pairs.columns
        self.edges = materialize(pairs.distinct())

    def diffuse(
        self, priors: DataFrame, restart_prob: float, iterations: int
    ) -> DataFrame:
        """Propagate the left nodes' ``prior`` through the graph to compute a ``value`` for each node.

        Each iteration sets right nodes to the mean of their neighbours, then left nodes to a weighted average of their
        prior (weight ``restart_prob``) and their neighbours' mean. ``priors`` must contain exactly the left nodes.
        """
        priors = materialize(priors)
        left = priors.withColumnRenamed("prior", "value")
        # Hint a sort-merge join so that the priors are not rebroadcast on every iteration.
        priors = priors.hint("merge")
        updated_value = (
            restart_prob * col("prior") + (1 - restart_prob) * col("value")
        ).alias("value")
        with repeated_lookup(self.edges, self.left) as send_from_left, repeated_lookup(
            self.edges, self.right
        ) as send_from_right:
            for _ in range(iterations):
                right = materialize(_aggregate_mean(send_from_left(left), self.right))
                left = (
                    _aggregate_mean(send_from_right(right), self.left)
                    .join(priors, self.left)
                    .select(self.left, updated_value)
                )
        return self._nodes(left, right)

    def core_numbers(self) -> DataFrame:
        """Compute each node's ``degree`` and ``core_number``, the largest k for which it is in the k-core.

        Starting from the degrees, repeatedly setting each node to the h-index of its neighbours' values converges to
        the core numbers (Lü et al. 2016). Values never increase, so an unchanged total indicates convergence.
        """
        degrees = {
            side: self.edges.groupBy(side).agg(count("*").alias("degree"))
            for side in self.edges.columns
        }
        right = degrees[self.right].withColumnRenamed("degree", "core_number")
        previous_stats = None
        with repeated_lookup(self.edges, self.left) as send_from_left, repeated_lookup(
            self.edges, self.right
        ) as send_from_right:
            while True:
                left = _aggregate_h_index(send_from_right(right), self.left)
                right, stats = materialize_with_stats(
                    _aggregate_h_index(send_from_left(left), self.right),
                    total=F.sum("core_number"),
                )
                if stats == previous_stats:
                    break
                previous_stats = stats
        return self._nodes(
            degrees[self.left].join(left, self.left),
            degrees[self.right].join(right, self.right),
        )

    def _nodes(self, left: DataFrame, right: DataFrame) -> DataFrame:
        def with_node_type(nodes: DataFrame, side: str) -> DataFrame:
            return nodes.select(lit(side).alias("node_type"), "*").withColumnRenamed(
                side, "node"
            )

        return with_node_type(left, self.left).unionByName(
            with_node_type(right, self.right)
        )
