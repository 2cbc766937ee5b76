"""Bootstrapping on the bipartite graph of lexical patterns and the values they match (Agichtein and Gravano 2000)."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, explode, log1p, when

from swipewatch.operators.joins import estimate_broadcast_bytes, join_smaller
from swipewatch.sources.scratch import materialize, materialize_with_stats

# Confidences never decrease between rounds. Stop early once their total increases by less than this.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how aggressively to generalize from the seed values.

    A pattern is trusted if it matches at least ``min_support`` distinct known values and its confidence reaches
    ``min_confidence``. A new value gets ``decay`` times its patterns' combined confidence, which limits semantic drift.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    decay: float = 0.95


class BootstrapResult(NamedTuple):
    """The trusted ``pattern``s and the newly discovered ``value``s, each with a ``confidence``."""

    patterns: DataFrame
    values: DataFrame


def bootstrap_patterns(mentions: DataFrame, config: BootstrapConfig) -> BootstrapResult:
    """Alternate between scoring patterns and scoring values. ``mentions`` needs ``value``, ``patterns`` and ``is_seed``.

    A pattern's confidence is the mean confidence of its distinct values, smoothed with one extra unknown value. A value's
    is the decayed probability that at least one of its trusted patterns is correct. Edges are deduplicated, so repeated
    mentions add no evidence. Neighbors are only ever aggregated, and joins on a hot pattern or value are salted.
    """
    if config.rounds < 1:
        raise ValueError("bootstrapping takes at least one round")
    pairs = mentions.select("value", explode("patterns").alias("pattern"), "is_seed")
    edges = materialize(
        pairs.groupBy("pattern", "value").agg(F.max("is_seed").alias("is_seed"))
    )
    seed_confidence = when(col("is_seed"), 1.0)
    scored_edges = edges.withColumn("confidence", seed_confidence)
    total_value_confidence = 0.0
    for _ in range(config.rounds):
        patterns, total_pattern_confidence, size_bytes = _materialize_with_stats(
            _select_trusted_patterns(scored_edges, config)
        )
        if not total_pattern_confidence:
            return BootstrapResult(
                patterns, patterns.withColumnRenamed("pattern", "value")
            )
        matched_edges = join_smaller(
            edges.filter(~col("is_seed")),
            patterns,
            ["pattern"],
            "inner",
            size=size_bytes,
        )
        prob_all_wrong = exp(F.sum(log1p(-col("confidence")).cast("decimal(28, 12)")))
        candidates = matched_edges.groupBy("value").agg(
            (config.decay * (1 - prob_all_wrong)).alias("confidence")
        )
        previous_total, (values, total_value_confidence, size_bytes) = (
            total_value_confidence,
            _materialize_with_stats(candidates),
        )
        if total_value_confidence - previous_total < TOLERANCE:
            break
        joined_edges = join_smaller(edges, values, ["value"], "left", size=size_bytes)
        scored_edges = joined_edges.withColumn(
            "confidence", coalesce(seed_confidence, "confidence")
        )
    return BootstrapResult(patterns, values)


def _select_trusted_patterns(
    scored_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    # Decimal sums are independent of row order, which keeps the threshold checks deterministic.
    confidence = F.sum(col("confidence").cast("decimal(28, 12)")).cast("double") / (
        count("*") + 1
    )
    pattern_stats = scored_edges.groupBy("pattern").agg(
        confidence.alias("confidence"), count("confidence").alias("support")
    )
    is_trusted = (col("support") >= config.min_support) & (
        col("confidence") >= config.min_confidence
    )
    return pattern_stats.filter(is_trusted).drop("support")


def _materialize_with_stats(df: DataFrame) -> tuple[DataFrame, float, int]:
    """Materialize ``df`` and return it with its total confidence and estimated broadcast size in bytes."""
    materialized, stats = materialize_with_stats(
        df, total=F.sum("confidence"), size=estimate_broadcast_bytes(df.columns)
    )
    return materialized, stats["total"] or 0.0, stats["size"]
