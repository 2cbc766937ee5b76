"""Tests that random forests train on all rows, are independent of partitioning, and are saved as Spark ML models."""

import pickle
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit

from swipewatch.features.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from swipewatch.models import trees
from swipewatch.models.classifier import (
    FraudModel,
    fraud_probability,
    random_forest,
    with_slots,
    with_vectors,
)
from swipewatch.models.explain import explain_alerts
from swipewatch.models.forest import SHARD_ROWS_SETTING, binned_rows, make_scorer
from swipewatch.models.slots import Slot
from swipewatch.models.trees import (
    MAX_BINS,
    BLOCK_ROWS,
    Block,
    TreeConfig,
    TreeRouter,
    Tree,
)
from swipewatch.sources.scratch import materialize
from tests.support import physical_plan, settings

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def vectors(spark) -> DataFrame:
    slots = [
        Slot(f"quantity{n}", "amount", f"double(pmod(xxhash64(id, {n}), 1000))")
        for n in range(3)
    ]
    slots.append(Slot("shop", "merchant", "double(id % 7)", 7))
    label_expr = f"double({slots[0].sql} > 800 OR id % 7 = 3 OR id % 19 = 0) AS label"
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "id AS transaction_id", "0 AS user_id", "0 AS timestamp", label_expr
    )
    return with_slots(df, {slot: F.expr(slot.sql) for slot in slots})


@pytest.fixture(scope="module")
def features(spark) -> DataFrame:
    numeric_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), 1000)) AS {name}"
        for name in NUMERIC_INPUTS
    ]
    categorical_exprs = [
        f"string(pmod(xxhash64(id, '{name}'), 40)) AS {name}"
        for name in CATEGORICAL_INPUTS
    ]
    key_exprs = ["id AS transaction_id", "0 AS user_id", "0 AS timestamp"]
    df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        *key_exprs, *numeric_exprs, *categorical_exprs, "id % 3 = 0 AS card_present"
    )
    label_expr = F.expr(
        "double(pmod(hash(transaction_id), 1000) < amount OR merchant IN ('3', '17'))"
    )
    return materialize(df.withColumn("label", label_expr))


@pytest.fixture(scope="module")
def model(features, tmp_path_factory) -> FraudModel:
    vocabulary = FraudModel.fit_vocabulary(
        features, str(tmp_path_factory.mktemp("forest"))
    )
    return FraudModel(
        vocabulary, random_forest(12, 8).fit(with_vectors(features, vocabulary))
    )


def _score_with_spark_ml(model: FraudModel, df: DataFrame) -> dict:
    scored_df = model.classifier.transform(with_vectors(df, model.vocabulary))
    return dict(scored_df.select("transaction_id", fraud_probability()).collect())


def test_batch_scoring_matches_spark_ml_exactly_without_per_row_vectors(
    features, model
):
    edge_case_exprs = {
        "amount": "array(amount, amount + 0.5, double('NaN'), double('inf'), double('-inf'), NULL)[transaction_id % 6]",
        "merchant": "array(merchant, merchant, merchant, 'unseen', NULL)[transaction_id % 5]",
    }
    df = features.withColumns(
        {name: F.expr(expr) for name, expr in edge_case_exprs.items()}
    )
    scored_df = model.score(df).select("transaction_id", "fraud_probability")
    assert "UDF(" not in physical_plan(scored_df)
    assert dict(scored_df.collect()) == _score_with_spark_ml(model, df)
    assert model.score(df.filter("transaction_id < 0")).collect() == []


def test_scorer_combines_small_batches_into_blocks_and_preserves_row_alignment(spark):
    tree = Tree.leaves(np.array([[4, 4], [3, 1], [1, 3]]), 0)._replace(
        depth=np.array([0, 1, 1])
    )
    tree.left[0], tree.right_bins[0] = 1, 2**MAX_BINS - 2
    score_udf = make_scorer([tree], [np.array([0.5])])
    batches = [pa.array([[0.0]] * (BLOCK_ROWS // 4))] * 9
    assert [len(block) for block in score_udf.func(iter(batches))] == [
        BLOCK_ROWS,
        BLOCK_ROWS,
        BLOCK_ROWS // 4,
    ]

    df = spark.range(2 * BLOCK_ROWS + 7, numPartitions=1).selectExpr(
        "double(hash(id) > 0) AS side"
    )
    scored_df = df.select("side", score_udf(array("side"))).distinct()
    assert sorted(map(tuple, scored_df.collect())) == [(0.0, 0.25), (1.0, 0.75)]


@pytest.mark.parametrize("max_bins", [MAX_BINS, 8 * MAX_BINS])
def test_scoring_preserves_probabilities_of_spark_ml_trained_forest(
    features, model, max_bins
):
    estimator = RandomForestClassifier(
        numTrees=20, maxDepth=9, maxBins=max_bins, featureSubsetStrategy="all", seed=1
    )
    spark_ml_model = FraudModel(
        model.vocabulary, estimator.fit(with_vectors(features, model.vocabulary))
    )
    scored_df = spark_ml_model.score(features).select(
        "transaction_id", "fraud_probability"
    )
    assert ("UDF(" in physical_plan(scored_df)) == (max_bins > MAX_BINS)
    assert dict(scored_df.collect()) == _score_with_spark_ml(spark_ml_model, features)


def test_alert_contributions_match_spark_ml_without_per_variant_vectors(
    features, model
):
    alerts_df = materialize(model.score(features).filter("fraud_probability > 0.8"))
    explanations_df = explain_alerts(model, alerts_df, [0.0] * len(model.slots))
    assert "UDF(" not in physical_plan(explanations_df)
    actual = {
        row.transaction_id: row.contributions[0]
        for row in explanations_df.collect()
        if row.top_inputs[:1] == ["amount"]
    }
    original_scores = dict(
        alerts_df.select("transaction_id", "fraud_probability").collect()
    )
    baseline_scores = _score_with_spark_ml(
        model, alerts_df.withColumn("amount", lit(0.0))
    )
    assert actual and actual == {
        txn_id: original_scores[txn_id] - baseline_scores[txn_id] for txn_id in actual
    }


def test_node_label_counts_match_routed_bootstrap_rows():
    rng, num_rows = np.random.default_rng(5), 30_000
    bins = rng.integers(MAX_BINS, size=(9, num_rows), dtype=np.uint8)
    hashes = rng.integers(2**64, size=num_rows, dtype="u8")
    labels = (rng.random(num_rows) < (bins[0] + 20.0 * (bins[8] % 3)) / 100).astype(
        np.uint8
    )
    shard = [
        Block(hashes[row_slice], labels[row_slice], bins[:, row_slice].copy())
        for row_slice in (slice(29_900), slice(29_900, None))
    ]
    config = TreeConfig(42, 0, "gini", np.arange(9) > 6)
    tree = Tree.root()
    for depth in range(8):
        tree = config.split(
            tree, depth, config.count(tree, depth, config.bootstrap(shard))
        )

    ((_, sampled, _, weights, _),) = config.bootstrap([Block(hashes, labels, bins)])
    rows_by_node = {0: np.repeat(sampled, weights)}
    for node, (left, slot, goes_right) in enumerate(
        zip(tree.left, tree.slot, tree.goes_right())
    ):
        node_rows = rows_by_node[node]
        assert (
            tree.labels[node].tolist()
            == np.bincount(labels[node_rows], minlength=2).tolist()
        )
        if left:
            rows_by_node |= {
                left + side: node_rows[goes_right[bins[slot, node_rows]] == side]
                for side in (0, 1)
            }
    assert tree.depth.max() == 8


@pytest.mark.parametrize("slots", [1, 16, 38])
def test_large_node_histograms_are_exact_without_per_level_lookups(monkeypatch, slots):
    rng, num_rows = np.random.default_rng(7), 20_000
    bins = rng.integers(MAX_BINS, size=(slots, num_rows), dtype=np.uint8)
    shard = [
        Block(
            rng.integers(2**64, size=num_rows, dtype="u8"),
            (rng.random(num_rows) < 0.1).astype(np.uint8),
            bins,
        )
    ]
    config = TreeConfig(42, 0, "gini", np.zeros(slots, bool))
    levels = 8
    # Each level routes the first slot's highest remaining bin right, so 75% of the rows end up in the leftmost leaf.
    left_path = [0, *range(1, 2 * levels, 2)]
    node_weights = np.ones(2 * levels + 1, np.int64)
    node_weights[left_path] = MAX_BINS - np.arange(levels + 1)
    tree = Tree.leaves(node_weights[:, None] * [9, 1], 0)._replace(
        depth=(np.arange(len(node_weights)) + 1) // 2
    )
    for level, (node, left) in enumerate(zip(left_path, left_path[1:])):
        tree.left[node], tree.right_bins[node] = left, 2**MAX_BINS - 2 ** (
            MAX_BINS - 1 - level
        )

    lookup_sizes, original_step = [], TreeRouter.step
    monkeypatch.setattr(
        TreeRouter,
        "step",
        lambda *args: lookup_sizes.append(len(args[2])) or original_step(*args),
    )
    counts = config.count(tree, levels, config.bootstrap(shard))
    assert sum(lookup_sizes) < num_rows / 10

    ((_, sampled, _, weights, _),) = config.bootstrap(shard)
    sampled = np.repeat(sampled, weights)
    for rank, node_rows in enumerate(
        [
            sampled[bins[0, sampled] < MAX_BINS - levels],
            sampled[bins[0, sampled] == MAX_BINS - levels],
        ]
    ):
        for histogram, slot in zip(counts[:, rank], config.candidates(2, levels)[rank]):
            flat_indices = shard[0].labels[node_rows] * MAX_BINS + bins[slot, node_rows]
            assert (
                histogram.ravel().tolist()
                == np.bincount(flat_indices, minlength=2 * MAX_BINS).tolist()
            )


def test_unpickled_weights_are_accumulated_without_per_row_casts(monkeypatch):
    rng, num_rows = np.random.default_rng(9), 5000
    bins = rng.integers(MAX_BINS, size=(9, num_rows), dtype=np.uint8)
    hashes = rng.integers(2**64, size=num_rows, dtype="u8")
    shard = [
        Block(
            hashes, (rng.random(num_rows) < bins[0] / MAX_BINS).astype(np.uint8), bins
        )
    ]

    def grow_tree() -> Tree:
        config = TreeConfig(42, 0, "gini", np.zeros(9, bool))
        tree = Tree.root()
        for depth in range(8):
            tree = config.split(
                tree, depth, config.count(tree, depth, config.bootstrap(shard))
            )
        return tree

    expected_tree = grow_tree()
    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(trees, "_WEIGHTS", pickle.loads(pickle.dumps(trees._WEIGHTS)))
    monkeypatch.setattr(np, "add", add_spy)
    np.testing.assert_equal(grow_tree(), expected_tree)
    assert add_spy.at.called and all(
        call.args[2].dtype is np.dtype(np.int64) for call in add_spy.at.call_args_list
    )


def test_staged_scores_match_separately_trained_smaller_forest(vectors):
    with binned_rows(vectors, NUM_ROWS) as binned:
        staged_df = binned.staged_scores(
            binned.grow(12, 8, "entropy", 42), vectors, (5, 12), (4, 8)
        )
    actual_df = staged_df.filter("num_trees = 5 AND max_depth = 4").select("score")
    expected_df = (
        random_forest(5, 4, "entropy")
        .fit(vectors)
        .transform(vectors)
        .select(fraud_probability())
    )
    assert np.sort(actual_df.collect(), axis=None) == pytest.approx(
        np.sort(expected_df.collect(), axis=None), abs=1e-12
    )


def test_sharding_uses_one_byte_per_slot_and_produces_identical_trees(spark, vectors):
    with binned_rows(vectors, NUM_ROWS) as binned:
        unsharded_trees = binned.grow(6, 4, "gini", 42)
    with settings(spark, {SHARD_ROWS_SETTING: "1000"}), binned_rows(
        vectors.repartition(5), NUM_ROWS
    ) as binned:
        assert (
            binned.shards >= 3
            and binned.rows.agg(F.sum(length("bins"))).first()[0]
            == 4 * NUM_ROWS * binned.teams
        )
        sharded_trees = binned.grow(6, 4, "gini", 42)
    np.testing.assert_equal(sharded_trees, unsharded_trees)
    sample_sizes = [tree.labels[0].sum() for tree in unsharded_trees]
    assert (
        sample_sizes == pytest.approx([NUM_ROWS] * 6, rel=0.08)
        and len(set(sample_sizes)) > 1
    )


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_node_split_minimizes_impurity(impurity):
    def compute_weighted_impurity(label_counts: np.ndarray) -> float:
        proportions = label_counts / label_counts.sum()
        return label_counts.sum() * (
            1 - proportions @ proportions
            if impurity == "gini"
            else -proportions @ np.log2(proportions)
        )

    counts = np.random.default_rng(3).integers(1, 50, (2, MAX_BINS))
    splits = [
        [counts[:, :threshold].sum(axis=1), counts[:, threshold:].sum(axis=1)]
        for threshold in range(1, MAX_BINS)
    ]
    tree = TreeConfig(42, 0, impurity, np.array([False])).split(Tree.root(), 0, counts)
    np.testing.assert_equal(
        tree.labels[1:],
        np.array(
            min(splits, key=lambda split: sum(map(compute_weighted_impurity, split)))
        ),
    )
