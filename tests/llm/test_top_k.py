"""Tests for exact top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from swipewatch.llm.queries import nearest_embeddings
from swipewatch.llm.search.threshold import NO_SCORE, SortedLists
from swipewatch.llm.search.top_k import quantize, top_k_by_inner_product
from tests.llm.corpora import run_specification
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("seed", range(40))
def test_shard_search_is_exact_with_ties(seed):
    rng = np.random.default_rng(seed)
    n_vectors = rng.integers(1, 300)
    dim = rng.integers(1, 5)
    k = rng.integers(1, 12)
    ids = rng.permutation(n_vectors)
    vectors = rng.integers(-2 - seed, 3 + seed, (n_vectors, dim))
    queries = rng.integers(-2, 3, (1 + seed % 3, dim))
    hits = SortedLists(ids, vectors).top(np.arange(len(queries)), queries, k)
    actual = [
        (q, r + 1, hits.ids[q, r], hits.scores[q, r])
        for q, r in np.argwhere(hits.scores != NO_SCORE)
    ]
    assert actual == list(
        brute_force_top_k(
            list(zip(ids, vectors.tolist())), enumerate(queries.tolist()), k
        )
    )


def test_search_terminates_early_when_threshold_cannot_beat_kth_score():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    hits = SortedLists(np.arange(len(vectors)), vectors).top(
        np.array([-1]), np.array([[3, -2]]), 5
    )
    assert 5 <= hits.scored[0] < len(vectors) / 10


def test_handles_edge_case_rows_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_rows = [
        (vec_id, rng.integers(-3, 4, 3).tolist() if vec_id % 3 else [3, 3, 3])
        for vec_id in range(-20, 70)
    ]
    valid_rows += [
        (70, []),
        (71, [9]),
        (72, [1, 1, 1, 50]),
        (73, [2**30 + 1, 1, 0]),
        (74, [2**30 + 1, 0, 0]),
        valid_rows[4],
    ]
    invalid_rows = [(None, [9, 9, 9]), (80, None), (81, [9, None, 9])]
    vectors = spark.createDataFrame(
        valid_rows + invalid_rows, VECTOR_SCHEMA
    ).withColumns({"shard": lit("x"), "score": lit(1)})
    result = top_k_by_inner_product(vectors, vectors, 7, components_per_task=120)
    assert collect_sorted(result) == list(
        brute_force_top_k(valid_rows, valid_rows[:-1], 7)
    )


def test_fewer_than_k_vectors_returns_partial_or_empty_result(spark):
    vectors = spark.createDataFrame([(1, [1]), (2, [-5])], VECTOR_SCHEMA)
    assert collect_sorted(top_k_by_inner_product(vectors, vectors, 20)) == [
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    ]
    assert not collect_sorted(top_k_by_inner_product(vectors.limit(0), vectors, 20))
    assert not collect_sorted(
        top_k_by_inner_product(vectors.limit(0), vectors.limit(0), 20)
    )


def test_quantization_rounds_down_and_returns_null_for_non_finite_values(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "x array<float>"
    )
    assert df.select(quantize(col("x"), 64)).first()[0] == [32, -1, None, None, None]


def test_matches_specification_on_sample(spark, small_sample):
    expected = run_specification("nearest_embeddings", small_sample, "embeddings")
    assert_same_rows(nearest_embeddings(spark, small_sample), expected)
