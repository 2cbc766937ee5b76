"""Tests for SimHash near-duplicate detection against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from swipewatch.llm.queries import near_duplicate_report
from swipewatch.llm.simhash import pigeonhole
from swipewatch.llm.simhash.duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from swipewatch.llm.simhash.links import find_hamming_neighbours
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_prose


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairs_within_distance(fingerprints, distance):
    return {
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def clustered_fingerprints():
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63, 4)
    neighbours = rng.choice(centres, 600) ^ np.bitwise_xor.reduce(
        1 << rng.integers(0, 22, (600, 3)) * 3, axis=1
    )
    return np.unique(
        [*centres, *neighbours, *rng.integers(-(2**63), 2**63, 100), 0, 1, -1, -2]
    )


def test_groups_match_brute_force(spark, tmp_path, as_if_huge):
    base_words = generate_prose(1, 400).split()
    texts = [
        " ".join(base_words[: len(base_words) - n_dropped])
        for n_dropped in range(0, 120, 3)
    ] + [generate_prose(seed, 80) for seed in range(20)]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "one two",
        "É a b",
        "é a b",
        "a\u00a0b c\x1cd",
        generate_prose(2, 100_000),
    ]
    rows = [
        *enumerate(texts + [generate_prose(3, 60)] * 40),
        (None, texts[0]),
        (5, texts[5]),
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_ids = {
        fp: min(
            doc
            for (doc, _), doc_fp in zip(rows, fingerprints)
            if doc_fp == fp and doc is not None
        )
        for fp in fingerprints
    }
    edges = pairs_within_distance(set(fingerprints), 2)
    for _, (a, b) in product(edges, edges):
        group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    expected = Counter(
        (doc, f"{fp:016x}", group_ids[fp]) for (doc, _), fp in zip(rows, fingerprints)
    )
    assert (
        len(edges) > 10
        and Counter(map(tuple, near_duplicate_report(spark, str(tmp_path)).collect()))
        == expected
    )


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_finds_all_pairs_within_hamming_distance(spark, distance):
    fingerprints = clustered_fingerprints().tolist()
    edges = find_hamming_neighbours(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long"),
        distance,
    )
    assert set(map(tuple, edges.collect())) == pairs_within_distance(
        fingerprints, distance
    )


@pytest.mark.parametrize("partitions", [2, 3])
def test_inaccurate_estimates_change_probes_without_losing_recall(partitions):
    fingerprints = clustered_fingerprints()
    rng = np.random.default_rng(partitions)
    masks = pigeonhole.group_correlated_bits(np.eye(64), 2, partitions)
    excess = rng.choice(
        [0, 300, 10**6], (partitions, pigeonhole.SKETCH_CELLS), p=[0.95, 0.02, 0.03]
    )
    excess[
        :, (fingerprints[::9, None] & np.array(masks)).ravel() % pigeonhole.SKETCH_CELLS
    ] = (10**6)
    plan = pigeonhole.SearchPlan(2, len(fingerprints), masks, excess)
    buckets = {}
    for mask, values, indexed_fps in plan.entries(fingerprints):
        for value, indexed_fp in zip(values.tolist(), indexed_fps.tolist()):
            buckets.setdefault((mask, value), []).append(indexed_fp)
    probes = [
        (mask, *probe)
        for mask, values, query_fps in plan.probes(fingerprints)
        for probe in zip(values, query_fps)
    ]
    candidates = {
        (query_fp, indexed_fp)
        for mask, value, query_fp in probes
        for indexed_fp in buckets.get((mask, value), ())
    }
    assert {probe[0] for probe in probes} == {*masks, pigeonhole.ALL_BITS}
    assert pairs_within_distance(fingerprints.tolist(), 2) <= candidates


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(50, 4, 4)).cumsum(axis=2) * [
        0,
        1,
        1,
        1,
    ]
    thresholds, cost = pigeonhole.allocate_thresholds(costs, 4)
    valid_allocations = [
        np.array(allocation)
        for allocation in product(range(4), repeat=4)
        if sum(allocation) == 5
    ]
    assert (thresholds.sum(axis=1) == 4 - 4 + 1).all()
    assert cost == pytest.approx(
        np.min(
            [
                costs[:, range(4), allocation].sum(axis=1)
                for allocation in valid_allocations
            ],
            axis=0,
        )
    )
    assert cost == pytest.approx(
        np.take_along_axis(costs, thresholds[..., None] + 1, 2).sum(axis=(1, 2))
    )


def test_correlated_bits_share_partition_and_large_inputs_use_wider_partitions():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    masks = [
        mask % 2**64
        for mask in pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    ]
    assert sum(masks) == 2**64 - 1 and any(
        mask & correlated_mask == correlated_mask for mask in masks
    )
    assert [
        pigeonhole.choose_partition_count(count, 2) for count in (10**5, 10**11)
    ] == [3, 2]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        (2, generate_prose(1, 50)),
        (1, generate_prose(1, 50).encode().upper().decode()),
        (None, generate_prose(1, 50)),
        (4, None),
        (5, ""),
    ]
    rows = [
        (*row, "mine", 7)
        for row in [
            *texts,
            (3, generate_prose(2, 50)),
            (3, generate_prose(2, 50)),
            (None, generate_prose(3, 50)),
        ]
    ]
    deduplicated = drop_near_duplicates(
        spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, fingerprint string, count int")
    )
    assert deduplicated.columns == ["doc_id", "text", "fingerprint", "count"]
    assert Counter(map(tuple, deduplicated.collect())) == Counter(rows[1::2])


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()
