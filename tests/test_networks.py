"""Tests that the graph jobs match reference algorithms on small graphs."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from swipewatch.operators.graph import connected_components
from swipewatch.plans.patterns.networks import (
    flagged_dense_core,
    fraud_risk_propagation,
)
from swipewatch.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    at,
    column_by_key,
    job_name,
    make_payment,
    write_inputs,
)


def _build_adjacency(payments: list[dict]) -> dict[tuple, set]:
    neighbours = defaultdict(set)
    for row in payments:
        if row["merchant"] is not None:
            user = ("user", row["user_id"])
            merchant = ("merchant", row["merchant"])
            neighbours[user].add(merchant)
            neighbours[merchant].add(user)
    return neighbours


@pytest.fixture(scope="module")
def web() -> list[dict]:
    """Build payments covering dense and sparse subgraphs, a hub, a chain, a user/merchant name collision and null merchants."""
    rng = random.Random(11)
    edges = [(f"u{user}", f"m{merchant}") for user in range(5) for merchant in range(4)]
    edges += [(f"u{rng.randrange(40)}", f"m{rng.randrange(25)}") for _ in range(90)]
    edges += [(f"u{user}", "hub") for user in range(40)] + [
        ("hub", ""),
        ("u1", None),
        ("loner", None),
    ]
    edges += [(f"link{i + step}", f"chain{i}") for i in range(4) for step in (0, 1)]
    fraud_labels = [
        {"is_flagged_fraud": True, "is_confirmed_fraud": is_confirmed}
        for is_confirmed in [True, None] + [False] * 8
    ]
    rows = [
        make_payment(
            f"t{i}", at(), user_id=user, merchant=merchant, **rng.choice(fraud_labels)
        )
        for i, (user, merchant) in enumerate(edges)
    ]
    return [*rows, make_payment("unflagged", at(), user_id="honest", merchant="hub")]


@pytest.mark.usefixtures("as_if_huge")
def test_core_numbers_match_reference_k_core_decomposition(spark, tmp_path, web):
    neighbours = _build_adjacency([row for row in web if row.get("is_flagged_fraud")])
    remaining = set(neighbours)
    core_number = 0
    expected = []
    while remaining:
        node = min(
            remaining, key=lambda candidate: len(neighbours[candidate] & remaining)
        )
        core_number = max(core_number, len(neighbours[node] & remaining))
        expected.append(
            {
                "node_type": node[0],
                "node": node[1],
                "degree": len(neighbours[node]),
                "core_number": core_number,
            }
        )
        remaining.remove(node)
    assert_same_rows(
        flagged_dense_core(spark, write_inputs(tmp_path, transactions_by_user=web)),
        expected,
    )


def test_risk_propagation_matches_iterative_neighbour_averaging(spark, tmp_path, web):
    neighbours = _build_adjacency(web)
    confirmed_fraud_users = {
        row["user_id"] for row in web if row.get("is_confirmed_fraud")
    }
    priors = {
        node: float(node[1] in confirmed_fraud_users)
        for node in neighbours
        if node[0] == "user"
    }
    risk = dict(priors)
    for _ in range(10):
        risk |= {
            node: fmean(map(risk.get, neighbours[node]))
            for node in neighbours.keys() - priors.keys()
        }
        risk |= {
            node: 0.15 * prior + 0.85 * fmean(map(risk.get, neighbours[node]))
            for node, prior in priors.items()
        }
    expected = [
        {"node_type": node_type, "node": name, "risk": value}
        for (node_type, name), value in risk.items()
    ]
    assert_same_rows(
        fraud_risk_propagation(spark, write_inputs(tmp_path, transactions_by_user=web)),
        expected,
    )


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(300), 300)
    chains = nodes[:200], nodes[200:]
    edges_df = create_small_dataframe(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        "one int, other int",
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert column_by_key(connected_components(edges_df), "root", by="node") == expected


@pytest.mark.parametrize(
    "job", [flagged_dense_core, fraud_risk_propagation], ids=job_name
)
def test_empty_input_returns_no_nodes(spark, empty, job):
    assert job(spark, empty).isEmpty()
