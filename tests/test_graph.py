"""Test graph algorithms against a linear algebra solution and known results."""

from random import Random

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows, table
from tillroll.operators.graph import connected_components, pagerank, reach_probability

EDGE_SCHEMA = "source long, target long, weight long"


def solve_exact_pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def test_pagerank_handles_hubs_dangling_nodes_cycles_and_chains(spark, either_size):
    hub = [(node, 0, node) for node in range(1, 30)]
    cycle = [(40, 41, 1), (41, 40, 1), (1, 40, 5)]
    chain = [(node, node + 1, 2) for node in range(-20, -8)]
    edges = hub + cycle + chain
    scores = dict(collect_sorted_rows(pagerank(table(spark, EDGE_SCHEMA, edges))))
    assert scores == pytest.approx(solve_exact_pagerank(edges), rel=1e-3)


def test_reach_probability_respects_step_limit(spark):
    edges = [
        (1, 2, 1, False),
        (2, 3, 1, False),
        (3, None, 1, True),
        (3, None, 3, False),
    ]
    edges += [(4, 4, 1, False), (4, None, 1, True), (5, None, 2, False)]
    result_df = reach_probability(
        table(spark, f"{EDGE_SCHEMA}, wins boolean", edges), steps=2
    )
    expected = [(1, 0.0), (2, 0.25), (3, 0.25), (4, 0.75), (5, 0.0)]
    assert_same_rows(result_df.select("source", "probability"), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark, either_size):
    chain = Random(3).sample(range(100, 300), 200)
    star = [(50, leaf) for leaf in range(-40, 40)]
    edges = [*zip(chain, chain[1:]), *star, *star[:5], (70, 70), (81, 80), (80, 81)]
    result_df = connected_components(table(spark, "source long, target long", edges))
    expected = {81: 80} | dict.fromkeys(range(101, 300), 100)
    assert dict(collect_sorted_rows(result_df)) == expected | dict.fromkeys(
        [*range(-39, 40), 50], -40
    )
