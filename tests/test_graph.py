"""Compare graph operators with brute-force results on two graphs at once, using single and multiple edge blocks."""

import random
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from trendspark.operators import graph, kernels
from trendspark.settings import BLOCK_EDGES

# A long path, a path with shuffled IDs, a hub with the largest ID, and an isolated node.
SHUFFLED_NODES = random.Random(0).sample(range(200, 208), 8)
HUB = 2**62 + 1
EDGES = [
    *pairwise(range(-5, 120)),
    *pairwise(SHUFFLED_NODES),
    *[(HUB, spoke) for spoke in range(300, 400)],
]
IDS = sorted({node for edge in EDGES for node in edge} | {999})
MEMBERS = {
    "whole": IDS,
    "cut": [node for node in IDS if node not in (50, SHUFFLED_NODES[4], HUB)],
}


def neighbours(node_ids, edges=EDGES) -> dict[int, set[int]]:
    adjacency = {node: set() for node in node_ids}
    for src, dst in edges:
        if src in adjacency and dst in adjacency:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def hop_distances(start: int, adjacency: dict[int, set[int]]) -> dict[int, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture(params=[10_000, 150], ids=["one block", "several blocks"])
def borders(request, table, lower_limit):
    lower_limit(BLOCK_EDGES, request.param)
    return graph.to_symmetric_edges(
        table("id bigint, neighbor_id bigint", *EDGES, (1, 0), (7, 7), (3, 12345))
    )


@pytest.fixture
def nodes(table):
    rows = [
        (name, node, 1 + node % 7 / 10)
        for name, node_ids in MEMBERS.items()
        for node in node_ids
    ]
    return table("graph string, id bigint, value double", *rows)


def test_connected_components(nodes, borders):
    components_df = graph.connected_components(
        nodes, graph.get_induced_edges(nodes, borders, ["graph"]), ["graph"]
    )
    expected = [
        (name, node, min(hop_distances(node, neighbours(ids))))
        for name, ids in MEMBERS.items()
        for node in ids
    ]
    assert_same_rows(components_df.select("graph", "id", "component"), expected)


def test_find_nearest_source(nodes, borders):
    sources = [-5, 5, 301, 399, SHUFFLED_NODES[0], 999]
    expected = []
    for name, node_ids in MEMBERS.items():
        hops_by_source = {
            source: hop_distances(source, neighbours(node_ids)) for source in sources
        }
        for node in node_ids:
            candidates = [
                (hops[node], source)
                for source, hops in hops_by_source.items()
                if node in hops
            ]
            expected += [(name, node, *min(candidates))] if candidates else []
    edges_df = graph.get_induced_edges(nodes, borders, ["graph"])
    assert_same_rows(
        graph.find_nearest_source(
            nodes.where(nodes.id.isin(sources)), edges_df, ["graph"]
        ),
        expected,
    )


def test_long_path_with_shuffled_ids_converges_in_few_iterations(
    table, lower_limit, monkeypatch
):
    lower_limit(BLOCK_EDGES, 1000)
    path = random.Random(1).sample(range(10_000), 1500)
    edges_df = table(
        "graph int, id bigint, neighbor_id bigint",
        *[(0, *edge) for edge in pairwise(path)],
    )
    kernel_spy = Mock(wraps=kernels.on_edges_and_nodes)
    monkeypatch.setattr(kernels, "on_edges_and_nodes", kernel_spy)

    source_df = table("graph int, id bigint", (0, path[0]))
    distances_df = graph.find_nearest_source(
        source_df, graph.to_symmetric_edges(edges_df, ["graph"]), ["graph"]
    )
    assert_same_rows(distances_df.select("hops", "id"), enumerate(path))
    assert kernel_spy.call_count <= 15


def test_blend_with_neighbours_solves_linear_system(nodes, borders):
    expected = []
    for name, node_ids in MEMBERS.items():
        adjacency = neighbours(node_ids)
        adjacency_matrix = np.array(
            [
                [other in (adjacency[node] or {node}) for other in node_ids]
                for node in node_ids
            ]
        )
        coefficients = (
            np.eye(len(node_ids))
            - adjacency_matrix / adjacency_matrix.sum(axis=1, keepdims=True) / 2
        )
        solution = np.linalg.solve(
            coefficients, [(1 + node % 7 / 10) / 2 for node in node_ids]
        )
        expected += [
            (name, node, len(adjacency[node]), value)
            for node, value in zip(node_ids, solution.tolist())
        ]
    assert_same_rows(
        graph.blend_with_neighbours(nodes, borders, ["graph"], "value").drop("value"),
        expected,
    )


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1, max_size=40
    )
)
def test_block_kernel_finds_components_for_arbitrary_edges(edges):
    roots_pdf = kernels.lowest_connected(
        pd.DataFrame(edges, columns=["id", "neighbor_id"])
    )
    adjacency = neighbours(roots_pdf["id"].tolist(), edges)
    assert roots_pdf["root"].tolist() == [
        min(hop_distances(node, adjacency)) for node in adjacency
    ]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=25),
    st.lists(
        st.tuples(st.integers(0, 15), st.integers(0, 9), st.integers(-3, 3)), max_size=5
    ),
)
def test_block_kernel_finds_shortest_paths_from_arbitrary_seed_distances(pairs, seeds):
    edges = pd.DataFrame(
        [*pairs, *[pair[::-1] for pair in pairs]],
        columns=["id", "neighbor_id"],
        dtype="int64",
    )
    actual = kernels.walk_from_seeds(
        edges, pd.DataFrame(seeds, columns=["id", "hops", "source_id"], dtype="int64")
    )
    adjacency = neighbours(range(16), pairs)
    expected = {}
    for seed, hops, source in seeds:
        for node, hops_from_seed in hop_distances(seed, adjacency).items():
            expected[node] = min(
                expected.get(node, (99, 0)), (hops + hops_from_seed, source)
            )
    assert {
        node: (hops, source) for node, hops, source in actual.to_numpy().tolist()
    } == expected
