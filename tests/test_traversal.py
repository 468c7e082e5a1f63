"""Test graph traversals against a reference breadth-first search on graphs much deeper than a plant hierarchy."""

from itertools import pairwise
from random import Random

import pytest

from millwright.operators import traversal
from tests.compare import assert_rows
from tests.rows import make_edge, edges, frame


def make_shuffled_chain(prefix, length):
    node_ids = [f"{prefix}:{i:03}" for i in range(length)]
    return list(pairwise(Random(length).sample(node_ids, length)))


SORTED_CHAIN = list(pairwise(f"factory:{i:03}" for i in range(40)))
RING_WITH_SHORTCUT = [
    ("r:1", "r:2"),
    ("r:2", "r:3"),
    ("r:3", "r:4"),
    ("r:4", "r:1"),
    ("r:1", "r:3"),
]
STAR = [(f"leaf:{i}", "z:hub") for i in range(30)]
EDGES = [
    *make_shuffled_chain("a", 25),
    *SORTED_CHAIN,
    *RING_WITH_SHORTCUT,
    *STAR,
    ("loop:1", "loop:1"),
    ("p:1", "p:2"),
]
UNDIRECTED_EDGES = EDGES + [edge[::-1] for edge in EDGES]
NODES = {node for edge in EDGES for node in edge}


def compute_hop_distances(start, edge_list):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for source, target in edge_list:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


@pytest.fixture
def graph(spark):
    return edges(
        spark, *(make_edge(source, "BELONGS_TO", target) for source, target in EDGES)
    )


def test_reachability_has_no_depth_limit(graph):
    expected = [
        (node, *target_and_hops)
        for node in NODES
        for target_and_hops in compute_hop_distances(node, EDGES).items()
        if target_and_hops[1]
    ]
    assert_rows(traversal.compute_reachability(graph), expected)


def test_connected_components_converge_on_long_chains(graph):
    components = {node: compute_hop_distances(node, UNDIRECTED_EDGES) for node in NODES}
    expected = [
        (
            node,
            min(component),
            len(component),
            sum(member.startswith("factory:") for member in component),
        )
        for node, component in components.items()
    ]
    assert_rows(traversal.connected_components(graph), expected)


def test_nearest_seed_breaks_ties_by_smallest_id(spark, graph):
    seeds = [
        "factory:010",
        "factory:030",
        "leaf:7",
        "leaf:3",
        "r:2",
        "r:4",
        "p:2",
        "absent:1",
    ]
    distances = {seed: compute_hop_distances(seed, UNDIRECTED_EDGES) for seed in seeds}
    expected = [
        (
            node,
            *min(
                (
                    (hops[node], seed)
                    for seed, hops in distances.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in NODES
    ]
    seeds_df = frame(
        spark, {"node_id": "string"}, [{"node_id": seed} for seed in seeds]
    )
    assert_rows(traversal.find_nearest_seed(graph, seeds_df), expected)
