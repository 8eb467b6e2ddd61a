"""Tests for connected components, hierarchy traversal and subtree sums against plain Python."""

import random
from collections import defaultdict

import pytest

from loadbay.operators.components import connected_components
from loadbay.operators.hierarchy import (
    BROKEN,
    CYCLIC,
    ENDED,
    traverse_hierarchy,
    compute_subtree_sums,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def links():
    """Build a long chain, an orphaned chain, a cycle with a tail, a self-loop and random links."""
    rng = random.Random(0)
    return {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        **{node: node - 1 for node in range(100, 135)},
        **{node: node + 1 for node in range(200, 240)},
        240: 225,
        300: 300,
        **{node: rng.choice([None, *range(400, 425)]) for node in range(400, 422)},
    }


def traverse_links(links, node):
    visited = []
    while node in links and node not in visited:
        visited.append(node)
        node = links[node]
    return visited, node


def test_traversal_detects_roots_broken_links_and_cycles(spark, links):
    rows = [(node, parent, f"n{node}") for node, parent in links.items()]
    nodes = make_df(spark, "node bigint, link bigint, name string", rows)
    expected = []
    for node in links:
        visited, next_node = traverse_links(links, node)
        if next_node is None:
            path = tuple(f"n{ancestor}" for ancestor in reversed(visited))
            expected.append((node, ENDED, visited[-1], len(visited) - 1, path))
        else:
            expected.append(
                (node, CYCLIC if next_node in links else BROKEN, None, None, None)
            )
    assert_rows(traverse_hierarchy(nodes, "node", "link", "name"), expected)


@pytest.mark.parametrize("below", [0, 200, 1000], ids=["empty", "acyclic", "all"])
def test_subtree_sums_count_each_descendant_once(spark, links, below):
    links = {node: parent for node, parent in links.items() if node < below}
    subtrees = defaultdict(list)
    for node in links:
        for ancestor in traverse_links(links, node)[0]:
            subtrees[ancestor].append(node**3)
    rows = [(node, parent, 1, node**3) for node, parent in links.items()]
    nodes = make_df(spark, "node bigint, link bigint, size int, cube bigint", rows)
    expected = [(node, len(cubes), sum(cubes)) for node, cubes in subtrees.items()]
    assert_rows(compute_subtree_sums(nodes, "node", "link", ["size", "cube"]), expected)


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(-(2**63), node) for node in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    edges += [(5000, 5000), (6000, 6001), (6001, 6000)]

    expected = {}
    for src, dst in edges:
        if src != dst:
            merged = expected.get(src, frozenset([src])) | expected.get(
                dst, frozenset([dst])
            )
            expected |= dict.fromkeys(merged, merged)
    actual = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
