import random
from functools import cache

import pytest

from instep.operators.graphs import (
    find_components_by_token,
    compute_dependency_levels,
    compute_subtree_sums,
    trace_ancestry,
)
from tests.support import sort_rows, collect_sorted


def make_forest(with_loops):
    """Build a node-to-parent map: a long chain, a star, an orphan, optional cycles of length 1, 2 and 5, and random branches."""
    rng = random.Random(5)
    parents = (
        {0: None, 50: 999}
        | {node: node - 1 for node in range(1, 19)}
        | dict.fromkeys(range(20, 40), 0)
    )
    if with_loops:
        parents |= {60: 60, 61: 62, 62: 61} | {
            70 + offset: 70 + (offset + 1) % 5 for offset in range(5)
        }
    for node in range(-40, 0):
        parents[node] = rng.choice(list(parents))
    return parents


def walk_ancestors(parents, node):
    """Follow parent links from ``node`` and return the visited nodes and the value that ended the traversal."""
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, node


def test_ancestry_matches_reference_traversal(space, at_any_size):
    parents = make_forest(with_loops=True)
    expected = []
    for node in parents:
        visited, stop_node = walk_ancestors(parents, node)
        ancestry = (
            visited[-1],
            len(visited) - 1,
            stop_node,
            "/".join(map(str, reversed(visited))),
        )
        expected.append((node, *([None] * 4 if stop_node in visited else ancestry)))
    ancestry_df = trace_ancestry(
        space.frame("node int, parent int", *parents.items()), separator="/"
    )
    assert collect_sorted(ancestry_df) == sort_rows(expected)


@pytest.mark.parametrize("with_loops", [False, True])
def test_subtree_sums_count_each_descendant_once(space, with_loops):
    parents = make_forest(with_loops)
    expected = [
        (
            root,
            sum(
                node * node
                for node in parents
                if root in walk_ancestors(parents, node)[0]
            ),
        )
        for root in parents
    ]
    nodes_df = space.frame("node int, parent int", *parents.items()).selectExpr(
        "*", "node * node AS weight"
    )
    assert collect_sorted(compute_subtree_sums(nodes_df, ["weight"])) == sorted(
        expected
    )


def test_dependency_level_is_longest_path_or_null_when_dependent_on_cycle(space):
    rng = random.Random(6)
    parents = {node: {node - 1, rng.randrange(node)} for node in range(1, 12)} | {
        0: set(),
        20: {0, 3},
    }
    cyclic_parents = {30: {31}, 31: {30, 0}, 32: {31}, 33: {32, 11}}

    @cache
    def compute_level(node):
        return max((compute_level(parent) + 1 for parent in parents[node]), default=0)

    edges = [
        (node, parent)
        for node, parent_ids in (parents | cyclic_parents).items()
        for parent in [*parent_ids, *parent_ids, node, 99]
    ]
    expected = [
        (node, len(parent_ids), compute_level(node))
        for node, parent_ids in parents.items()
    ]
    expected += [
        (node, len(parent_ids), None) for node, parent_ids in cyclic_parents.items()
    ]
    assert collect_sorted(
        compute_dependency_levels(space.frame("node int, parent int", *edges))
    ) == sort_rows(expected)


def test_connected_components_handle_long_chains_and_hot_tokens(space, at_any_size):
    chain = random.Random(7).sample(range(100, 200), 12)
    node_tokens = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_tokens += [(node, "crowd") for node in range(10, 60)] + [
        (1, "own"),
        (1, "own"),
        (2, None),
        (3, None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, range(10, 60))
        for node in component
        if node != min(component)
    ]
    assert collect_sorted(
        find_components_by_token(space.frame("node int, token string", *node_tokens))
    ) == sorted(expected)
