"""Tests for the hierarchy operators against a naive traversal of each node's ancestor path."""

import random
from collections import defaultdict

import pytest

from rostersift.operators.forest import descendant_totals, line_ends, loop_members
from rostersift.workspace import materialize
from tests.support import to_multiset, make_df


def generate_parent_map():
    """Generate a deep chain, a long cycle with branches, a star, short cycles and random edges, with shuffled IDs."""
    rng = random.Random(5)
    parents = {0: None} | {node: node - 1 for node in range(1, 70)}
    parents |= {100 + node: 100 + (node + 1) % 37 for node in range(37)}
    parents |= {node: rng.randrange(node - 12, node) for node in range(137, 170)}
    parents |= dict.fromkeys(range(170, 230), 35) | {
        230: 230,
        231: 232,
        232: 231,
        233: 230,
        234: 99,
    }
    parents |= {
        node: rng.choice([None, 99, *range(240, 300)]) for node in range(240, 300)
    }
    shuffled_ids = dict(enumerate(rng.sample(range(-500, 500), 300)))
    return {
        shuffled_ids[node]: shuffled_ids.get(parent) for node, parent in parents.items()
    }


PARENTS = generate_parent_map()


def get_ancestor_path(node):
    """Return the node followed by its ancestors, stopping before any node repeats."""
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


@pytest.fixture
def links(spark, any_size):
    rows = [(node, parent, node * node) for node, parent in PARENTS.items()]
    return materialize(
        make_df(spark, rows, "node bigint, parent bigint, amount bigint")
    )


def test_line_ends(links):
    def build_expected_row(node):
        *non_root_nodes, root = get_ancestor_path(node)
        return (
            (node, None, None, None)
            if PARENTS[root] in PARENTS
            else (node, root, len(non_root_nodes), PARENTS[root])
        )

    assert to_multiset(line_ends(links)) == to_multiset(
        map(build_expected_row, PARENTS)
    )


def test_loop_members(links):
    cycles = [
        get_ancestor_path(node)
        for node in PARENTS
        if PARENTS[get_ancestor_path(node)[-1]] == node
    ]
    assert to_multiset(loop_members(links)) == to_multiset(
        (cycle[0], min(cycle), cycle.index(min(cycle))) for cycle in cycles
    )


def test_descendant_totals(links):
    distances_by_ancestor = defaultdict(dict)
    for node in PARENTS:
        for distance, ancestor in enumerate(get_ancestor_path(node)[1:], start=1):
            distances_by_ancestor[ancestor][node] = distance
    expected = [
        (
            node,
            list(distances.values()).count(1),
            len(distances),
            max(distances.values()),
            sum(descendant**2 for descendant in distances),
        )
        for node, distances in distances_by_ancestor.items()
    ]
    totals_df = descendant_totals(links, ["amount"])
    assert to_multiset(
        totals_df.select("node", "children", "descendants", "levels", "amount")
    ) == to_multiset(expected)
