"""Tests for connected components on graphs with known structure."""

import random
from itertools import pairwise

from rostersift.operators.components import connected_components
from tests.support import to_multiset, make_df

SCHEMA = "source bigint, target bigint"


def test_finds_path_star_and_triangle_components(spark, any_size):
    path = random.Random(2).sample(range(80), 80)
    star = range(100, 160)
    triangle = [-3, -2, -1]
    edges = [
        *pairwise(path),
        *((130, leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (-2, -3),
        (-3, -1),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (path, star, triangle)
        for node in nodes
    ]
    assert to_multiset(
        connected_components(make_df(spark, edges, SCHEMA))
    ) == to_multiset(expected)


def test_excludes_node_with_only_a_self_loop(spark):
    assert connected_components(make_df(spark, [(1, 1)], SCHEMA)).collect() == []
