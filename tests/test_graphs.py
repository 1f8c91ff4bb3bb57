"""Tests for graph traversal over long chains, cycles and high-degree nodes."""

from itertools import pairwise
from random import Random

import pyarrow as pa

from eventloom.operators.graphs import (
    connected_components,
    find_reachable_nodes,
    find_roots,
)


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), names=columns))


def test_connected_components_of_shuffled_chain_cycle_and_star(spark):
    chain = Random(1).sample(range(100), 100)
    cycle = [(200, 201), (201, 202), (202, 200)]
    star = [(399, leaf) for leaf in range(300, 399)]
    edges_df = create_df(
        spark, [*pairwise(chain), *cycle, *star, (500, 500)], "node", "neighbour"
    )
    non_root_nodes = [*range(1, 100), 201, 202, *range(301, 400)]
    assert sorted(connected_components(edges_df).collect()) == [
        (n, n // 100 * 100) for n in non_root_nodes
    ]


def test_find_roots_excludes_nodes_that_reach_a_cycle(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 70))]
    rootless_edges = [(100, 101), (101, 100), (102, 100), (103, 103)]
    result = find_roots(
        create_df(spark, chain + rootless_edges, "node", "parent")
    ).select("node", "root", "depth")
    assert sorted(result.collect()) == [(n, 0, n) for n in range(70)]


def test_finds_only_nodes_reachable_from_seed_node(spark):
    nodes = [(n, n + 3 if n < 97 else None, n == 1) for n in range(100)]
    result = find_reachable_nodes(
        create_df(spark, nodes, "node", "successor", "reached")
    )
    assert sorted(row.node for row in result.collect()) == list(range(1, 100, 3))
