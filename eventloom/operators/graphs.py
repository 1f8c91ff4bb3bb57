"""Iterative graph algorithms whose iteration count is logarithmic in the longest path.

Each iteration is materialized to shared storage, so losing an executor recomputes at most part of
one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from eventloom.operators.sequences import Sequences, overall
from eventloom.operators.skew import lookup_join
from eventloom.workspace import materialize, materialize_and_count


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``leader``, the smallest node in its component.

    ``input_edges`` has the columns ``node`` and ``neighbour``. Leaders get no row of their own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step ever increases the number of edges.
    """
    edges = materialize(
        input_edges.where("node != neighbour").selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
    )
    step, next_step = _large_star, _small_star
    unchanged_steps = 0
    while unchanged_steps < 2:
        edges, num_changed = materialize_and_count(
            step(edges.select("node", "neighbour")), "moved"
        )
        unchanged_steps = 0 if num_changed else unchanged_steps + 1
        step, next_step = next_step, step
    return edges.selectExpr("node", "neighbour AS leader")


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth``, omitting nodes that are in or lead to a cycle.

    ``parents`` has one row per ``node``, with a null ``parent`` for a root. Pointer jumping doubles
    the distance covered by unresolved nodes in each iteration. Depths are contiguous, so once an
    iteration resolves no nodes, all remaining nodes lead to cycles.
    """
    current_df = materialize(
        parents.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS done",
        )
    )
    resolved_dfs = [current_df.where("done")]
    while True:
        pending_df = current_df.where("NOT done")
        ancestors_df = reduce(DataFrame.union, resolved_dfs, pending_df).toDF(
            "root", "above", "further", "done"
        )
        next_df = lookup_join(
            pending_df.drop("done"), ancestors_df, ["root"]
        ).selectExpr("node", "above AS root", "depth + further AS depth", "done")
        current_df, num_resolved = materialize_and_count(next_df, "done")
        if not num_resolved:
            return reduce(DataFrame.union, resolved_dfs).drop("done")
        resolved_dfs.append(current_df.where("done"))


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes marked as ``reached`` and all nodes reachable from them.

    ``nodes`` has one row per ``node`` with a nullable ``successor``, and must be acyclic. Each
    iteration marks the successors of reached nodes, then doubles the hop length (pointer jumping).
    """
    while True:
        frontier_df = nodes.where("reached AND successor IS NOT NULL")
        if frontier_df.isEmpty():
            return nodes.where("reached").select("node")
        successors_df = frontier_df.selectExpr("successor AS node", "true AS reached")
        edges = nodes.where("successor IS NOT NULL").select("node", "successor")
        two_hop_df = lookup_join(
            edges, edges.toDF("successor", "beyond"), ["successor"]
        )
        parts = [
            nodes.where("reached").select("node", "reached"),
            successors_df,
            two_hop_df.selectExpr("node", "beyond AS successor"),
        ]
        nodes = materialize(
            reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
            .groupBy("node")
            .agg(
                F.max("successor").alias("successor"),
                expr("count(reached) > 0 AS reached"),
            )
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(bidirectional_edges).where(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr(
        "neighbour AS node",
        "least(lowest, node) AS neighbour",
        "lowest < node AS moved",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node",
        "lowest AS neighbour",
        "neighbour != lowest AS moved",
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    neighbours = Sequences.of(edges, ["node"], ["neighbour"], distinct=True)
    return neighbours.running(lowest=overall("min", "neighbour")).rows
