"""Connected components of integer nodes, with edges contracted map-side before every shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from eventloom.operators.skew import lookup_join
from eventloom.workspace import materialize, materialize_and_count

EDGE_SCHEMA = "node BIGINT, neighbour BIGINT"

_LINKS_IN_MEMORY = 1_000_000


def contract_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Replace a task's edges with one edge from each node to its smallest reachable node.

    Each array has two rows of signed 64-bit node ids. A dense component is reduced to about one
    edge per node, regardless of the number of input edges.
    """
    buffer, n_edges = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_edges += edges.shape[1]
        if n_edges > _LINKS_IN_MEMORY:
            buffer = [_contract(buffer)]
            n_edges = buffer[0].shape[1]
            if n_edges > _LINKS_IN_MEMORY // 2:
                yield _to_record_batch(buffer.pop())
                n_edges = 0
    if n_edges:
        yield _to_record_batch(_contract(buffer))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the smallest node in its component, omitting leaders.

    ``edges`` is the output of :func:`contract_to_stars`. Each iteration replaces the smaller
    endpoint of every edge with that endpoint's minimum neighbour, repartitions by node and
    contracts the edges. These are the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Every iteration is written to the shared folder.
    """
    while True:
        edges = materialize(edges)
        leaders_df, n_unconverged = materialize_and_count(
            edges.union(edges.select("neighbour", "node"))
            .groupBy("node")
            .agg(
                F.min("neighbour").alias("leader"),
                expr("min(neighbour) < max(neighbour) AS is_unsettled"),
            )
            .where("leader < node"),
            "is_unsettled",
        )
        if not n_unconverged:
            return leaders_df.select("node", "leader")
        edges = (
            lookup_join(
                edges,
                leaders_df.selectExpr("node AS neighbour", "leader"),
                ["neighbour"],
                "left",
            )
            .selectExpr("node", "coalesce(leader, neighbour) AS neighbour")
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
        )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
    )


def _contract(edge_arrays: list[np.ndarray]) -> np.ndarray:
    nodes, edges = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges.compress(edges[0] != edges[1], axis=1)
    star_edges = np.stack([nodes, nodes[parents]])
    return star_edges.compress(star_edges[0] != star_edges[1], axis=1)


def _to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "neighbour": edges[1]})
