"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots, in order, and each pivot's posting list records the
vector and the pivot's position in that order. Nearby vectors have similar pivot orders, so a query
reads only its own pivots' posting lists, ranks the vectors by Spearman's footrule, and computes
exact distances for the top candidates. See Amato and Savino, "Approximate Similarity Search in
Metric Spaces Using Inverted Files" (2008).

Vectors are ordered by their nearest pivot (the ``lead``) and split into segments of bounded size,
each with its own posting lists. A hot lead pivot or a large set of duplicate vectors spans several
segments, which avoids task skew. A query is routed only to the segments of nearby lead pivots.
Duplicate queries are searched once, and hot segments are replicated across tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    from_json,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from eventloom.filesystem import SharedPath
from eventloom.llm.sampling import hash_uniform
from eventloom.llm.workers import batch_function
from eventloom.operators.skew import (
    build_hot_key_table,
    find_hot_keys,
    lookup_join,
    get_shuffle_partitions,
    with_hot_key_columns,
)
from eventloom.workspace import materialize

MIN_PIVOTS = 2_048
MAX_PIVOTS = 32_768
PIVOT_BYTES = 32 * 1024 * 1024

_QUERIES_PER_BLOCK = 1_024
_DISTANCES_PER_MATMUL = 1 << 20
_SEGMENT_SCHEMA = (
    "segment BIGINT, ids ARRAY<BIGINT>, leads ARRAY<INT>, vectors ARRAY<DOUBLE>,"
    " postings ARRAY<ARRAY<STRUCT<member INT, position SMALLINT>>>"
)
_SEARCH_RESULT_SCHEMA = (
    "query BINARY, vec_id BIGINT, score DOUBLE, footrule DOUBLE, lead INT"
)
_PIVOT_ORDER_TYPE = pa.list_(pa.int32())
_ROUTE_TYPE = pa.struct({"order": _PIVOT_ORDER_TYPE, "segments": pa.list_(pa.int64())})


@dataclass(frozen=True)
class Pivots:
    """The index's reference points, and the number of nearest pivots stored per vector."""

    points: np.ndarray
    prefix: int

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
        orders = []
        for distance_scores in self._farness(vectors):
            nearest = np.argpartition(distance_scores, self.prefix - 1)[
                :, : self.prefix
            ]
            sort_indices = np.take_along_axis(
                distance_scores, nearest, axis=1
            ).argsort()
            orders.append(np.take_along_axis(nearest, sort_indices, axis=1))
        return np.concatenate(orders).astype(np.int32)

    def whole_orders(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of all pivots for each vector, nearest first."""
        for distance_scores in self._farness(vectors):
            yield from distance_scores.argsort()

    def _farness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        centroid = self.points.mean(axis=0)
        points = self.points - centroid
        half_squared_norms = (points**2).sum(axis=1) / 2
        batch_size = math.ceil(_DISTANCES_PER_MATMUL / len(points))
        for start in range(0, len(vectors), batch_size):
            yield half_squared_norms - (
                vectors[start : start + batch_size] - centroid
            ) @ points.T


@dataclass(frozen=True)
class SegmentLayout:
    """A range partitioning of vectors into segments by lead pivot, with one vector count per pivot."""

    counts: np.ndarray
    segment_rows: int

    def with_segment(self, df: DataFrame) -> DataFrame:
        """Add each vector's ``segment`` by hashing its id into its lead pivot's range."""
        starts, counts = (
            from_json(lit(json.dumps(values.tolist())), "ARRAY<BIGINT>")[
                col("order")[0]
            ]
            for values in (self.counts.cumsum() - self.counts, self.counts)
        )
        position = starts + pmod(xxhash64("vec_id"), counts)
        return df.withColumn("segment", floor(position / self.segment_rows))

    def segments_near(
        self, order: np.ndarray, reach: int, least_rows: int
    ) -> np.ndarray:
        """Return the segments of the nearest ``reach`` pivots, or more to cover ``least_rows`` vectors."""
        min_leads = np.searchsorted(self.counts[order].cumsum(), least_rows) + 1
        leads = order[: max(reach, min_leads)]
        leads = leads[self.counts[leads] > 0]
        ends = self.counts.cumsum()[leads]
        first_segments = (ends - self.counts[leads]) // self.segment_rows
        return np.unique(
            _concat_ranges(
                first_segments, (ends - 1) // self.segment_rows - first_segments + 1
            )
        )


@dataclass(frozen=True)
class PermutationIndex:
    """A Euclidean nearest-neighbour index over rows with a ``vec_id`` and an ``embedding``.

    A row is ignored, both as a query and as a neighbour, if its id or vector is null, or the vector
    is all zeros, contains a null or non-finite value, or is not of the most common length. Rows are
    deduplicated by id, keeping the vector that sorts first. If there are no valid rows, every
    search returns an empty result.
    """

    segments: DataFrame
    pivots: Pivots
    layout: SegmentLayout
    reach: int = 0
    radius: float = 0.0

    @classmethod
    def build(
        cls,
        df: DataFrame,
        pivots: int | None = None,
        prefix: int = 64,
        segment_rows: int = 4_096,
        probes: int = 128,
        neighbours: int = 10,
        recall: float = 0.98,
        seed: int = 0,
    ) -> PermutationIndex:
        """Index every valid row. Only the ``pivots`` and ``probes`` (calibration queries) are sampled.

        The probes' true ``neighbours`` are found by brute force. The index is calibrated so that a
        fraction ``recall`` of them lies within footrule distance ``radius``, and the same fraction
        has a lead pivot among the probe's ``reach`` nearest. The number of pivots defaults to
        :func:`choose_pivot_count`.

        Probes are held out from the pivots, because a pivot's neighbours are unusually easy to find.
        If there are too few distinct vectors for a holdout set, every search is exact.
        """
        spark = df.sparkSession
        dimension_counts_df = (
            _filter_valid_vectors(df)
            .groupBy(size("vector").alias("dimensions"))
            .count()
        )
        most_common = dimension_counts_df.orderBy(desc("count"), "dimensions").first()
        if most_common is None:
            empty_df = spark.createDataFrame([], _SEGMENT_SCHEMA)
            return cls(
                empty_df,
                Pivots(np.zeros(0), 0),
                SegmentLayout(np.zeros(0, int), segment_rows),
            )
        vectors = _filter_valid_vectors(df).where(
            size("vector") == most_common.dimensions
        )

        pivots = pivots or choose_pivot_count(
            most_common["count"], most_common.dimensions
        )
        sample = _sample_distinct_vectors(
            vectors, most_common["count"], pivots + probes, seed
        )
        holdout_size = probes if len(sample) >= probes + min(prefix, pivots) else 0
        points = _to_matrix(sample["vector"])[holdout_size : holdout_size + pivots]
        pivot_set = Pivots(points, min(prefix, len(points)))
        segments, layout = _build_segments(
            _deduplicate_by_id(vectors), pivot_set, segment_rows
        )
        exact_index = cls(
            segments,
            pivot_set,
            layout,
            len(points),
            pivot_set.prefix * (pivot_set.prefix + 1.0),
        )
        return (
            exact_index._calibrated(sample[:holdout_size], neighbours, recall)
            if holdout_size
            else exact_index
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory at ``path``. ``index.json`` is written last."""
        self.segments.write.parquet(f"{path}/segments")
        metadata = {
            "points": self.pivots.points.tolist(),
            "prefix": self.pivots.prefix,
            "counts": self.layout.counts.tolist(),
            "segment_rows": self.layout.segment_rows,
            "reach": self.reach,
            "radius": self.radius,
        }
        metadata_path = SharedPath(self.segments.sparkSession, f"{path}/index.json")
        metadata_path.publish_text(json.dumps(metadata))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PermutationIndex:
        """Load the index that :meth:`save` wrote to ``path``."""
        metadata = json.loads(SharedPath(spark, f"{path}/index.json").read_text())
        return cls(
            spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments"),
            Pivots(np.array(metadata["points"]), metadata["prefix"]),
            SegmentLayout(np.array(metadata["counts"], int), metadata["segment_rows"]),
            metadata["reach"],
            metadata["radius"],
        )

    def search(
        self, queries: DataFrame, k: int = 10, radius: float | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact distance, ties go to the lower id, and the query's own id is excluded.
        In each searched segment, all vectors within ``radius`` are reranked, with no limit, as are
        the top ``k`` even if outside it. An infinite radius scans all segments and makes the
        search exact. The ``footrule`` column holds each result's footrule distance.
        """
        vectors = materialize(_deduplicate_by_id(_filter_valid_vectors(queries)))
        nearest_df = self._nearest(
            vectors, k, self.radius if radius is None else radius
        )
        return nearest_df.select("query_id", "rank", "vec_id", "score", "footrule")

    def _calibrated(
        self, probes: pa.Table, neighbours: int, recall: float
    ) -> PermutationIndex:
        probes_df = self.segments.sparkSession.createDataFrame(probes)
        ground_truth = self._nearest(probes_df, neighbours, math.inf).collect()
        orders = self.pivots.whole_orders(_to_matrix(probes["vector"]))
        pivot_ranks = dict(zip(probes["vec_id"].to_pylist(), map(np.argsort, orders)))
        thresholds = [
            (pivot_ranks[row.query_id][row.lead] + 1, row.footrule)
            for row in ground_truth
        ]
        if not thresholds:
            return self
        reach, radius = np.quantile(thresholds, recall, axis=0, method="higher")
        return replace(self, reach=int(reach), radius=float(radius))

    def _nearest(self, vectors: DataFrame, k: int, radius: float) -> DataFrame:
        """Find ``k + 1`` neighbours per distinct query vector, then drop self-matches and keep ``k``."""
        queries_df = vectors.withColumn(
            "query", expr("unhex(sha2(string(vector), 256))")
        )
        if self.layout.counts.any():
            distinct_df = queries_df.select("query", "vector").dropDuplicates(["query"])
            candidates_df = self._best_per_segment(distinct_df, k + 1, radius)
        else:
            candidates_df = vectors.sparkSession.createDataFrame(
                [], _SEARCH_RESULT_SCHEMA
            )
        rank_window = Window.partitionBy("query").orderBy("score", "vec_id")
        top_matches_df = (
            candidates_df.withColumn("place", F.row_number().over(rank_window))
            .where(col("place") <= k + 1)
            .groupBy("query")
            .agg(
                expr(
                    "sort_array(collect_list(struct(score, vec_id, footrule, lead))) AS best"
                )
            )
        )
        neighbours_expr = f"slice(filter(best, it -> it.vec_id != query_id), 1, {k})"
        return (
            lookup_join(
                queries_df.selectExpr("vec_id AS query_id", "query"),
                top_matches_df,
                ["query"],
            )
            .selectExpr(
                "query_id", f"posexplode({neighbours_expr}) AS (place, neighbour)"
            )
            .selectExpr("query_id", "place + 1 AS rank", "neighbour.*")
        )

    def _best_per_segment(self, queries: DataFrame, k: int, radius: float) -> DataFrame:
        spark = queries.sparkSession
        pivots = self.pivots
        layout = self.layout
        reach = self.reach if math.isfinite(radius) else len(pivots.points)

        def route_queries(vectors: pa.Array) -> pa.Array:
            routes = [
                (order[: pivots.prefix].tolist(), layout.segments_near(order, reach, k))
                for order in pivots.whole_orders(_to_matrix(vectors))
            ]
            return pa.array(routes, _ROUTE_TYPE)

        routed_queries, segments = replicate_hot_segments(
            queries.where(size("vector") == pivots.points.shape[1])
            .withColumn(
                "route", batch_function(spark, route_queries, _ROUTE_TYPE)("vector")
            )
            .selectExpr(
                "query", "vector", "route.order", "explode(route.segments) AS segment"
            ),
            self.segments,
        )
        row_number = F.row_number().over(Window.partitionBy("replica").orderBy("query"))
        query_blocks_df = (
            routed_queries.withColumn("block", floor(row_number / _QUERIES_PER_BLOCK))
            .groupBy("replica", "block")
            .agg(collect_list(struct("query", "vector", "order")).alias("visitors"))
            .selectExpr(
                "replica",
                "visitors.query AS digests",
                "flatten(visitors.vector) AS queries",
                "flatten(visitors.order) AS orders",
            )
        )
        return query_blocks_df.join(segments.hint("merge"), "replica").mapInArrow(
            partial(_search_batches, k, radius), _SEARCH_RESULT_SCHEMA
        )


def choose_pivot_count(row_count: int, dimensions: int) -> int:
    """Return about ``4 * sqrt(row_count)``, so the fraction of rows per pivot shrinks as data grows.

    The pivots are broadcast, so their growth is capped by ``MAX_PIVOTS`` and ``PIVOT_BYTES``.
    """
    broadcast_limit = min(MAX_PIVOTS, PIVOT_BYTES // (8 * dimensions))
    return max(MIN_PIVOTS, min(4 * math.isqrt(row_count), broadcast_limit))


def replicate_hot_segments(
    routed_queries: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Repartition both DataFrames by a salted ``replica`` key that replaces ``segment``.

    A segment with too many queries for one task gets several replicas, and each ``query`` is
    routed to one of them.
    """
    spark = routed_queries.sparkSession
    hot_keys = find_hot_keys(routed_queries, ["segment"])

    def repartition_by_replica(df: DataFrame, salt_expr: str) -> DataFrame:
        if hot_keys:
            replica_counts = build_hot_key_table(
                spark, hot_keys, replicas=[key.pieces for key in hot_keys]
            )
            with_counts_df = with_hot_key_columns(
                df, ["segment"], replica_counts
            ).fillna(1, "replicas")
        else:
            with_counts_df = df.withColumn("replicas", lit(1))
        replica = expr(
            "CAST(struct(segment, number) AS STRUCT<segment BIGINT, number BIGINT>)"
        )
        salted_df = with_counts_df.withColumn("number", expr(salt_expr)).select(
            replica.alias("replica"), *df.drop("segment").columns
        )
        # These tasks are CPU-bound with little input, so the partition count must not depend on size.
        return salted_df.repartition(get_shuffle_partitions(spark), "replica")

    query_salt = "pmod(xxhash64(query), replicas)"
    all_salts = "explode(sequence(0L, replicas - 1))"
    return repartition_by_replica(routed_queries, query_salt), repartition_by_replica(
        segments, all_salts
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    # NaN sorts above infinity, and array_contains is never false for an array containing a null.
    return vectors.where("""vec_id IS NOT NULL
           AND array_max(vector) < double('inf') AND NOT array_contains(vector, double('-inf'))
           AND (array_min(vector) < 0 OR array_max(vector) > 0)""")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the minimum vector per id. Partial aggregation merges duplicates before the shuffle."""
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_distinct_vectors(
    vectors: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.Table:
    """Return ``sample_size`` distinct vectors in random order, or all of them if there are fewer.

    Duplicates are sampled together and count once, so the fraction grows until it yields enough.
    """
    sample_hash = hash_uniform(seed, "vector")
    fraction = 2 * sample_size / row_count
    while True:
        grouped = vectors.where(sample_hash < fraction).groupBy("vector")
        distinct_df = grouped.agg(F.min("vec_id").alias("vec_id"))
        sample = distinct_df.orderBy(sample_hash, "vector").limit(sample_size).toArrow()
        if len(sample) == sample_size or fraction >= 1:
            return sample
        fraction *= 2 * sample_size / max(len(sample), 1)


def _build_segments(
    vectors: DataFrame, pivots: Pivots, segment_rows: int
) -> tuple[DataFrame, SegmentLayout]:
    """Build the index segments for ``vectors``, and the layout that maps lead pivots to segments."""
    spark = vectors.sparkSession

    def find_nearest_pivots(batch: pa.Array) -> pa.Array:
        orders = pivots.orders(_to_matrix(batch)).ravel()
        return pa.FixedSizeListArray.from_arrays(orders, pivots.prefix).cast(
            _PIVOT_ORDER_TYPE
        )

    order = batch_function(spark, find_nearest_pivots, _PIVOT_ORDER_TYPE)("vector")
    pivot_orders_df = materialize(vectors.withColumn("order", order))
    lead_counts = (
        pivot_orders_df.groupBy(col("order")[0].alias("lead")).count().toArrow()
    )
    pivot_count = len(pivots.points)
    counts = np.bincount(
        lead_counts["lead"].to_numpy(), lead_counts["count"].to_numpy(), pivot_count
    )
    layout = SegmentLayout(counts.astype(int), segment_rows)

    def index_group(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        return _build_segment(key[0].as_py(), members.sort_by("vec_id"), pivot_count)

    partitioned_df = layout.with_segment(pivot_orders_df).repartition(
        get_shuffle_partitions(spark), "segment"
    )
    return (
        materialize(
            partitioned_df.groupBy("segment").applyInArrow(index_group, _SEGMENT_SCHEMA)
        ),
        layout,
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(sizes)


def _to_single_row_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _build_segment(segment_id: int, rows: pa.Table, pivot_count: int) -> pa.Table:
    """Pack a segment into one row: its vectors and a (member, position) posting list per pivot."""
    orders = _to_matrix(rows["order"])
    members, positions = np.divmod(
        orders.ravel().argsort(kind="stable"), orders.shape[1]
    )
    entries = pa.StructArray.from_arrays(
        [members.astype(np.int32), positions.astype(np.int16)], ["member", "position"]
    )
    offsets = np.append(0, np.bincount(orders.ravel(), minlength=pivot_count).cumsum())
    row = _to_single_row_table(
        ids=rows["vec_id"].to_numpy(),
        leads=orders[:, 0],
        vectors=_to_matrix(rows["vector"]).ravel(),
        postings=pa.ListArray.from_arrays(offsets.astype(np.int32), entries),
    )
    return row.add_column(0, "segment", pa.array([segment_id], pa.int64()))


def _search_batches(
    k: int, radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            columns = {
                name: batch[name][row_index].values for name in batch.schema.names[1:]
            }
            postings = columns.pop("postings")
            digests = columns.pop("digests")
            arrays = {name: items.to_numpy() for name, items in columns.items()}
            yield _search_segment(k, radius, postings, digests, **arrays)


def _search_segment(
    k: int,
    radius: float,
    postings: pa.ListArray,
    digests: pa.Array,
    ids: np.ndarray,
    leads: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    orders: np.ndarray,
) -> pa.RecordBatch:
    vectors = vectors.reshape(len(ids), -1)
    queries = queries.reshape(len(digests), -1)
    all_footrules = _compute_footrule_distances(
        postings, len(ids), orders.reshape(len(digests), -1)
    )
    kth, results = min(k, len(ids)) - 1, []
    for query_index, (query, footrules) in enumerate(zip(queries, all_footrules)):
        threshold = max(radius, np.partition(footrules, kth)[kth])
        candidates = np.flatnonzero(footrules <= threshold)
        diffs = vectors[candidates] - query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = distances.argsort(kind="stable")[:k]
        matches = candidates[top_k]
        query_indices = np.full(len(top_k), query_index)
        results.append(
            (
                query_indices,
                ids[matches],
                distances[top_k],
                footrules[matches],
                leads[matches],
            )
        )
    query_indices, *columns = (np.concatenate(column) for column in zip(*results))
    names = ["query", "vec_id", "score", "footrule", "lead"]
    return pa.record_batch([digests.take(query_indices), *columns], names)


def _compute_footrule_distances(
    postings: pa.ListArray, vector_count: int, orders: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the footrule distances from each query's pivot order to every vector in a segment.

    A pivot missing from an order is ranked just past its end. Disjoint orders have the maximum
    distance, and each shared pivot reduces it by twice the smaller of its distances from that end.
    """
    offsets = postings.offsets.to_numpy()
    members, positions = (
        postings.values.field(name).to_numpy() for name in ("member", "position")
    )
    prefix = orders.shape[1]
    for order in orders:
        starts = offsets[order]
        sizes = offsets[order + 1] - offsets[order]
        entries = _concat_ranges(starts, sizes)
        reductions = prefix - np.maximum(
            positions[entries], np.arange(prefix).repeat(sizes)
        )
        yield prefix * (prefix + 1.0) - 2 * np.bincount(
            members[entries], reductions, vector_count
        )
