import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from eventloom.llm.neighbours import (
    SegmentLayout,
    PermutationIndex,
    choose_pivot_count,
    replicate_hot_segments,
)
from eventloom.llm.queries import nearest_embeddings
from eventloom.operators.skew import ROWS_PER_TASK_CONF
from tests.support import assert_same_rows, collect_rows, session_conf, table_rows

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors, query_ids, k=10):
    def find_nearest(query_id):
        return sorted(
            (math.dist(vectors[query_id], vec), n)
            for n, vec in vectors.items()
            if n != query_id
        )[:k]

    return [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(find_nearest(query_id), start=1)
    ]


def recall(actual, expected):
    pairs = {(row["query_id"], row["vec_id"]) for row in actual}
    return np.mean([(row["query_id"], row["vec_id"]) in pairs for row in expected])


def test_nearest_embeddings_have_high_recall_and_exact_distances(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(sample_dir, "embeddings")
    }
    actual = collect_rows(nearest_embeddings(spark, sample_dir))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for row in actual:
        distance = math.dist(vectors[row["query_id"]], vectors[row["vec_id"]])
        assert row["score"] == pytest.approx(distance, rel=1e-12)


def test_search_across_segments_with_many_duplicate_vectors(spark):
    points = np.random.default_rng(0).normal(size=(4_500, 24))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), EMBEDDING_SCHEMA)
    index = PermutationIndex.build(df, prefix=64, segment_rows=500)
    queries_df = df.where("vec_id % 20 = 0")
    expected = brute_force_knn(vectors, range(0, 4_500, 20))
    assert recall(collect_rows(index.search(queries_df)), expected) >= 0.9
    assert_same_rows(
        index.search(queries_df, radius=math.inf).drop("footrule"), expected
    )

    all_results = collect_rows(index.search(df.where("vec_id = 1"), k=4_500))
    assert (
        np.mean([r["footrule"] <= index.radius for r in all_results if r["vec_id"] % 3])
        < 0.2
    )
    positions = np.full((4_500, len(index.pivots.points)), 64)
    np.put_along_axis(positions, index.pivots.orders(points), np.arange(64), axis=1)
    footrules = np.abs(positions - positions[1]).sum(axis=1)
    assert all(row["footrule"] == footrules[row["vec_id"]] for row in all_results)


def test_search_deduplicates_queries_and_preserves_hot_segment_results(
    spark, monkeypatch
):
    points = np.random.default_rng(2).normal(size=(300, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), EMBEDDING_SCHEMA)
    index = PermutationIndex.build(df, segment_rows=100)
    query_counts = []
    search_segments = PermutationIndex._best_per_segment

    def search_spy(self, queries_df, *args):
        query_counts.append(queries_df.count())
        return search_segments(self, queries_df, *args)

    monkeypatch.setattr(PermutationIndex, "_best_per_segment", search_spy)
    with session_conf(spark, {ROWS_PER_TASK_CONF: "20"}):
        actual = collect_rows(index.search(df, radius=math.inf).drop("footrule"))
    assert query_counts == [201]
    assert_same_rows(actual, brute_force_knn(vectors, vectors))


def test_hot_segment_queries_are_spread_across_partitions(spark):
    lookups_df = spark.range(6_000).selectExpr(
        "id AS query", "if(id < 10, id, 0) AS segment"
    )
    with session_conf(spark, {ROWS_PER_TASK_CONF: "500"}):
        lookups_df, segments_df = replicate_hot_segments(
            lookups_df, spark.range(10).toDF("segment")
        )
    partition_sizes = lookups_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2_000
    assert lookups_df.join(segments_df, "replica").count() == 6_000


def test_pivot_count_scales_with_row_count_within_bounds():
    assert [
        choose_pivot_count(num_rows, 64) for num_rows in (1, 10**6, 10**12)
    ] == [2_048, 4_000, 32_768]
    assert choose_pivot_count(10**12, 1_024) == 4_096


def test_saved_index_prunes_segments_on_clustered_data(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = 4 * rng.normal(size=(30, 12)).repeat(150, axis=0) + rng.normal(
        size=(4_500, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), EMBEDDING_SCHEMA)
    PermutationIndex.build(df, pivots=200, prefix=16, segment_rows=40).save(
        f"{tmp_path}/index"
    )
    index = PermutationIndex.open(spark, f"{tmp_path}/index")

    actual = collect_rows(index.search(df.where("vec_id % 20 = 0")))
    expected = brute_force_knn(vectors, range(0, 4_500, 20))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    permutations = index.pivots.whole_orders(points)
    segments_scanned = [
        len(index.layout.segments_near(perm, index.reach, 11)) for perm in permutations
    ]
    assert np.mean(segments_scanned) < index.segments.count() / 5


def test_duplicate_vectors_do_not_degrade_recall_for_other_queries(spark):
    points = np.random.default_rng(3).normal(size=(24_000, 12))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), EMBEDDING_SCHEMA)
    index = PermutationIndex.build(
        df, pivots=100, prefix=16, segment_rows=80, probes=32
    )
    assert index.segments.count() == 300

    actual = collect_rows(index.search(df.where("vec_id % 300 = 1")))
    expected = brute_force_knn(vectors, range(1, 24_000, 300))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert len(np.unique(index.pivots.points, axis=0)) == 100


@pytest.mark.parametrize(("distinct", "pivots"), [(20, 20), (60, 28), (200, 100)])
def test_pivot_sampling_uses_distinct_vectors_and_holds_out_probes(
    spark, distinct, pivots
):
    points = np.random.default_rng(4).normal(size=(3_000, 6))
    points[distinct:] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), EMBEDDING_SCHEMA)
    index = PermutationIndex.build(
        df, pivots=100, prefix=8, segment_rows=100, probes=32
    )
    assert len(index.pivots.points) == pivots

    actual = collect_rows(index.search(df.where("vec_id < 20")))
    assert recall(actual, brute_force_knn(vectors, range(20))) >= (
        1 if distinct == pivots else 0.9
    )


def test_segment_lookup_expands_until_min_rows_is_met():
    layout = SegmentLayout(np.array([2, 0, 25, 3]), segment_rows=10)
    permutation = np.array([1, 3, 0, 2])
    assert layout.segments_near(permutation, reach=1, least_rows=3).tolist() == [2]
    assert layout.segments_near(permutation, reach=1, least_rows=4).tolist() == [0, 2]
    assert layout.segments_near(permutation, reach=1, least_rows=99).tolist() == [
        0,
        1,
        2,
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        3: [1.0, 0.0],
        -4: [3e38, -3e38],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, 2.0, 3.0]]
    invalid += [[1.0, value] for value in (math.nan, math.inf, -math.inf)]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (1, [0.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    conflicting_cols = {
        name: lit("clash") for name in ("vector", "group", "segment", "score", "rank")
    }
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(conflicting_cols)
    actual_df = PermutationIndex.build(df).search(df)
    assert_same_rows(actual_df.drop("footrule"), brute_force_knn(valid, valid))


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, given, tmp_path):
    df = spark.createDataFrame(given, EMBEDDING_SCHEMA)
    PermutationIndex.build(df).save(f"{tmp_path}/index")
    index = PermutationIndex.open(spark, f"{tmp_path}/index")
    assert index.search(df).isEmpty() and index.search(df.limit(0)).isEmpty()
