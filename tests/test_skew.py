"""Check that skew-aware operators match standard results and split hot keys across partitions."""

from collections import Counter
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from eventloom.operators.pairs import pair_events
from eventloom.operators.sequences import (
    Sequences,
    after,
    before,
    following,
    overall,
    previous,
)
from eventloom.operators.skew import find_hot_keys, lookup_join, many_to_many_join
from tests.support import assert_same_rows, session_conf

REFERENCE_AGGREGATES = {
    "sum": sum,
    "min": lambda v: min(v, default=None),
    "max": lambda v: max(v, default=None),
}


@pytest.fixture
def scaled_down(spark, strained):
    """Scale adaptive query execution (AQE) partition sizes down to suit the small test tables."""
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_conf(spark, conf):
        yield


def generate_skewed_rows(num_rows, seed):
    rng = Random(seed)
    return [
        {
            "key": rng.choice(["hot"] * 5 + [None] * 3 + ["", f"cold{n % 40}"]),
            "n": n,
            "value": rng.choice([None] * 5 + [rng.randrange(-50, 50)]),
        }
        for n in range(num_rows)
    ]


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def max_partition_share(df):
    # The sum references every column so that column pruning cannot remove any step of the plan.
    stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.sum(F.hash(*df.columns))
    )
    row_counts = Counter(
        {partition_id: count for partition_id, count, _ in stats_df.collect()}
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("is_cut", [True, False])
def test_running_aggregates_match_python_reference(spark, request, is_cut):
    if is_cut:
        request.getfixturevalue("strained")
    rows = generate_skewed_rows(400, seed=1)
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: str(r["key"])), lambda r: r["key"]
    ):
        group_rows = list(group)
        for i, row in enumerate(group_rows):
            frames = {
                "before": group_rows[:i],
                "after": group_rows[i + 1 :],
                "overall": group_rows,
            }
            values = {
                k: [r["value"] for r in v if r["value"] is not None]
                for k, v in frames.items()
            }
            expected.append(
                {
                    **row,
                    **{
                        f"{agg}_{frame}": REFERENCE_AGGREGATES[agg](values[frame])
                        for agg in REFERENCE_AGGREGATES
                        for frame in values
                    },
                    "earlier": next(reversed(values["before"]), None),
                    "later": next(iter(values["after"]), None),
                    "chained": expected[-1]["sum_before"] if i else None,
                }
            )

    sequences = Sequences.of(
        create_df(spark, rows + rows[::3]), ["key"], ["n"], distinct=True
    )
    assert sequences.is_cut == is_cut
    result = sequences.running(
        **{
            f"{agg}_{frame.__name__}": frame(agg, "value")
            for agg in REFERENCE_AGGREGATES
            for frame in (before, after, overall)
        },
        earlier=previous("value"),
        later=following("value"),
    ).running(chained=previous("sum_before"))
    assert_same_rows(result.rows, expected)


def test_hot_key_with_identical_timestamps_is_split(spark, scaled_down):
    burst_df = spark.range(6000).selectExpr("'hot' AS key", "0 AS instant", "id")
    sequences = Sequences.of(burst_df, ["key"], ["instant", "id"])
    numbered_df = sequences.running(n=before("sum", lit(1))).rows
    assert max_partition_share(numbered_df) < 0.25
    assert numbered_df.where("n = id").count() == 6000


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, scaled_down, capsys
):
    df = spark.range(3000).selectExpr("'hot' AS key", "if(id % 3 = 0, 0, id) AS n")
    distinct_df = Sequences.of(df, ["key"], ["n"], distinct=True).rows
    distinct_df.explain()
    assert (
        "Aggregate"
        in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )
    assert distinct_df.count() == 2001


def test_hot_key_count_is_bounded(spark, scaled_down):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert hot_keys[0].rows == 20_000
    assert len(hot_keys) <= 64 and sum(key.pieces for key in hot_keys) <= 128


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, strained, how):
    df = create_df(spark, generate_skewed_rows(300, seed=2)).withColumn(
        "tags", expr("map('a', n)")
    )
    lookup_df = create_df(
        spark, [{"key": key, "label": key} for key in ("hot", "hot", "cold1", None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_identical_rows_across_partitions(spark, scaled_down):
    duplicates_df = spark.range(4000, numPartitions=40).selectExpr(
        "if(id < 0, '', 'hot') AS key"
    )
    assert (
        max_partition_share(
            lookup_join(duplicates_df, create_df(spark, [{"key": "hot"}]), ["key"])
        )
        < 0.25
    )


def test_many_to_many_join_matches_standard_join(spark, strained):
    left_df = create_df(spark, generate_skewed_rows(150, seed=3))
    right_df = create_df(spark, generate_skewed_rows(100, seed=4)).toDF(
        "key", "m", "other"
    )
    joined_df = many_to_many_join(
        left_df.union(left_df), right_df, ["key"], distinct=True
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


@pytest.mark.parametrize(("events", "starts"), [(4000, 2), (2, 4000), (90, 90)])
def test_pairs_in_skewed_window_are_distributed_across_partitions(
    spark, strained, events, starts
):
    input_dfs = (
        spark.range(n).selectExpr("'hot' AS bpi_id", "id AS event_ms")
        for n in (events, starts)
    )
    pairs_df = pair_events(*input_dfs, window_ms=10_000)
    assert pairs_df.count() == events * starts
    assert max_partition_share(pairs_df) < 0.25


def test_small_input_with_high_join_fanout_is_distributed_with_default_settings(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    df = spark.range(3000).selectExpr(
        "if(id < 0, '', 'hot') AS bpi_id", "id AS event_ms"
    )
    assert max_partition_share(pair_events(df, df, window_ms=10_000)) < 0.25
