import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from eventloom.llm.prefix_sums import with_prefix_sums
from eventloom.llm.queries import shard_manifest
from eventloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, get_executed_plan, create_documents_df
from tests.support import assert_same_rows, collect_rows, session_conf


def shard_sizes(manifest):
    """Assert that each shard's slots are contiguous from zero and return shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in manifest:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_prefix_sums_span_partitions_and_reset_per_group(spark):
    groups = [None] * 30 + ["hot"] * 400 + [f"small{n // 3}" for n in range(90)]
    df = spark.createDataFrame(list(enumerate(groups)), "n INT, name STRING")
    actual_df = with_prefix_sums(df, ["n"], ["name"], before=col("n"))
    totals, expected = Counter(), []
    for n, name in enumerate(groups):
        expected.append({"n": n, "name": name, "before": totals[name]})
        totals[name] += n
    assert_same_rows(actual_df, expected)


def test_shard_manifest_has_eight_balanced_shards(spark, sample_dir, documents):
    manifest_df = shard_manifest(spark, sample_dir)
    manifest = collect_rows(manifest_df)
    texts = {doc_id: (row["text"] or "").encode() for doc_id, row in documents.items()}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = shard_sizes(manifest)
    max_doc_size = max(row["size"] for row in manifest)
    assert all(
        abs(sizes[shard] - sizes.total() / 8) <= max_doc_size for shard in range(8)
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in manifest}) == len(
        {*texts.values()}
    )
    assert "Python" not in get_executed_plan(manifest_df)


def test_shards_are_assigned_by_midpoint_offset_regardless_of_partitioning(spark):
    docs_df = create_documents_df(spark, ["x" * n for n in range(300)])
    sorted_rows = sorted(
        collect_rows(assign_shards(docs_df, 7)), key=lambda row: row["text_hash"]
    )
    end_offsets = list(accumulate(row["size"] for row in sorted_rows))
    assert [row["shard"] for row in sorted_rows] == [
        (2 * end - row["size"]) * 7 // (2 * end_offsets[-1])
        for row, end in zip(sorted_rows, end_offsets)
    ]
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(assign_shards(docs_df.repartition(5), 7), sorted_rows)


def test_only_large_duplicate_groups_are_split_across_shards(spark):
    texts = ["frequent"] * 3_000 + [f"text{n // 10:04}" for n in range(6_000)]
    manifest = collect_rows(assign_shards(create_documents_df(spark, texts), 7))
    sizes = shard_sizes(manifest)
    assert all(
        size == pytest.approx(sizes.total() / 7, rel=0.01) for size in sizes.values()
    )
    shard_counts = Counter(
        text for text, _ in {(texts[row["doc_id"]], row["shard"]) for row in manifest}
    )
    assert [text for text, num_shards in shard_counts.items() if num_shards > 1] == [
        "frequent"
    ]


def test_edge_case_rows_are_assigned_slots_and_written_unchanged(
    spark, odd_docs, tmp_path
):
    manifest_df = assign_shards(odd_docs, 3)
    expected_bytes = sum(
        len((text or "").encode()) + 1 for _, text, _, _ in EDGE_CASE_ROWS
    )
    assert shard_sizes(collect_rows(manifest_df)).total() == expected_bytes
    write_shards(odd_docs, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), odd_docs.drop("shard", "slot"))
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_same_rows(
        written_df.select(*assignment_cols), manifest_df.select(*assignment_cols)
    )


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)
