from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from eventloom.llm.exact_dedup import BucketDirectory, HashIndex
from eventloom.llm.queries import exact_duplicate_groups
from eventloom.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, collect_rows, query_duckdb


def reference_dedup_results(docs_df):
    ids_by_text = defaultdict(list)
    for row in collect_rows(docs_df):
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    return [
        {
            "doc_id": doc_id,
            "keep_id": (keep_id := max(set(ids) - {None}, default=None)),
            "group_size": len(ids),
            "kept": doc_id == keep_id,
            "text_sha256": sha256(text.encode()).hexdigest(),
        }
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_directory_doubles_and_splits_only_overflowing_buckets():
    loads = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    directory = BucketDirectory(np.zeros(1, int)).split_to_fit(loads, capacity=20)
    assert directory.local_depths.tolist() == [1, 1]
    directory = directory.split_to_fit(loads, capacity=5)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets().tolist() == [0, 1, 2, 2, 4, 4, 4, 4]
    assert directory.owners(loads, 3).tolist() == [0, 1, 2, 2, 2, 2, 2, 2]


def test_exact_duplicate_groups_match_duckdb(spark, sample_dir):
    expected = query_duckdb(sample_dir, EXACT_DUPLICATE_GROUPS)
    assert_same_rows(exact_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("key_bits", [2, 63])
def test_hash_collisions_are_resolved_by_comparing_bytes(spark, strained, key_bits):
    docs_df = create_documents_df(
        spark, [f"text {n % 170}" if n % 3 else "frequent" for n in range(900)]
    )
    index = HashIndex.build(docs_df, bucket_bytes=1_000, key_bits=key_bits)
    assert index.directory.depth > 4
    assert_same_rows(index.verdicts(), reference_dedup_results(docs_df))


def test_saved_index_supports_incremental_dedup(spark, tmp_path):
    docs_df = create_documents_df(spark, [f"text {n % 700}" for n in range(1_000)])
    HashIndex.build(
        docs_df.where("doc_id < 50"), str(tmp_path / "first"), bucket_bytes=500
    )
    saved_index = HashIndex(spark, str(tmp_path / "first"))
    extended_index = saved_index.extended(docs_df.where("doc_id >= 50"))
    assert extended_index.directory.depth > saved_index.directory.depth
    assert_same_rows(extended_index.verdicts(), reference_dedup_results(docs_df))
    assert_same_rows(extended_index.documents(), docs_df.where("doc_id >= 300"))


def test_handles_edge_case_rows(odd_docs):
    index = HashIndex.build(odd_docs)
    assert_same_rows(index.verdicts(), reference_dedup_results(odd_docs))
    expected_df = odd_docs.where("text IS NOT NULL AND NOT doc_id <=> 7").distinct()
    assert index.documents().columns == odd_docs.columns
    assert_same_rows(index.documents(), expected_df)


def test_handles_empty_input(no_docs):
    index = HashIndex.build(no_docs)
    assert index.verdicts().isEmpty() and index.documents().isEmpty()
