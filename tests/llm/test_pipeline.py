from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr

from corpus_pipeline import STAGES, run
from eventloom.sources.datasets import read_dataset
from eventloom.workspace import materialize
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    source_df = read_dataset(spark, sample_dir, "documents")
    # Add synthetic rows: near-duplicates of the long documents and some texts with no letters.
    text_expr = "if(doc_id % 9 = 0, '404', upper(left(text, 9)) || substring(text, 10) || ' fin')"
    synthetic_df = source_df.where("length(text) > 9000").withColumns(
        {"doc_id": col("doc_id") + 10**9, "text": expr(text_expr)}
    )
    docs_df, stage_outputs = source_df.union(synthetic_df), []
    documents = {row["doc_id"]: row for row in collect_rows(docs_df)}
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs.append(collect_rows(docs_df))
    *doc_outputs, token_rows = stage_outputs
    assert all(row == documents[row["doc_id"]] for rows in doc_outputs for row in rows)
    identified, exact_deduped, near_deduped, mixed = (
        sorted(row["doc_id"] for row in rows) for rows in doc_outputs
    )
    texts = {doc_id: row["text"] for doc_id, row in documents.items()}

    prose_ids = {doc_id for doc_id, text in texts.items() if text != "404"}
    assert set(identified) <= prose_ids < set(texts)
    assert len(set(identified)) == len(identified) > 0.99 * len(prose_ids)
    assert exact_deduped == sorted(
        {texts[doc_id]: doc_id for doc_id in identified}.values()
    )
    component_ids = reference_components(
        {doc_id: plain_fingerprint(texts[doc_id]) for doc_id in exact_deduped}, 2
    )
    assert near_deduped == sorted(set(component_ids.values())) and len(
        near_deduped
    ) < len(exact_deduped) < len(identified)
    word_counts = [
        sum(len(texts[doc_id].encode().split()) for doc_id in ids)
        for ids in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=1e-3)
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 2
    assert sorted((row["doc_id"], row["decoded_sha256"]) for row in token_rows) == [
        (doc_id, sha256(texts[doc_id].encode()).hexdigest()) for doc_id in mixed
    ]


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = run(spark, str(tmp_path)).collect()
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
    assert {2**62, -9} <= {row.doc_id for row in rows} <= {2**62, -9, 4, 5, 8, None}


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()
