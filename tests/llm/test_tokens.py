"""Tests for byte-level BPE and token counts against the reference tokenizer libraries."""

import base64
from hashlib import sha256
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex

from eventloom.llm.byte_bpe import Vocabulary, encode, with_decoded
from eventloom.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer, build_encoding
from eventloom.llm.queries import (
    RANK_FILE,
    WORD_TOKENIZER_FILE,
    document_token_counts,
    token_digests,
)
from eventloom.llm.token_counts import (
    LengthTable,
    TokenCounter,
    fit_counter,
    load_tokenizer,
    with_token_count,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    create_documents_df,
    tokenizer_file,
)
from tests.support import assert_same_rows

# Synthetic fragments whose pre-tokenization depends on the surrounding text.
FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd l s a Z 7 . , ! ?".split(),
    *"é e\u0301 \u0301 Σ İ 漢 🙂 \u0558 \U00011de0 \uffff".split(),
    *[" ", " ", "  ", "\n", "\r\n", "\t", "\x00", "\x1c", "\x85", "\u00a0", "\u2003"],
    *["<|endoftext|>", "<|ENDOFTEXT|>", " the", "Word", "1234567", "x" * 40, " " * 40],
]


def generate_edge_case_texts(count):
    rng = Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(70))) for _ in range(count)]


def reference_encoding():
    lines = map(bytes.split, tokenizer_file(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return build_encoding(SPLIT_PATTERN, ranks)


def expected_round_trips(rows):
    encode_text = reference_encoding().encode_ordinary
    return [
        {
            "doc_id": doc_id,
            "token_ids": encode_text(text or ""),
            "decoded": (text or "").encode(),
        }
        for doc_id, text, *_ in rows
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(RANK_FILE))


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_file(WORD_TOKENIZER_FILE))


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_token_digests_match_reference(spark, sample_dir, documents):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(row["token_ids"]),
            "ids_sha256": sha256(
                " ".join(map(str, row["token_ids"])).encode()
            ).hexdigest(),
            "decoded_sha256": sha256(row["decoded"]).hexdigest(),
        }
        for row in expected_round_trips(
            (doc_id, row["text"]) for doc_id, row in documents.items()
        )
    ]
    assert_same_rows(token_digests(spark, sample_dir), expected)


def test_pre_token_boundaries_match_split_pattern():
    texts = [
        "".join(text)
        for size in range(6)
        for text in product("'lsé7! \n\u3000", repeat=size)
    ]
    pre_tokens = [
        match.encode() for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]
    boundaries = PreTokenizer().boundaries([text.encode() for text in texts])
    assert boundaries.tolist() == list(accumulate(map(len, pre_tokens), initial=0))


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(8, 8), (13, 11), (61, 50), (9999, 99)]
)
def test_token_ids_are_independent_of_chunking(
    spark, vocabulary, chunk_bytes, overlap_bytes
):
    texts = [*generate_edge_case_texts(1_500), "9" * 200]
    encoded_df = encode(
        create_documents_df(spark, texts), vocabulary, chunk_bytes, overlap_bytes
    )
    assert_same_rows(
        with_decoded(encoded_df, vocabulary), expected_round_trips(enumerate(texts))
    )


def test_chunk_boundaries_resynchronize_for_prose_but_not_within_a_long_word(
    vocabulary,
):
    chunks = pa.array([b"plain words, and more of them. " * 9, b"x" * 270])
    encoded = vocabulary.encode_chunks(chunks, pa.array([40, 40]), pa.array([40, 40]))
    assert encoded.field("in_step").to_pylist() == [True, False]


def test_encoding_handles_edge_case_rows(odd_docs, no_docs, vocabulary):
    assert_same_rows(
        with_decoded(encode(odd_docs, vocabulary), vocabulary),
        expected_round_trips(EDGE_CASE_ROWS),
    )
    assert encode(no_docs, vocabulary).isEmpty()


def test_decoding_returns_raw_bytes(spark, vocabulary):
    lead_byte_id = reference_encoding().encode_single_token(b"\xe6")
    df = spark.createDataFrame(
        [([lead_byte_id],), ([],), (None,), ([None],)], "token_ids ARRAY<INT>"
    )
    decoded_rows = with_decoded(df, vocabulary).collect()
    assert [row.decoded for row in decoded_rows] == [b"\xe6", b"", b"", None]


def test_invalid_utf8_reads_as_the_replacement_character(spark, vocabulary, tokenizer):
    # These bytes are intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    decoded_df = with_decoded(encode(docs_df, vocabulary), vocabulary)
    assert_same_rows(decoded_df, expected_round_trips([(1, "a\ufffdb")]))
    row = with_token_count(docs_df, fit_counter(docs_df, tokenizer)).first()
    assert row.n_tokens == reference_token_count(tokenizer, "a\ufffdb")


def test_document_token_counts_match_reference(spark, sample_dir, documents, tokenizer):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": (count := reference_token_count(tokenizer, row["text"])),
            "over_limit": count > 2_048,
        }
        for doc_id, row in documents.items()
    ]
    assert_same_rows(document_token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("table_entries", "cache_entries"), [(0, 0), (20, 50), (10_000, 10_000)]
)
def test_counts_are_independent_of_table_and_cache_size(
    spark, tokenizer, table_entries, cache_entries
):
    docs_df = create_documents_df(spark, generate_edge_case_texts(1_500))
    counts_df = with_token_count(
        docs_df, fit_counter(docs_df, tokenizer, table_entries, cache_entries)
    )
    assert all(
        row.n_tokens == reference_token_count(tokenizer, row.text)
        for row in counts_df.collect()
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def in_table(counter, pre_token):
    return (
        counter.table.look_up(pre_token, np.array([0]), np.array([len(pre_token)]))[0]
        >= 0
    )


def test_lookup_table_is_fitted_on_full_text_of_long_documents(spark, tokenizer):
    docs_df = create_documents_df(spark, ["long " * 50_000, *["short " * 1_000] * 10])
    counter = fit_counter(docs_df, tokenizer, table_entries=1)
    assert in_table(counter, b"long") and not in_table(counter, b"short")


def test_lookup_table_keeps_heavy_hitters_when_frequency_summaries_overflow(
    spark, tokenizer
):
    text_expr = "if(id % 5000 = 0, repeat(concat('often', id, ' '), 1500), concat('once', id)) AS text"
    docs_df = spark.range(0, 100_000, numPartitions=4).selectExpr(
        "id AS doc_id", text_expr
    )
    counter = fit_counter(docs_df, tokenizer, table_entries=20)
    assert all(
        in_table(counter, b"often%d" % doc_id) for doc_id in range(0, 100_000, 5_000)
    )


def test_frequency_summaries_are_merged_across_partitions(spark, tokenizer):
    text_expr = "concat(repeat(concat('own', id, ' '), 3), 'shared shared') AS text"
    docs_df = spark.range(0, 4, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    assert in_table(fit_counter(docs_df, tokenizer, table_entries=1), b"shared")


def test_lookup_table_requires_exact_pre_token_match(tokenizer):
    # Use impossible token counts to distinguish table hits from tokenizer fallbacks.
    table = LengthTable([b"a", b"fifteen_letters"], np.array([100, 200]))
    texts = ["a", "a\x00", "fifteen_letters", "fifteen_letters_", "a,"]
    counts = TokenCounter(tokenizer, table, 10).count_tokens(
        pa.array(texts, pa.binary())
    )
    fallback_counts = [reference_token_count(tokenizer, text) for text in texts]
    assert counts.to_pylist() == [100, fallback_counts[1], 200, fallback_counts[3], 101]


def test_token_counting_handles_edge_case_rows(odd_docs, no_docs, tokenizer):
    rows = with_token_count(odd_docs, fit_counter(odd_docs, tokenizer)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.n_tokens == reference_token_count(tokenizer, row.text) for row in rows
    )
    assert with_token_count(no_docs, fit_counter(no_docs, tokenizer)).isEmpty()


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
