"""Tests for language identification and the quality classifier."""

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import byte_cnn, language
from eventloom.llm.byte_cnn import ByteCNN
from eventloom.llm.language import (
    fit_language_model,
    filter_identified_languages,
    with_language,
)
from eventloom.llm.quality import fit_quality_model, with_quality_score
from eventloom.llm.queries import document_languages, quality_scores
from eventloom.llm.sampling import stratified_sample
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, collect_rows, table_rows

LABEL_SCHEMA = "doc_id BIGINT, label INT"


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_synthetic_text(language_id, num_words, seed=0):
    """Generate text in a synthetic language whose syllables are seeded by `language_id`."""
    choose = Random(language_id).choices
    syllables = ["".join(choose("bdfgklmnprst") + choose("aeiou")) for _ in range(12)]
    rng = Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def test_stratified_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    df = spark.range(5_000).selectExpr(
        "id", "if(id < 3, 'rare', if(id < 9, NULL, 'x')) label"
    )
    sample_df, counts = stratified_sample(df, ["id"], 100, seed=1)
    assert counts == {"rare": 3, "x": 4_991}
    assert (
        25 < sample_df.count() <= 100 and sample_df.where("label = 'rare'").count() == 3
    )
    assert_same_rows(
        stratified_sample(df.repartition(7), ["id"], 100, seed=1)[0], sample_df
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir, documents):
    rows = collect_rows(document_languages(spark, sample_dir))
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        n: fold(n, 3) == 1 for n in documents
    }
    correct = [
        r["lang_pred"] == documents[r["doc_id"]]["lang"] for r in rows if r["held_out"]
    ]
    assert np.mean(correct) > 0.98 and all(0 <= row["score"] <= 1 for row in rows)
    assert np.mean([row["ambiguous"] for row in rows]) < 0.01


@pytest.mark.parametrize("languages", [2, 4, 12])
def test_codewords_meet_min_hamming_distance_and_correct_single_bit_errors(languages):
    model = language.train(
        {f"l{n:02}": generate_synthetic_text(n, 2_000) for n in range(languages)}
    )
    num_bits = model.codewords.shape[1]
    assert (
        min((a != b).sum() for a, b in combinations(model.codewords, 2)) >= num_bits / 3
    )
    for n in range(languages):
        margins = model.margins(generate_synthetic_text(n, 40, seed=1).encode())
        assert model.chances(margins).argmax() == n
        for flip_mask in 1 - 2 * np.eye(num_bits) if languages > 2 else ():
            assert model.chances(margins * flip_mask).argmax() == n


def test_language_prediction_uses_full_text_and_flags_ties_as_ambiguous(spark):
    model = language.train(
        {"a": generate_synthetic_text(1, 2_000), "b": generate_synthetic_text(2, 2_000)}
    )
    mixed_text = (
        f"{generate_synthetic_text(1, 45_000)} {generate_synthetic_text(2, 150_000)}"
    )
    assert (
        with_language(create_documents_df(spark, [mixed_text]), model).first().lang_pred
        == "b"
    )
    tied_model = language.train({"a": "same", "b": "same"})
    prediction = with_language(
        create_documents_df(spark, ["unheard"]), tied_model
    ).first()
    assert (prediction.lang_pred, prediction.score, prediction.ambiguous) == (
        "a",
        0.5,
        True,
    )
    assert filter_identified_languages(
        create_documents_df(spark, ["unheard"]), tied_model
    ).isEmpty()


def test_language_identification_handles_edge_case_rows(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    rows = with_language(odd_docs, model).collect()
    assert model.languages == ("de", "en", "fr") and len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", row.score > 0) == (has_letter, has_letter)
    filtered_df = filter_identified_languages(odd_docs, model)
    assert filtered_df.schema == odd_docs.schema and filtered_df.count() == sum(
        not r.ambiguous for r in rows
    )

    en_model = fit_language_model(odd_docs.where("lang = 'en'"))
    assert {row.lang_pred for row in with_language(odd_docs, en_model).collect()} == {
        "en",
        "und",
    }
    assert filter_identified_languages(odd_docs, fit_language_model(no_docs)).isEmpty()
    assert with_language(no_docs, model).isEmpty()


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir, documents):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(sample_dir, "labels")}
    rows = collect_rows(quality_scores(spark, sample_dir))
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        n: fold(n, 5) == 0 for n in documents
    }
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) > 0.75


@pytest.mark.parametrize("size", [0, 1, 95, 96, 97, 188, 189, 20_000])
def test_chunks_cover_every_convolution_window(size):
    text = Random(size).randbytes(size)
    width = byte_cnn.FILTER_BYTES
    chunks = np.concatenate(list(byte_cnn.iter_chunk_blocks(text))).tolist()
    windows = {
        tuple(chunk[n : n + width]) for chunk in chunks for n in range(len(chunk))
    }
    assert chunks and all(
        tuple(text[n : n + width]) in windows for n in range(size - width + 1)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in ByteCNN.untrained(rng)]
    model = ByteCNN(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = [b"", b"short", b"abcd" * 99, rng.bytes(7_000)]
    labels = np.array([0, 1, 0, 1])

    def loss(**overrides):
        probs = np.array(
            [model._replace(**overrides).probability(text) for text in texts]
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, param, grad in zip(model._fields, model, model.gradient(texts, labels)):
        step = rng.normal(0, 1e-7, param.shape)
        loss_delta = loss(**{name: param + step}) - loss(**{name: param - step})
        assert loss_delta / 2 == pytest.approx((grad * step).sum(), rel=1e-3)


def test_quality_scoring_handles_edge_case_rows(spark, odd_docs, no_docs):
    labels = [
        (1, 0),
        (4, 1),
        (8, 1),
        (8, 1),
        (10, 0),
        (5, None),
        (None, 1),
        (6, 7),
        (404, 0),
    ]
    model = fit_quality_model(
        odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA), steps=60
    )
    rows = with_quality_score(odd_docs, model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[""] < 0.3 < scores["one"]
    assert with_quality_score(no_docs, model).isEmpty()


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, marks, score
):
    model = fit_quality_model(odd_docs, spark.createDataFrame(marks, LABEL_SCHEMA))
    scores_df = (
        with_quality_score(odd_docs, model).select(F.round("score", 6)).distinct()
    )
    assert scores_df.collect() == [(score,)]
