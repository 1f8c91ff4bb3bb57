"""Corpus pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage consumes the output of the previous stage. Every stage except the last returns
unmodified document rows with the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from eventloom.llm.exact_dedup import HashIndex
from eventloom.llm.language import fit_language_model, filter_identified_languages
from eventloom.llm.mixing import mix_sources, assign_weights_round_robin
from eventloom.llm.queries import (
    BUDGET_SHARE,
    MAX_COPIES,
    SOURCE_WEIGHTS,
    tokenize_with_digests,
)
from eventloom.llm.simhash import drop_near_duplicates
from eventloom.operators.skew import repartition_small_input
from eventloom.sources.datasets import read_dataset
from eventloom.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified."""
    return filter_identified_languages(
        repartition_small_input(docs, ["doc_id"]), fit_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the highest ID."""
    return HashIndex.build(docs).documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest ID in each connected component."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their ID."""
    return mix_sources(
        docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_COPIES
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token IDs and a digest of the decoded text."""
    return tokenize_with_digests(repartition_small_input(docs, ["doc_id"]))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
