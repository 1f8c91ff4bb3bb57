"""Queries that run each operator on a full table with production settings and report key columns.

Tables are read from ``<data_dir>/<name>.parquet``. Tokenizer files are read from ``tokenizer_dir``,
which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from eventloom.llm.byte_bpe import Vocabulary, encode
from eventloom.llm.exact_dedup import HashIndex
from eventloom.llm.language import fit_language_model, with_language
from eventloom.llm.mixing import assign_weights_round_robin, with_mix
from eventloom.llm.neighbours import PermutationIndex
from eventloom.llm.quality import fit_quality_model, with_quality_score
from eventloom.llm.sharding import assign_shards
from eventloom.llm.simhash import find_near_duplicates
from eventloom.llm.texts import text_bytes, word_count
from eventloom.llm.token_counts import fit_counter, load_tokenizer, with_token_count
from eventloom.operators.skew import repartition_small_input
from eventloom.sources.datasets import read_dataset
from eventloom.workspace import materialize

SHARDS = 8
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
QUERY_ID_STRIDE = 100
NUM_NEIGHBOURS = 10
CONTEXT_TOKENS = 2_048
RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of roughly equal byte size."""
    return assign_shards(read_dataset(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected if their fingerprints have a Hamming distance of at most two.
    """
    return find_near_duplicates(
        _read_repartitioned_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third is held out of training to measure accuracy."""
    held_out = _assign_fold(3) == 1
    model = fit_language_model(
        read_dataset(spark, data_dir, "documents").where(~held_out)
    )
    return with_language(_read_repartitioned_documents(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document to keep."""
    return HashIndex.build(read_dataset(spark, data_dir, "documents")).verdicts()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    return tokenize_with_digests(
        _read_repartitioned_documents(spark, data_dir), tokenizer_dir
    ).drop("token_ids")


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, with digests to verify the encode/decode round trip."""
    vocabulary = Vocabulary.load(_get_tokenizer_path(tokenizer_dir, RANK_FILE))
    return encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth is held out of training to measure accuracy."""
    held_out = _assign_fold(5) == 0
    labels = read_dataset(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_model(
        read_dataset(spark, data_dir, "documents"), labels.where(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return with_quality_score(
        _read_repartitioned_documents(spark, data_dir), model
    ).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 1.5 times the corpus size."""
    docs = _read_repartitioned_documents(spark, data_dir)
    sizes_df = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix_df = with_mix(
        sizes_df,
        assign_weights_round_robin(sizes_df, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_COPIES,
    )
    return mix_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    index = PermutationIndex.build(embeddings, neighbours=NUM_NEIGHBOURS)
    queries = embeddings.where(col("vec_id") % QUERY_ID_STRIDE == 0)
    return index.search(queries, NUM_NEIGHBOURS).drop("footrule")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context."""
    tokenizer = load_tokenizer(_get_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE))
    counter = fit_counter(read_dataset(spark, data_dir, "documents"), tokenizer)
    return with_token_count(
        _read_repartitioned_documents(spark, data_dir), counter
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_dataset(spark, data_dir, "documents"), ["doc_id"]
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
