"""Document quality scoring with a byte-level convolutional network."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from eventloom.llm.byte_cnn import ByteCNN, train
from eventloom.llm.sampling import sample_excerpt, stratified_sample
from eventloom.llm.texts import text_bytes
from eventloom.llm.workers import batch_function


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6_000,
    sample_bytes: int = 4_096,
    steps: int = 600,
    seed: int = 0,
) -> ByteCNN:
    """Fit a classifier on ``docs`` and ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    The sample has at most ``sample_rows`` rows of at most ``sample_bytes`` each. Training is
    class-balanced, and the output bias is then adjusted to the class prior of the full table. Null
    ids, other label values and labels without a document are ignored; null text is treated as empty.
    If a class is missing, every text gets the smoothed positive rate, or 0.5 if there are no labels.
    """
    valid_labels_df = labels.select("doc_id", col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df, class_counts = stratified_sample(
        matched_labels_df, ["doc_id"], sample_rows, seed
    )
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .select("turn", "label", sample_excerpt(sample_bytes).alias("text"))
        .orderBy("turn", "label", "text")
        .take(sample_rows)
    )
    rng = np.random.default_rng(seed)
    targets = np.array([row.label for row in rows])
    if len(set(targets)) == 2:
        model = train([bytes(row.text) for row in rows], targets, steps, rng)
    else:
        model = ByteCNN.untrained(rng)
    prior_log_odds = math.log(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )
    return model._replace(output_bias=model.output_bias + prior_log_odds)


def with_quality_score(docs: DataFrame, model: ByteCNN) -> DataFrame:
    """Add ``score``, the probability of label 1, based only on the full text.

    Null text is scored as empty text, which is one chunk of padding. Rows are scored independently,
    without a shuffle, so duplicates get the same score and empty input stays empty.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    score_udf = batch_function(docs.sparkSession, score_batch, pa.float64())
    return docs.withColumn("score", score_udf(text_bytes()))
