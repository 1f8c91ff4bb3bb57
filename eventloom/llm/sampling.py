"""Seeded samples of bounded size, for fitting models.

Rows are selected by hash, so sampling is deterministic across task retries and partitionings.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from eventloom.llm.texts import text_bytes

MAX_LABELS = 1_000


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly, or return all rows if they fit within the limit."""
    return _take_lowest_draws(
        df, hash_uniform(seed, *key_cols) * (df.count() / max_rows), max_rows
    )


def stratified_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int
) -> tuple[DataFrame, dict[Any, int]]:
    """Return a sample of up to ``max_rows`` rows balanced by ``label``, and the count per label.

    The counts cover the full table. Rows with a null label are excluded.
    """
    labelled_df = df.where("label IS NOT NULL")
    counts = dict(
        labelled_df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are over {MAX_LABELS} different labels")
    if not counts:
        return _take_lowest_draws(labelled_df, lit(0.0), 0), counts
    count_by_label = create_map(
        *(lit(item) for pair in counts.items() for item in pair)
    )
    scaled_draw = (
        hash_uniform(seed, *key_cols)
        * count_by_label[col("label")]
        * (len(counts) / max_rows)
    )
    return _take_lowest_draws(labelled_df, scaled_draw, max_rows), counts


def sample_excerpt(max_bytes: int) -> Column:
    """Return ``max_bytes`` bytes of ``text`` from a hash-derived offset, or all of a shorter text."""
    num_offsets = greatest(length(text_bytes()) - (max_bytes - 1), lit(1))
    start = pmod(xxhash64(text_bytes()), num_offsets).cast("int")
    return substring(text_bytes(), start + 1, max_bytes)


def _take_lowest_draws(df: DataFrame, scaled_draw: Column, max_rows: int) -> DataFrame:
    # Filter first so that tasks emit about ``max_rows`` rows in total rather than per task.
    return (
        df.withColumn("turn", scaled_draw)
        .where("turn < 1")
        .orderBy("turn")
        .limit(max_rows)
    )
