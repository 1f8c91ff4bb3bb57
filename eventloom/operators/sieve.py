"""Key lookups that use a Bloom filter to avoid shuffling a large table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from eventloom.workspace import materialize

# Maximum number of rows to broadcast. Far more keys than this only raise the false positive rate.
_WORDS = 1 << 19
# Offsets of the six-bit fields in a key's hash that select which bits to set.
_HASH_BIT_OFFSETS = (32, 40, 48)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table of bounded size, where each key sets three bits of one word.

    Null is treated as a regular key value.
    """

    _words: DataFrame
    _hash: Column

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        # Equal numbers of different types hash differently, so cast probe keys to the build types.
        key_hash = xxhash64(
            *(col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        by_word = rows.groupBy(pmod(key_hash, _WORDS).alias("_word"))
        return cls(by_word.agg(bit_or(_bits(key_hash)).alias("_set")), key_hash)

    def materialized(self) -> Self:
        """Return a materialized copy of the filter that can be reused without recomputation."""
        return replace(self, _words=materialize(self._words))

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` whose key is in the filter, plus possible false positives."""
        return self._sifted(rows, True)

    def misses(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` excluded by :meth:`hits`, whose keys are definitely absent."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        bitmask = _bits(self._hash)
        return (
            rows.withColumn("_word", pmod(self._hash, _WORDS))
            .join(broadcast(self._words), "_word", "left")
            .where(col("_set").bitwiseAND(bitmask).eqNullSafe(bitmask) == keep_matches)
            .select(*rows.columns)
        )


def fetch_few(wanted: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each ``wanted`` row to the remaining columns for its key in ``rows``.

    ``rows`` is deduplicated by key. ``wanted`` is read twice.
    """
    return _join_full_rows(wanted, BloomFilter.of(wanted, keys).hits(rows), keys)


def fetch_most(kept: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full ``rows`` for ``kept``, a projected subset with at most one row per key.

    Keys with no dropped rows need no join, so only the other rows are shuffled with all columns.
    """
    count_deltas = rows.selectExpr(*keys, "1 AS _lost").union(
        kept.selectExpr(*keys, "-1")
    )
    affected_keys = (
        count_deltas.groupBy(*keys)
        .agg(F.sum("_lost").alias("_lost"))
        .where("_lost > 0")
    )
    bloom_filter = BloomFilter.of(affected_keys, keys).materialized()
    joined_df = _join_full_rows(
        bloom_filter.hits(kept), bloom_filter.hits(rows), kept.columns
    )
    return bloom_filter.misses(rows).unionByName(joined_df)


def _join_full_rows(
    wanted: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_key = struct(*keys)
    lookup_df = rows.withColumn("_key", join_key).drop(*keys).dropDuplicates(["_key"])
    return wanted.withColumn("_key", join_key).join(lookup_df, "_key").drop("_key")


def _bits(key_hash: Column) -> Column:
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    one = lit(1).cast("long")
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
