"""Exact token counts using map-side pre-token lookups, without shuffling texts.

Texts are split at whitespace and between a letter and a punctuation mark. The tokenizer's own
pre-tokenizer splits there too, so the parts' token counts sum to the text's. The few parts that it
would split further, such as ``don't``, are looked up whole.

Lookups check a broadcast hash table of frequent pre-tokens first, then a per-worker cache. Misses
fall back to the tokenizer, so the two tiers affect performance but never the counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from eventloom.llm.texts import iter_text_blocks, text_bytes
from eventloom.llm.workers import batch_function, limit_arrow_batch_size, share

TABLE_ENTRIES = 500_000
CACHE_ENTRIES = 250_000

_KEY_BYTES = 15
_MAX_CACHED_BYTES = 64
_SUMMARY_ROWS_PER_BATCH = 65_536
_PUNCTUATION = ".,;:!?"
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(_PUNCTUATION, _MARK),
}
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class LengthTable:
    """An open-addressing hash table that maps pre-tokens of up to 15 bytes to their token counts.

    Each slot takes 17 bytes and stores the full key, so hash collisions never cause false matches.
    There are two to four slots per entry.
    """

    def __init__(self, pre_tokens: Sequence[bytes], lengths: np.ndarray):
        self._bits = max(1, (2 * len(pre_tokens)).bit_length())
        self._low, self._high = np.zeros((2, 1 << self._bits), np.uint64)
        self._lengths = np.zeros(1 << self._bits, np.uint8)
        sizes = np.array([len(pre_token) for pre_token in pre_tokens], np.intp)
        low, high = _pack_keys(
            b"".join(pre_tokens), sizes.cumsum() - sizes, sizes.cumsum()
        )
        pending = np.arange(len(sizes))
        slots = self._first_slots(low, high)
        while len(pending):
            to_insert = np.unique(slots, return_index=True)[1]
            to_insert = to_insert[self._high[slots[to_insert]] == 0]
            free_slots = slots[to_insert]
            key_indices = pending[to_insert]
            self._low[free_slots], self._high[free_slots] = (
                low[key_indices],
                high[key_indices],
            )
            self._lengths[free_slots] = lengths[key_indices]
            pending = np.delete(pending, to_insert)
            slots = self._next(np.delete(slots, to_insert))

    def look_up(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the token count for each span of ``data``, or -1 if it is not in the table."""
        low, high = _pack_keys(data, starts, ends)
        lengths = np.full(len(starts), -1)
        pending = np.arange(len(starts))
        slots = self._first_slots(low, high)
        while len(pending):
            stored_high = self._high[slots]
            is_hit = (stored_high == high[pending]) & (self._low[slots] == low[pending])
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            is_collision = ~is_hit & (stored_high != 0)
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])
        return lengths

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        hashes = (low * _HASH_MULTIPLIERS[0] ^ high) * _HASH_MULTIPLIERS[1]
        return (hashes >> 64 - self._bits).astype(np.intp)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << self._bits) - 1


class TokenCounter:
    """Counts tokens using a lookup table and a cache, falling back to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, table: LengthTable, cache_entries: int):
        self.tokenizer, self.table = tokenizer, table
        self._cache: dict[bytes, int] = {}
        self._cache_entries = cache_entries

    def count_tokens(self, texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        offsets = np.cumsum([0, *(len(text) + 1 for text in text_list)])
        counts = np.zeros(len(text_list), np.int64)
        for block in iter_text_blocks(b" ".join(text_list)):
            starts, ends = _find_pre_token_spans(block)
            lengths = self.table.look_up(block, starts, ends)
            is_miss = lengths < 0
            lengths[is_miss] = self._through_cache(
                _slice_spans(block, starts[is_miss], ends[is_miss])
            )
            counts += np.diff(
                np.append(0, lengths.cumsum())[np.searchsorted(starts, offsets)]
            )
            offsets -= len(block)
        return pa.array(counts)

    def _through_cache(self, pre_tokens: list[bytes]) -> list[int]:
        if len(self._cache) > self._cache_entries:
            self._cache.clear()
        misses = list(set(pre_tokens).difference(self._cache))
        self._cache.update(
            zip(misses, _encoded_lengths(self.tokenizer, misses).tolist())
        )
        lengths = [self._cache[pre_token] for pre_token in pre_tokens]
        for pre_token in misses:
            if len(pre_token) > _MAX_CACHED_BYTES:
                del self._cache[pre_token]
        return lengths


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a ``tokenizers`` file and validate that it drops whitespace and splits at punctuation."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    test_text = " \n ".join(
        [*(f"Two words{mark}{mark}s" for mark in _PUNCTUATION), *special_tokens]
    ).encode()
    pre_tokens = [
        part.decode()
        for part in _slice_spans(test_text, *_find_pre_token_spans(test_text))
    ]
    expected = tokenizer.encode(test_text.decode(), add_special_tokens=False)
    if (
        expected.ids
        != tokenizer.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        ).ids
    ):
        raise ValueError(
            f"the tokens of {path} reach across white space or punctuation"
        )
    return tokenizer


def fit_counter(
    docs: DataFrame,
    tokenizer: Tokenizer,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
) -> TokenCounter:
    """Build a token counter whose lookup table holds the most frequent pre-tokens in ``docs``.

    Each partition reduces its full texts to a Misra-Gries summary with ``2 * table_entries``
    counters, and only the summaries are shuffled and summed. Each frequency is underestimated by at
    most the corpus's pre-token count divided by the number of counters. With the default
    ``table_entries``, the table takes at most 18 MB.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    with_lengths = partial(_with_lengths, share(spark, tokenizer))
    heavy_hitters = (
        docs.select(text_bytes().alias("text"))
        .mapInArrow(
            partial(_find_heavy_hitters, 2 * table_entries),
            "pre_token BINARY, seen BIGINT",
        )
        .groupBy("pre_token")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(desc("seen"), "pre_token")
        .limit(table_entries)
        .mapInArrow(with_lengths, "pre_token BINARY, length BIGINT")
        .toArrow()
    )
    table = LengthTable(
        heavy_hitters["pre_token"].to_pylist(), heavy_hitters["length"].to_numpy()
    )
    return TokenCounter(tokenizer, table, cache_entries)


def with_token_count(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without adding special tokens.

    A special token that appears in the text counts as one token. Null, empty and blank texts have
    zero tokens, and invalid UTF-8 is decoded as U+FFFD. Rows are counted independently, so
    duplicates get the same count and empty input produces an empty result.
    """
    count_udf = batch_function(docs.sparkSession, counter.count_tokens, pa.int64())
    return docs.withColumn("n_tokens", count_udf(text_bytes()))


def _find_heavy_hitters(
    counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries summary.

    Partial summaries are merged whenever they exceed ``2 * counters`` rows in total.
    """
    summaries, buffered_rows = [], 0
    for batch in batches:
        for block in iter_text_blocks(b" ".join(batch["text"].to_pylist())):
            if len(block_counts := _count_pre_tokens(block)):
                summaries.append(block_counts)
                buffered_rows += len(block_counts)
            if buffered_rows > 2 * counters:
                summaries = [_merge_summaries(summaries, counters)]
                buffered_rows = len(summaries[0])
    if buffered_rows:
        yield from _merge_summaries(summaries, counters).to_batches(
            _SUMMARY_ROWS_PER_BATCH
        )


def _count_pre_tokens(block: bytes) -> pa.Table:
    """Count occurrences of each pre-token in ``block`` that is short enough for the lookup table."""
    starts, ends = _find_pre_token_spans(block)
    # Separators and pre-tokens alternate, starting with a separator.
    offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    value_counts = pc.value_counts(
        segments.take(2 * np.flatnonzero(ends - starts <= _KEY_BYTES) + 1)
    )
    pre_tokens, counts = value_counts.flatten()
    return pa.table({"pre_token": pre_tokens.cast(pa.binary()), "seen": counts})


def _merge_summaries(summaries: Sequence[pa.Table], counters: int) -> pa.Table:
    """Sum the summaries, then decrement all counts equally until at most ``counters`` are positive."""
    grouped = pa.concat_tables(summaries).group_by("pre_token", use_threads=False)
    sums = grouped.aggregate([("seen", "sum")])
    counts = sums["seen_sum"].to_numpy()
    if len(counts) > counters:
        counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
    return pa.table({"pre_token": sums["pre_token"], "seen": counts}).filter(counts > 0)


def _with_lengths(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = _encoded_lengths(tokenizer.value, batch["pre_token"].to_pylist())
        output_batch = pa.record_batch(
            {"pre_token": batch["pre_token"], "length": lengths}
        )
        yield output_batch.filter(lengths <= np.iinfo(np.uint8).max)


def _encoded_lengths(tokenizer: Tokenizer, pre_tokens: Sequence[bytes]) -> np.ndarray:
    lengths = np.zeros(len(pre_tokens), np.int64)
    for start in range(0, len(pre_tokens), 512):
        words = [
            word.decode(errors="replace") for word in pre_tokens[start : start + 512]
        ]
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        np.add.at(lengths, start + np.array(encoded.word_ids, np.intp), 1)
    return lengths


def _find_pre_token_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the pre-tokens."""
    byte_classes = np.frombuffer(
        (b" " + data + b" ").translate(_BYTE_CLASSES), np.uint8
    )
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_punct_boundary = (prev_class == _LETTER) & (next_class == _MARK)
    is_start = (prev_class == _SPACE) & (next_class != _SPACE) | is_punct_boundary
    is_end = (prev_class != _SPACE) & (next_class == _SPACE) | is_punct_boundary
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def _slice_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _pack_keys(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each span's first 15 bytes and its size into two 64-bit words.

    Longer spans are given size 16, so they never match a table entry.
    """
    windows = np.ndarray(len(data) + 8, "<u8", data + bytes(16), strides=1)
    sizes = np.minimum(ends - starts, _KEY_BYTES + 1)
    low = windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return low, high | sizes.astype(np.uint64) << 56
