"""Byte-level BPE over overlapping chunks, so long texts can be encoded in parallel.

Adjacent chunks share an overlap, so both compute the same split point (*seam*): the last stable
boundary found by pre-tokenizing the overlap alone. The later chunk starts there. The earlier chunk
checks that its own pre-tokens align with the split point, and each encodes its own side. If they
are misaligned, for example inside a pre-token longer than the overlap, the rest of the text is
re-tokenized as a whole. Token IDs never depend on how the text is chunked.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8, octet_length

from eventloom.llm.pre_tokens import PreTokenizer, build_encoding
from eventloom.llm.texts import identity, text_bytes
from eventloom.llm.workers import batch_function

CHUNK_BYTES = 32 * 1024
OVERLAP_BYTES = 256

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_TYPE = pa.struct({"ids": _TOKEN_IDS_TYPE, "in_step": pa.bool_()})
_PIECE_CACHE_SIZE = 131_072
_MAX_CACHED_PIECE_BYTES = 64
# Truncating a text can change its last pre-tokens, e.g. "'ll" becomes "'" and "l".
_UNSTABLE_PIECES = 2


class Vocabulary:
    """A byte-level BPE vocabulary whose merge ranks are also the token IDs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer()

    def __getstate__(self) -> dict:
        """Exclude caches from the pickled state; each worker builds its own."""
        return {"_ranks": self._ranks, "_splitter": self._splitter}

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a rank file containing one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_chunks(
        self, chunks: pa.Array, heads: pa.Array, tails: pa.Array
    ) -> pa.Array:
        """Encode each chunk between its split points.

        ``heads`` and ``tails`` are the leading and trailing overlap sizes in bytes.
        """
        texts, lookahead_sizes = [], []
        for chunk, head, tail in zip(
            chunks.to_pylist(), heads.to_pylist(), tails.to_pylist()
        ):
            start = self._seam(chunk[:head]) if head else 0
            end = len(chunk) - tail + self._seam(chunk[-tail:]) if tail else len(chunk)
            texts.append(_drop_invalid_utf8(chunk[start:]) if tail else chunk[start:])
            lookahead_sizes.append(start + len(texts[-1]) - end)
        return self._encode_up_to_seams(texts, np.array(lookahead_sizes, np.int64))

    def stitch(self, prefix_ids: pa.Array, suffix_ids: pa.Array) -> pa.Array:
        """Decode and re-encode ``suffix_ids``, then append them to the aligned ``prefix_ids``."""
        texts = self.decode(suffix_ids).to_pylist()
        reencoded = self._encode_up_to_seams(
            texts, np.zeros(len(texts), np.int64)
        ).field("ids")
        merged = (
            np.concatenate([prefix.values, suffix.values])
            for prefix, suffix in zip(prefix_ids, reencoded)
        )
        return pa.array(merged, _TOKEN_IDS_TYPE)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to its concatenated raw bytes."""
        tokens = pa.ListArray.from_arrays(
            id_lists.offsets, self._tokens.take(id_lists.values)
        )
        return pc.binary_join(tokens, b"")

    def _seam(self, overlap: bytes) -> int:
        """Return the split point's offset in ``overlap``, which may start or end mid-character."""
        char_start = next(
            offset for offset, byte in enumerate(overlap) if byte & 0xC0 != 0x80
        )
        stable_bounds = self._splitter.boundaries([_drop_invalid_utf8(overlap)])[
            :-_UNSTABLE_PIECES
        ]
        return char_start + int(stable_bounds.max(initial=0))

    def _encode_up_to_seams(
        self, texts: list[bytes], lookahead_sizes: np.ndarray
    ) -> pa.Array:
        """Encode each text up to its split point and flag whether that is a stable boundary."""
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_points = text_offsets[1:] - lookahead_sizes
        bounds = self._splitter.boundaries(texts)
        split_indices = np.searchsorted(bounds, split_points)
        is_boundary = bounds[split_indices] == split_points
        is_stable = (
            np.searchsorted(bounds, text_offsets[1:]) - split_indices
            >= _UNSTABLE_PIECES
        )
        is_aligned = pa.array(is_boundary & (is_stable | (lookahead_sizes == 0)))

        # Cut misaligned pre-tokens at the split point so the IDs still decode to the original text.
        bounds = np.insert(
            bounds, split_indices[~is_boundary], split_points[~is_boundary]
        )
        buffers = pa.py_buffer(bounds), pa.py_buffer(b"".join(texts))
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)
        is_before_split = bounds[:-1] < split_points.repeat(
            np.diff(np.searchsorted(bounds, text_offsets))
        )
        piece_ids = self._encode_pieces(pieces.filter(is_before_split))
        id_offsets = piece_ids.offsets.take(
            np.searchsorted(bounds[:-1][is_before_split], text_offsets)
        )
        ids = pa.ListArray.from_arrays(id_offsets, piece_ids.values)
        return pa.StructArray.from_arrays([ids, is_aligned], type=_CHUNK_TYPE)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each pre-token, running BPE or a cache lookup once per distinct value."""
        distinct = pieces.dictionary_encode()
        merge = self._merge_cached
        packed = [
            (
                merge(piece)
                if len(piece) <= _MAX_CACHED_PIECE_BYTES
                else merge.__wrapped__(piece)
            )
            for piece in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        offsets = np.append(0, np.fromiter(map(len, packed), np.int64).cumsum() // 4)
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids).take(
            distinct.indices
        )

    @cached_property
    def _merge_cached(self) -> Callable[[str], bytes]:
        """An LRU-cached function that encodes a pre-token to packed IDs, merging in rank order."""
        merge = build_encoding(r"(?s).+", self._ranks).encode_ordinary
        return lru_cache(_PIECE_CACHE_SIZE)(
            lambda piece: array("i", merge(piece)).tobytes()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning ``doc_id`` and ``token_ids``.

    Null or empty text produces no IDs, and invalid UTF-8 is replaced with U+FFFD. There is exactly
    one output row per input row, even for duplicate rows and null or duplicate IDs, so empty input
    gives empty output. Only texts that span multiple chunks require a shuffle.

    ``round_trip`` adds the :func:`with_decoded` column while the IDs are still in the worker.
    """
    if not 8 <= overlap_bytes <= chunk_bytes:
        raise ValueError(
            "the overlap must be at least 8 bytes, and no longer than a chunk"
        )
    result_type = pa.struct(
        {"token_ids": _TOKEN_IDS_TYPE}
        | ({"decoded": pa.binary()} if round_trip else {})
    )

    def build_result(ids: pa.Array) -> pa.Array:
        columns = [ids, vocabulary.decode(ids)] if round_trip else [ids]
        return pa.StructArray.from_arrays(columns, type=result_type)

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        no_overlap = pa.repeat(0, len(texts))
        return build_result(
            vocabulary.encode_chunks(texts, no_overlap, no_overlap).field("ids")
        )

    def merge_ids(prefix_ids: pa.Array, suffix_ids: pa.Array) -> pa.Array:
        return build_result(vocabulary.stitch(prefix_ids, suffix_ids))

    make_udf = partial(batch_function, docs.sparkSession)
    utf8_bytes = make_valid_utf8(text_bytes().cast("string")).cast("binary")
    is_long = coalesce(octet_length("text"), lit(0)) > chunk_bytes + overlap_bytes
    short_result = make_udf(encode_short_texts, result_type)(utf8_bytes).alias("result")
    short_df = docs.where(~is_long).select("doc_id", short_result)

    long_df = docs.where(is_long).select(
        identity().alias("key"), utf8_bytes.alias("data")
    )
    encoded = make_udf(vocabulary.encode_chunks, _CHUNK_TYPE)(
        "chunk", "head", "tail"
    ).alias("encoded")
    chunks_df = _split_into_chunks(long_df, chunk_bytes, overlap_bytes).select(
        "key", "repeats", "chunk_no", encoded
    )
    return short_df.union(
        _stitch_chunks(chunks_df, make_udf(merge_ids, result_type))
    ).select("doc_id", "result.*")


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes of ``token_ids``, which may hold partial characters.

    A null or empty list decodes to empty bytes, and a null token ID makes the result null. An
    out-of-range token ID raises an error.
    """
    decode_udf = batch_function(df.sparkSession, vocabulary.decode, pa.binary())
    return df.withColumn("decoded", decode_udf("token_ids"))


def _split_into_chunks(texts_df: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks and shuffle them across tasks.

    Chunks of duplicate rows are deduplicated, with the row count stored in ``repeats``.
    """
    last_index_sql = f"int((length(data) - {overlap + 1}) DIV {size})"
    chunks_sql = f"transform(sequence(0, {last_index_sql}), n -> substring(data, n * {size} + 1, {size + overlap}))"
    return (
        texts_df.selectExpr(
            "key", f"{last_index_sql} AS last", f"{chunks_sql} AS chunks"
        )
        .selectExpr("key", "last", "posexplode_outer(chunks) AS (chunk_no, chunk)")
        .groupBy("key", "chunk_no", "last", "chunk")
        .count()
        .selectExpr(
            "*",
            "count AS repeats",
            f"if(chunk_no = 0, 0, {overlap}) AS head",
            f"if(chunk_no = last, 0, {overlap}) AS tail",
        )
    )


def _stitch_chunks(
    chunks_df: DataFrame, merge_udf: Callable[[Column, Column], Column]
) -> DataFrame:
    """Concatenate each text's token IDs, re-encoding from the first misaligned chunk onward."""
    texts_df = (
        chunks_df.groupBy("key", "repeats")
        .agg(
            expr("sort_array(collect_list(struct(chunk_no, encoded))).encoded AS parts")
        )
        .withColumn(
            "sure",
            expr("int(array_position(parts.in_step || array(false), false)) - 1"),
        )
    )
    prefix_ids = expr("flatten(slice(parts.ids, 1, sure))")
    suffix_ids = expr("flatten(slice(parts.ids, sure + 1, size(parts)))")
    return (
        texts_df.select(
            "key.doc_id", "repeats", merge_udf(prefix_ids, suffix_ids).alias("result")
        )
        .withColumn("repeats", expr("explode(sequence(1, repeats))"))
        .drop("repeats")
    )


def _drop_invalid_utf8(data: bytes) -> bytes:
    return data.decode(errors="ignore").encode()
