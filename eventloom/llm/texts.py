"""Definitions of text encoding, word boundaries and document keys shared by all operators."""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 256 * 1024

_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def identity() -> Column:
    """Return a non-null join key of id and text hash, shared by duplicate rows of a document."""
    # Match the type read back from a table, or joining with one would trigger a second shuffle.
    stored_type = "STRUCT<doc_id BIGINT, text_hash BIGINT>"
    return struct("doc_id", xxhash64(text_bytes())).cast(stored_type)


def iter_text_blocks(text: bytes) -> Iterator[bytes]:
    """Yield the full text in blocks of about ``BLOCK_BYTES``, splitting only at whitespace."""
    start = 0
    while start < len(text):
        delimiter = _WHITESPACE.search(text, start + BLOCK_BYTES)
        end = delimiter.start() if delimiter else len(text)
        yield text[start:end]
        start = end
