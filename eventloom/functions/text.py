"""String decoding, normalization and comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, make_valid_utf8, translate


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Compare strings character by character, ignoring case.

    Long s (U+017F) matches ``s``, but sharp s (U+00DF) does not match ``ss``. Neither ``lower``
    nor ``upper`` has these semantics, so this uses a Unicode-aware regex.
    """
    escaped = "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in expected
    )
    return text.rlike(rf"(?iu)\A{escaped}\z")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))
