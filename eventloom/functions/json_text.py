"""Validation and parsing of JSON strings with an unknown schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    when,
    xxhash64,
)

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Some readers treat these as line breaks, but JSON allows them unescaped inside strings.
_UNICODE_LINE_SEPARATORS = "\u0085\u2028\u2029"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the second
    element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    trailing = F.slice(from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 2, 2)
    return coalesce(
        text.rlike(r"\A[ \t\r\n]*\{") & (trailing == array(sentinel)), lit(False)
    )


def on_one_line(text: Column) -> Column:
    """Convert well-formed JSON to equivalent JSON with no raw line breaks."""
    for separator in _UNICODE_LINE_SEPARATORS:
        text = replace(text, lit(separator), lit(f"\\u{ord(separator):04x}"))
    return regexp_replace(text, r"[\r\n]", " ")


def variant_string(col_name: str) -> Column:
    """Extract a string from a variant column, returning null for any other type."""
    return when(schema_of_variant(col_name) == "STRING", col(col_name).cast("string"))
