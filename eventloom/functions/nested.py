"""Column expressions for nested values with arbitrary schemas.

Each function inspects the column's type once and builds a native expression, avoiding per-row type
checks and Python execution. Spark represents an Avro union as a struct with fields ``member0``,
``member1`` and so on. These structs resolve to their first non-null member.
"""

import re
from collections.abc import Callable
from functools import partial, reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    flatten,
    format_string,
    get,
    lit,
    map_entries,
    map_values,
    to_json,
    to_variant_object,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from eventloom.functions.json_text import JSON_WRITE_OPTIONS
from eventloom.functions.text import utf8_text

_MATCH_SCHEMA = "struct<kind: string, value: string>"
_BINARY_FIELDS_SCHEMA = "array<struct<path: string, bytes: binary>>"
_CONTAINERS = (StructType, ArrayType, MapType)
_SCALAR_KINDS = {
    IntegralType: "integer",
    FractionalType: "float",
    BooleanType: "boolean",
}

_ColumnBuilder = Callable[[Column, DataType], Column]


def find_field(record: Column, schema: StructType, name: str) -> Column:
    """Return the first value of a field called ``name``, at any depth, as ``struct<kind, value>``.

    Fields are searched in schema order. A matching field shadows all later fields in its struct,
    even when it is null. Structs and arrays of structs are searched; maps and arrays of arrays
    are not. Returns null if there is no match.

    ``kind`` is ``text`` for string and binary values, otherwise ``integer``, ``float``, ``boolean``
    or ``other``. ``value`` is the matched value as a string, or null for a complex type.
    """
    return _search(record, schema, name, _build_match).cast(_MATCH_SCHEMA)


def find_text_field(record: Column, schema: StructType, name: str) -> Column:
    """Like :func:`find_field`, but only for use with :func:`get_match_text` or :func:`is_non_text`.

    If the schema allows only text matches, ``kind`` is a literal, even when there is no match.
    Spark can then constant-fold checks on it, each of which would otherwise repeat the search.
    """
    if not all(map(_is_text, _candidate_types(schema, name))):
        return find_field(record, schema, name)
    text = _search(record, schema, name, normalize).cast("string")
    return F.struct(lit("text").alias("kind"), text.alias("value"))


def get_match_text(match: Column) -> Column:
    """Return the matched value if it is text, otherwise null."""
    return when(match["kind"] == "text", match["value"])


def is_non_text(match: Column) -> Column:
    """Check whether a lookup matched a non-text value. Never returns null."""
    return coalesce(match["kind"] != "text", lit(False))


def normalize(
    value: Column, data_type: DataType, collapse_unions: bool = False
) -> Column:
    """Recursively convert binary values and map keys to strings, leaving other values unchanged.

    With ``collapse_unions``, each union becomes a variant that holds the member's value.
    """

    def convert(child: Column, child_type: DataType) -> Column:
        return normalize(child, child_type, collapse_unions)

    def to_variant(member: Column, member_type: DataType) -> Column:
        converted = convert(member, member_type)
        is_container = isinstance(member_type, _CONTAINERS) and not _is_union(
            member_type
        )
        return (
            to_variant_object(converted) if is_container else converted.cast("variant")
        )

    def needs_conversion(dtype: DataType) -> bool:
        has_non_string_keys = isinstance(dtype, MapType) and not isinstance(
            dtype.keyType, StringType
        )
        return (
            _is_binary(dtype)
            or has_non_string_keys
            or (collapse_unions and _is_union(dtype))
        )

    if not _contains_type(data_type, needs_conversion):
        return value
    if collapse_unions and _is_union(data_type):
        return _apply_to_union_member(value, data_type, to_variant)
    if isinstance(data_type, StructType):
        fields = _fields(value, data_type)
        converted = [convert(child, dtype).alias(name) for name, child, dtype in fields]
        return when(value.isNotNull(), F.struct(*converted))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: convert(item, data_type.elementType))
    if isinstance(data_type, MapType):
        if not isinstance(data_type.keyType, StringType):
            value = transform_keys(value, lambda key, _: utf8_text(key))
        return transform_values(
            value, lambda _, item: convert(item, data_type.valueType)
        )
    return utf8_text(value)


def json_form(record: Column, schema: StructType) -> Column:
    """Serialize all fields of a record to JSON, decoding binary values and unwrapping unions."""
    return to_json(normalize(record, schema, collapse_unions=True), JSON_WRITE_OPTIONS)


def count_nulls(value: Column, data_type: DataType) -> Column:
    """Count the nulls in the JSON representation of ``value``. A top-level null counts as one."""
    zero = lit(0).cast("long")
    if _is_union(data_type):
        return _apply_to_union_member(value, data_type, count_nulls).otherwise(1)
    if isinstance(data_type, MapType):
        return count_nulls(map_values(value), ArrayType(data_type.valueType))
    if isinstance(data_type, StructType):
        counts = [
            count_nulls(child, dtype) for _, child, dtype in _fields(value, data_type)
        ]
        null_count = reduce(add, counts, zero)
    elif isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        null_count = aggregate(
            value, zero, lambda acc, item: acc + count_nulls(item, item_type)
        )
    else:
        null_count = zero
    return when(value.isNull(), 1).otherwise(null_count)


def bytes_values(
    value: Column, data_type: DataType, path: Column | None = None
) -> Column:
    """Extract all non-null binary values from ``value`` as ``array<struct<path, bytes>>``.

    Paths use dot notation for field names and map keys, and zero-based array indices, as in
    ``trailer.blobs[1]``. Unions do not add a path segment.
    """
    empty_array = array().cast(_BINARY_FIELDS_SCHEMA)

    def extend_path(key: Column) -> Column:
        return key if path is None else concat(path, lit("."), key)

    def extract_from_item(item: Column, index: Column) -> Column:
        item_path = format_string("%s[%d]", lit("") if path is None else path, index)
        return bytes_values(item, data_type.elementType, item_path)

    def extract_from_entry(entry: Column) -> Column:
        return bytes_values(
            entry["value"], data_type.valueType, extend_path(utf8_text(entry["key"]))
        )

    if not _contains_type(data_type, _is_binary):
        return empty_array
    if _is_union(data_type):
        extracted = _apply_to_union_member(
            value, data_type, partial(bytes_values, path=path)
        )
    elif isinstance(data_type, StructType):
        binary_fields = [
            field
            for field in _fields(value, data_type)
            if _contains_type(field[2], _is_binary)
        ]
        extracted = concat(
            *(
                bytes_values(c, dtype, extend_path(lit(name)))
                for name, c, dtype in binary_fields
            )
        )
    elif isinstance(data_type, ArrayType):
        extracted = flatten(transform(value, extract_from_item))
    elif isinstance(data_type, MapType):
        extracted = flatten(transform(map_entries(value), extract_from_entry))
    else:
        entry = F.struct(path.alias("path"), value.alias("bytes"))
        extracted = when(value.isNotNull(), array(entry))
    return coalesce(extracted, empty_array)


def _search(
    value: Column,
    data_type: DataType,
    name: str,
    report: _ColumnBuilder,
    in_list: bool = False,
) -> Column:
    """Apply ``report`` to the first matching field. ``report`` must return null for null input."""
    search = partial(_search, name=name, report=report)
    if not _candidate_types(data_type, name, in_list):
        return lit(None)
    if _is_union(data_type):
        return _apply_to_union_member(
            value, data_type, partial(search, in_list=in_list)
        )
    if isinstance(data_type, ArrayType):
        matches = transform(
            value, lambda item: search(item, data_type.elementType, in_list=True)
        )
        return get(F.filter(matches, lambda match: match.isNotNull()), 0)
    fields = _fields(value, data_type)
    field_names = data_type.fieldNames()
    match_idx = field_names.index(name) if name in field_names else len(field_names)
    nested_matches = [search(child, dtype) for _, child, dtype in fields[:match_idx]]
    direct_matches = [
        report(child, dtype) for _, child, dtype in fields[match_idx : match_idx + 1]
    ]
    return coalesce(*nested_matches, *direct_matches)


def _candidate_types(
    data_type: DataType, name: str, in_list: bool = False
) -> list[DataType]:
    """Return the types of all fields called ``name`` in the searchable parts of ``data_type``."""
    if _is_union(data_type):
        return [
            t
            for member in data_type
            for t in _candidate_types(member.dataType, name, in_list)
        ]
    if isinstance(data_type, StructType):
        nested_types = [
            t for field in data_type for t in _candidate_types(field.dataType, name)
        ]
        return nested_types + [
            field.dataType for field in data_type if field.name == name
        ]
    if isinstance(data_type, ArrayType) and not in_list:
        return _candidate_types(data_type.elementType, name, in_list=True)
    return []


def _build_match(value: Column, data_type: DataType) -> Column:
    if _is_union(data_type):
        return _apply_to_union_member(value, data_type, _build_match)
    if _is_text(data_type):
        kind, text = "text", normalize(value, data_type)
    elif isinstance(data_type, _CONTAINERS):
        kind, text = "other", lit(None).cast("string")
    else:
        kind = next(
            (k for t, k in _SCALAR_KINDS.items() if isinstance(data_type, t)), "other"
        )
        text = value.cast("string")
    return when(
        value.isNotNull(), F.struct(lit(kind).alias("kind"), text.alias("value"))
    )


def _apply_to_union_member(
    union: Column, data_type: StructType, builder: _ColumnBuilder
) -> Column:
    """Apply ``builder`` to the first non-null union member, or return null if there is none."""
    cases = [
        (m.isNotNull(), builder(m, dtype)) for _, m, dtype in _fields(union, data_type)
    ]
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _fields(
    struct: Column, data_type: StructType
) -> list[tuple[str, Column, DataType]]:
    """Return the name, column and data type of each struct field.

    Spark resolves names case-insensitively, so fields are accessed by position if any of their
    names differ only in case.
    """
    keys = data_type.fieldNames()
    if len({key.lower() for key in keys}) < len(keys):
        keys = [f"_{position}" for position in range(len(keys))]
        renamed = [
            StructField(key, field.dataType) for key, field in zip(keys, data_type)
        ]
        struct = struct.cast(StructType(renamed))
    return [
        (field.name, struct[key], field.dataType) for key, field in zip(keys, data_type)
    ]


def _contains_type(data_type: DataType, predicate: Callable[[DataType], bool]) -> bool:
    if predicate(data_type):
        return True
    if isinstance(data_type, StructType):
        return any(_contains_type(field.dataType, predicate) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_type(data_type.elementType, predicate)
    return isinstance(data_type, MapType) and _contains_type(
        data_type.valueType, predicate
    )


def _is_text(data_type: DataType) -> bool:
    return isinstance(data_type, (StringType, BinaryType))


def _is_binary(data_type: DataType) -> bool:
    return isinstance(data_type, BinaryType)


def _is_union(data_type: DataType) -> bool:
    field_names = data_type.fieldNames() if isinstance(data_type, StructType) else []
    return bool(field_names) and all(
        re.fullmatch(r"member\d+", name) for name in field_names
    )
