"""Validate JSON values against a JSON Schema using column expressions.

Supports the keywords used for tool arguments: ``type``, ``enum``, ``required``, ``properties``,
``additionalProperties``, ``items``, ``pattern`` and the bounds in ``_BOUND_KEYWORDS``. Any other
validation keyword raises an error, so that no constraint is silently ignored.
"""

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    transform,
    when,
)

Schema = Mapping[str, Any]

# Regexes that identify each type from its compact JSON representation.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^[-\d]",
    "boolean": "^[tf]",
    "null": "^n",
}
# Maps each keyword to the type it applies to and the comparison that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "pattern",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations, such as ``$.limit maximum``. SQL NULL has none."""
    if (
        unsupported := set(schema)
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - set(_BOUND_KEYWORDS)
    ):
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    errors = [
        when(violated, lit(f"{path}{rule}"))
        for rule, violated in _build_rule_checks(value, schema)
    ]
    error_arrays = [
        array(*errors).cast("array<string>"),
        *_find_nested_violations(value, schema, path),
    ]
    return array_compact(flatten(array_compact(array(*error_arrays))))


def _build_rule_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield each top-level rule and its violation condition, which is null if not applicable."""
    text = when(_has_type(value, "string"), value.try_cast("string"))
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield " type", ~array_max(
            array(*(_has_type(value, name) for name in type_names))
        )
    if "enum" in schema:
        choices = (
            to_json(parse_json(lit(json.dumps(item)))) for item in schema["enum"]
        )
        yield " enum", ~to_json(value).isin(*choices)
    if "pattern" in schema:
        yield " pattern", ~text.rlike(schema["pattern"])
    item_count = array_size(_as_array(value))
    operands = {
        "number": _as_number(value),
        "string": length(text),
        "array": item_count,
    }
    for keyword, (type_name, violates) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield f" {keyword}", violates(operands[type_name], schema[keyword])
    for name in schema.get("required", ()):
        yield f".{name} required", ~map_contains_key(_as_map(value), name)
    if schema.get("additionalProperties") is False:
        yield " additionalProperties", array_size(
            _get_additional_properties(value, schema)
        ) > 0


def _find_nested_violations(
    value: Column, schema: Schema, path: str
) -> Iterator[Column]:
    def validate_items(values: Column, subschema: Schema, suffix: str) -> Column:
        return flatten(
            transform(
                values, lambda item: find_violations(item, subschema, path + suffix)
            )
        )

    for name, subschema in schema.get("properties", {}).items():
        # Wrap the property in a single-element array so it is looked up once, not once per rule.
        yield validate_items(array(_as_map(value)[name]), subschema, f".{name}")
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_items(
            _get_additional_properties(value, schema),
            schema["additionalProperties"],
            ".*",
        )
    if "items" in schema:
        yield validate_items(_as_array(value), schema["items"], "[]")


def _has_type(value: Column, name: str) -> Column:
    if name == "integer":
        return _has_type(value, "number") & (_as_number(value) % 1 == 0)
    return to_json(value).rlike(_TYPE_PATTERNS[name])


def _as_number(value: Column) -> Column:
    return when(_has_type(value, "number"), value.try_cast("double"))


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _get_additional_properties(value: Column, schema: Schema) -> Column:
    declared_names = list(schema.get("properties", ()))
    return map_values(
        map_filter(_as_map(value), lambda name, _: ~name.isin(declared_names))
    )
