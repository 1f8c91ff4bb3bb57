"""Executor-side extractors for decoded records, with schema-independent output types."""

import json
from collections import deque
from collections.abc import Iterator, Sequence
from typing import Any

from eventloom.sources.avro_binary import Label, NonFinite, Record

_KINDS = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    NonFinite: "float",
    str: "text",
    Label: "label",
    Record: "object",
    dict: "object",
    list: "list",
}
# Container types that a field lookup traverses, and the path separator for each.
_PATH_SEPARATORS = {Record: ".", list: "[]."}
_ENCODER = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
)


def as_json(record: Record) -> str:
    try:
        return _ENCODER.encode(record)
    except RecursionError:
        return "".join(_iter_json_chunks(record))


def text_field(name: str, record: Record) -> str | None:
    """Return a top-level field as a string, serializing other non-null types as JSON."""
    value = record.get(name)
    return value if value is None or isinstance(value, str) else as_json(value)


def integer_field(name: str, record: Record) -> int | None:
    return value if type(value := record.get(name)) is int else None


def real_field(name: str, record: Record) -> float | None:
    return (
        float(value)
        if type(value := record.get(name)) in (int, float, NonFinite)
        else None
    )


def boolean_field(name: str, record: Record) -> bool | None:
    return value if type(value := record.get(name)) is bool else None


def matches(names: Sequence[str], record: Record) -> list[tuple | None]:
    """Return (kind, value, path) for each name's first match, following ``find_field`` rules."""
    results = dict.fromkeys(names)
    _search_fields(record, set(names), [], results)
    return [results[name] for name in names]


def nodes(record: Record) -> list[tuple]:
    """Flatten a record into (kind, value, path, path without list indices) tuples."""
    results = []
    queue = deque((value, key, key) for key, value in record.items())
    while queue:
        value, path, plain_path = queue.popleft()
        if isinstance(value, list):
            queue += (
                (item, f"{path}[{i}]", plain_path) for i, item in enumerate(value)
            )
            continue
        results.append((*_describe(value, path), plain_path))
        if isinstance(value, dict):
            queue += (
                (item, f"{path}.{key}", f"{plain_path}.{key}")
                for key, item in value.items()
            )
    return results


def _search_fields(
    record: Record, remaining: set[str], path: list[str], results: dict[str, Any]
) -> None:
    """Search for all names in one depth-first pass. A field shadows later matches in its record."""
    for key, value in record.items():
        if key in remaining:
            remaining.remove(key)
            if value is not None and results[key] is None:
                results[key] = _describe(value, "".join(path) + key)
            if not remaining:
                return
        if type(value) in _PATH_SEPARATORS:
            path.append(key + _PATH_SEPARATORS[type(value)])
            for child in value if type(value) is list else [value]:
                if type(child) is Record:
                    _search_fields(child, remaining.copy(), path, results)
            path.pop()


def _iter_json_chunks(record: Record) -> Iterator[str]:
    """Yield JSON chunks for a record too deeply nested for the built-in encoder's fixed stack."""
    stack = [(iter([("", record)]), "")]
    while stack:
        for prefix, value in stack[-1][0]:
            if not value or not isinstance(value, (dict, list)):
                yield prefix + _ENCODER.encode(value)
                continue
            if isinstance(value, dict):
                brackets, items = "{}", [
                    (f"{_ENCODER.encode(k)}:", v) for k, v in value.items()
                ]
            else:
                brackets, items = "[]", [("", item) for item in value]
            yield prefix + brackets[0]
            members = [items[0], *((f",{label}", item) for label, item in items[1:])]
            stack.append((iter(members), brackets[1]))
            break
        else:
            yield stack.pop()[1]


def _describe(value: Any, path: str) -> tuple[str, str | None, str]:
    return (
        _KINDS[type(value)],
        str(value) if isinstance(value, (str, int, float)) else None,
        path,
    )
