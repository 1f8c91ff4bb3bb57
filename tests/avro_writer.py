"""Generates Avro test frames along with their expected decoded values."""

import math
import struct

from tests.model import Opaque, Struct

# Synthetic strings and deliberately invalid UTF-8.
SAMPLE_STRINGS = [
    "",
    "A",
    "a",
    "B",
    "process_started",
    "PROCESS_STARTED",
    "step",
    'é"\\\n 😀',
    "NaN",
]
SAMPLE_BYTES = [
    b"",
    b"A",
    b"process_started",
    b"a\xffb",
    b"\xed\xa0\x80",
    "\ufffd".encode(),
    b"\xe2\x82",
]


def encode_varint(number):
    remaining = (number << 1) ^ (number >> 63)
    encoded = b""
    while remaining > 0x7F:
        encoded += bytes([remaining & 0x7F | 0x80])
        remaining >>= 7
    return encoded + bytes([remaining])


def encode_length_prefixed(data):
    return encode_varint(len(data)) + data


def encode_frame(schema_id, body):
    return b"\0" + int(schema_id).to_bytes(4, "big") + body


def random_value(schema, rng, named_types=None, depth=0):
    """Return a random value for an Avro schema and its binary encoding."""
    if named_types is None:
        named_types = dict(iter_named_types(schema))
    if isinstance(schema, list):
        branch = rng.randrange(len(schema))
        value, encoded = random_value(schema[branch], rng, named_types, depth)
        return value, encode_varint(branch) + encoded
    if isinstance(schema, str):
        schema = named_types.get(schema, {"type": schema})

    def generate_child(child_schema):
        return random_value(child_schema, rng, named_types, depth + 1)

    length = rng.randrange(3) if depth < 5 else 0
    match schema["type"]:
        case "record":
            fields = {
                field["name"]: generate_child(field["type"])
                for field in schema["fields"]
            }
            values = Struct((name, value) for name, (value, _) in fields.items())
            return values, b"".join(encoded for _, encoded in fields.values())
        case "array":
            items = [generate_child(schema["items"]) for _ in range(length)]
            return [value for value, _ in items], _encode_blocks(
                [e for _, e in items], rng
            )
        case "map":
            keys = rng.sample(["name", "bpiId", "k", "K", "ü"], length)
            items = {key: generate_child(schema["values"]) for key in keys}
            entries = [
                encode_length_prefixed(key.encode()) + encoded
                for key, (_, encoded) in items.items()
            ]
            return {key: value for key, (value, _) in items.items()}, _encode_blocks(
                entries, rng
            )
        case "enum":
            index = rng.randrange(len(schema["symbols"]))
            return Opaque(schema["symbols"][index]), encode_varint(index)
        case "fixed":
            data = rng.randbytes(schema["size"])
            return Opaque(data.decode(errors="replace")), data
        case "string":
            text = rng.choice(SAMPLE_STRINGS)
            return text, encode_length_prefixed(text.encode())
        case "bytes":
            data = rng.choice(SAMPLE_BYTES)
            return data, encode_length_prefixed(data)
        case "int" | "long":
            bound = 2 ** (31 if schema["type"] == "int" else 63)
            number = rng.choice([0, -1, 64, bound - 1, -bound])
            return number, encode_varint(number)
        case "float" | "double":
            number = rng.choice([0.0, -1.5, 2.0**100, math.nan, math.inf, -math.inf])
            return number, struct.pack(
                "<f" if schema["type"] == "float" else "<d", number
            )
        case "boolean":
            flag = rng.random() < 0.5
            return flag, bytes([flag])
    return None, b""


def _encode_blocks(items, rng):
    """Encode each item as a separate Avro block, randomly including the block's size in bytes."""
    blocks = [
        (
            encode_varint(1) + item
            if rng.random() < 0.5
            else encode_varint(-1) + encode_length_prefixed(item)
        )
        for item in items
    ]
    return b"".join(blocks) + encode_varint(0)


def iter_named_types(schema):
    if isinstance(schema, dict) and schema.get("type") in ("record", "enum", "fixed"):
        yield schema["name"], schema
    for child in schema.values() if isinstance(schema, dict) else schema:
        if isinstance(child, (dict, list)):
            yield from iter_named_types(child)
