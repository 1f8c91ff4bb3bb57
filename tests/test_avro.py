"""Tests for decoding Avro bodies and frames. The malformed frames are synthetic."""

import json
import math
import struct

import pyarrow as pa
import pytest
from hypothesis import settings

from eventloom.sources import frames
from tests import model
from tests.avro_writer import encode_frame, encode_length_prefixed, encode_varint


def record(record_name, **fields):
    field_schemas = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return {"type": "record", "name": record_name, "fields": field_schemas}


ALL_TYPES_SCHEMA = record(
    "Tree",
    tags={"type": "map", "values": ["null", record("Tag", name="string")]},
    children={"type": "array", "items": ["Tree", {"type": "array", "items": "Tag"}]},
    name=[
        "null",
        "string",
        "int",
        {"type": "enum", "name": "Kind", "symbols": ["A", "B"]},
    ],
    detail=record(
        "Detail", bpiId=["null", "bytes", {"type": "fixed", "name": "F", "size": 3}]
    ),
    timestamp=[
        "null",
        "float",
        "double",
        "boolean",
        {"type": "long", "logicalType": "x"},
    ],
)
# Lookups never search maps, so this schema makes the reader skip values of every type.
WRAPPER_SCHEMA = record(
    "Outer", skipped={"type": "map", "values": ALL_TYPES_SCHEMA}, searched="Tree"
)
examples = settings(max_examples=200, deadline=None, database=None)


@pytest.mark.parametrize("depth", [7_000, 12_000, 200_000])
def test_decodes_each_frame_with_its_own_schema_at_any_depth(spark, depth):
    schemas = {
        "1": record("R", name="string"),
        "2": "string",
        "3": record("L", to=["null", "L"]),
    }
    schemas |= {str(schema_id): record("Unused") for schema_id in range(10, 1_500)}
    expected = {
        encode_frame(1, encode_length_prefixed(b"go")): (None, '{"name":"go"}'),
        encode_frame(3, encode_varint(1) * depth + encode_varint(0)): (
            None,
            '{"to":' * (depth + 1) + "null}" + "}" * depth,
        ),
        encode_frame(1, encode_length_prefixed(b"go"))[:-1]: ("bad_body", None),
        encode_frame(2, encode_length_prefixed(b"go")): ("not_a_record", None),
        encode_frame(2**32 - 1, b""): ("unknown_schema", None),
        b"\1"
        + encode_frame(1, encode_length_prefixed(b"go"))[1:]: ("bad_header", None),
        b"\0\0\0\0": ("bad_header", None),
        None: ("null_value", None),
    }
    registry = {
        "schema_id": list(schemas),
        "schema_json": list(map(json.dumps, schemas.values())),
    }
    topic_df = spark.createDataFrame(pa.table({"msg_value": list(expected)}))
    decoded_df = frames.decode(
        topic_df.selectExpr("*", "0 AS partition_no", "0 AS msg_offset"),
        spark.createDataFrame(pa.table(registry)),
        event_json=frames.AS_JSON,
        matches=frames.as_matches(model.FIELDS),
    )
    assert {
        r.msg_value: (r.reject_reason, r.event_json) for r in decoded_df.collect()
    } == expected
