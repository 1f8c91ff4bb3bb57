"""Decodes frames with the Java Avro library that ships with Spark, as an independent check."""

import json
import struct
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.avro_writer import iter_named_types
from tests.model import Opaque, Struct, make_envelope
from tests.support import table_rows

_DECODE_ERRORS = (Py4JJavaError, PySparkException)


@cache
def topic(spark, data_dir):
    """Decode each frame in the ``topic_frames`` table into an envelope."""
    registry = {
        row["schema_id"]: row for row in table_rows(data_dir, "schema_registry")
    }
    readers = {
        key: _make_reader(spark._jvm, row["schema_json"])
        for key, row in registry.items()
    }

    def decode(row):
        value = row["msg_value"]
        if value is None or len(value) < 5 or value[0] != 0:
            reason = "null_value" if value is None else "bad_header"
            return make_envelope({**row, "schema_id": None}, None, reason)
        schema_id = str(int.from_bytes(value[1:5], "big"))
        row = {**row, **registry.get(schema_id, {"schema_id": schema_id})}
        if not readers.get(schema_id):
            return make_envelope(
                row, None, "not_a_record" if schema_id in readers else "unknown_schema"
            )
        event = readers[schema_id](value[5:])
        return make_envelope(row, event, "bad_body" if event is None else None)

    return [decode(row) for row in table_rows(data_dir, "topic_frames")]


def _make_reader(jvm, schema_json):
    avro = jvm.org.apache.avro
    try:
        schema = avro.Schema.Parser().parse(schema_json)
    except _DECODE_ERRORS:
        return None
    if schema.getType().getName() != "record":
        return None
    output = jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().jsonEncoder(schema, output)
    decoder_factory = avro.io.DecoderFactory.get()
    reader = avro.generic.GenericDatumReader(schema)
    writer = avro.generic.GenericDatumWriter(schema)
    schema_dict = json.loads(schema_json)
    named_types = dict(iter_named_types(schema_dict))

    def read(body):
        try:
            record = reader.read(
                None, decoder_factory.binaryDecoder(bytearray(body), None)
            )
        except _DECODE_ERRORS:
            return None
        output.reset()
        writer.write(record, encoder)
        encoder.flush()
        return _from_avro_json(
            json.loads(bytes(output.toByteArray())), schema_dict, named_types
        )

    return read


def _from_avro_json(value, schema, named_types):
    """Decode a value from Avro JSON, which tags union values and encodes bytes as Latin-1."""
    if value is None:
        return None
    if isinstance(schema, list):
        ((tag, branch_value),) = value.items()
        branches_by_tag = {
            b if isinstance(b, str) else b.get("name", b["type"]): b for b in schema
        }
        return _from_avro_json(branch_value, branches_by_tag[tag], named_types)
    if isinstance(schema, str):
        schema = named_types.get(schema, {"type": schema})
    match schema["type"]:
        case "record":
            fields = ((field["name"], field["type"]) for field in schema["fields"])
            return Struct(
                (name, _from_avro_json(value[name], field_type, named_types))
                for name, field_type in fields
            )
        case "array":
            return [
                _from_avro_json(item, schema["items"], named_types) for item in value
            ]
        case "map":
            return {
                k: _from_avro_json(item, schema["values"], named_types)
                for k, item in value.items()
            }
        case "enum":
            return Opaque(value)
        case "fixed":
            return Opaque(value.encode("latin-1").decode(errors="replace"))
        case "bytes":
            return value.encode("latin-1")
        case "float":
            return struct.unpack("f", struct.pack("f", float(value)))[0]
        case "double":
            return float(value)
    return value
