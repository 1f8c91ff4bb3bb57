"""Decode Avro messages in the schema registry wire format, for any mix of schemas.

A frame is a zero magic byte, a four-byte big-endian schema id and an Avro binary body. Spark parses
the header and passes the bodies to Python in Arrow batches. Decoding needs no shuffle, and
everything here works on both batch and streaming DataFrames.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when
from pyspark.sql.pandas.types import from_arrow_type

from eventloom.operators.envelopes import MATCH_COLUMNS, RECORD_KEY, classify_envelopes
from eventloom.operators.skew import repartition_small_input
from eventloom.settings import Settings
from eventloom.sources import avro_binary, record_views
from eventloom.sources.avro_binary import (
    InvalidBody,
    InvalidSchema,
    Record,
    record_reader,
)

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(avro_binary)
cloudpickle.register_pickle_by_value(record_views)

# Python-to-Python calls use only heap memory, so records can be nested to any depth.
_NO_RECURSION_LIMIT = 2**31 - 1

# Returns the schema for an id, or None. Called on executors, once per task and id.
SchemaLookup = Callable[[str], str | None]


class View(NamedTuple):
    """A column derived from each decoded record. ``looks_up``, if set, lists the fields it needs."""

    arrow_type: pa.DataType
    of_record: Callable[[Record], Any]
    looks_up: Sequence[str] | None = None


def _string_struct_list_type(*names: str) -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.string()) for name in names]))


AS_JSON = View(pa.string(), record_views.as_json)
AS_NODES = View(
    _string_struct_list_type("kind", "value", "path", "plain_path"), record_views.nodes
)

_FIELD_TYPES = {
    "STRING": (pa.string(), record_views.text_field),
    "BIGINT": (pa.int64(), record_views.integer_field),
    "DOUBLE": (pa.float64(), record_views.real_field),
    "BOOLEAN": (pa.bool_(), record_views.boolean_field),
}


def as_field(name: str, sql_type: str) -> View:
    """Build a typed view of a top-level field. Missing or incompatible values become null."""
    if sql_type not in _FIELD_TYPES:
        raise ValueError(f"the type of {name} must be one of {', '.join(_FIELD_TYPES)}")
    arrow_type, extractor = _FIELD_TYPES[sql_type]
    return View(arrow_type, partial(extractor, name))


def as_matches(names: Sequence[str]) -> View:
    """Build a view with one ``struct<kind, value, path>`` per field name, null if unmatched."""
    extractor = partial(record_views.matches, names)
    return View(
        _string_struct_list_type("kind", "value", "path"), extractor, looks_up=names
    )


def with_schema_id(frames: DataFrame) -> DataFrame:
    """Add ``schema_id``, parsed from the ``msg_value`` header; null if the header is invalid."""
    has_valid_header = expr(
        "length(msg_value) >= 5 AND substring(msg_value, 1, 1) = X'00'"
    )
    schema_id = expr("conv(hex(substring(msg_value, 2, 4)), 16, 10)")
    return frames.withColumn("schema_id", when(has_valid_header, schema_id))


def decode(
    frames: DataFrame,
    registry: DataFrame,
    new_schemas: SchemaLookup | None = None,
    **views: View,
) -> DataFrame:
    """Add ``schema_id``, ``reject_reason`` and one column per view of the decoded record.

    An undecodable frame never fails the job. Its reject reason is the first of ``null_value``,
    ``bad_header``, ``unknown_schema``, ``not_a_record`` and ``bad_body`` that applies. An id
    missing from ``registry`` is looked up with ``new_schemas`` before being treated as unknown.
    """
    parsed_df = with_schema_id(repartition_small_input(frames, RECORD_KEY))
    # The registry does not grow with the topic, so collect it into the UDF closure.
    known_schemas = dict(registry.select("schema_id", "schema_json").collect())
    decoder_udf = _build_decoder_udf(known_schemas, new_schemas, views)
    reason_expr = """
        CASE WHEN msg_value IS NULL THEN 'null_value'
             WHEN schema_id IS NULL THEN 'bad_header'
             ELSE decoded.reject_reason END AS reject_reason
    """
    return parsed_df.withColumn(
        "decoded", decoder_udf("schema_id", expr("substring(msg_value, 6)"))
    ).select(
        *parsed_df.columns, expr(reason_expr), *(f"decoded.{name}" for name in views)
    )


def decode_envelopes(
    frames: DataFrame,
    registry: DataFrame,
    settings: Settings,
    new_schemas: SchemaLookup | None = None,
    with_json: bool = True,
) -> DataFrame:
    """Return an envelope for every frame, rejected or not. Omitting ``event_json`` is faster."""
    views = {"event_json": AS_JSON} if with_json else {}
    decoded_df = decode(
        frames, registry, new_schemas, matches=as_matches(settings.fields), **views
    )
    matches = {column: col("matches")[i] for i, column in enumerate(MATCH_COLUMNS)}
    return classify_envelopes(decoded_df.withColumns(matches).drop("matches"), settings)


def intake(
    frames: DataFrame,
    registry: DataFrame,
    settings: Settings,
    new_schemas: SchemaLookup | None = None,
) -> DataFrame:
    """Decode frames into envelopes for storage, keeping raw values only for rejected frames."""
    return clear_accepted_raw_values(
        decode_envelopes(frames, registry, settings, new_schemas)
    )


def clear_accepted_raw_values(decoded_df: DataFrame) -> DataFrame:
    """Set ``msg_value`` to null for accepted frames to avoid storing the payload twice."""
    return decoded_df.withColumn(
        "msg_value", expr("if(reject_reason IS NULL, NULL, msg_value)")
    )


def get_quarantined_frames(decoded_df: DataFrame, frames: DataFrame) -> DataFrame:
    """Return rejected rows with their original ``frames`` columns so they can be reprocessed."""
    rejected_df = decoded_df.where("reject_reason IS NOT NULL")
    return rejected_df.select(*frames.columns, "schema_id", "reject_reason")


def _build_decoder_udf(
    known_schemas: dict[str, str],
    new_schemas: SchemaLookup | None,
    views: dict[str, View],
) -> Callable[..., Column]:
    result_type = pa.struct(
        [
            ("reject_reason", pa.string()),
            *((name, view.arrow_type) for name, view in views.items()),
        ]
    )
    extractors = [view.of_record for view in views.values()]
    null_values = (None,) * len(views)
    fields_per_view = [view.looks_up for view in views.values()]
    projected_fields = (
        None if None in fields_per_view else set().union(*fields_per_view)
    )

    def build_decoder(schema_id: str | None) -> Callable[[bytes], tuple]:
        schema_json = known_schemas.get(schema_id)
        if schema_json is None and schema_id and new_schemas:
            schema_json = new_schemas(schema_id)
        if schema_json is None:
            return lambda body: ("unknown_schema", *null_values)
        try:
            read_record = record_reader(schema_json, projected_fields)
        except InvalidSchema:
            return lambda body: ("not_a_record", *null_values)

        def decode_body(body: bytes) -> tuple:
            try:
                record = read_record(body)
            except InvalidBody:
                return ("bad_body", *null_values)
            return (None, *[extractor(record) for extractor in extractors])

        return decode_body

    def decode_bodies(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        sys.setrecursionlimit(_NO_RECURSION_LIMIT)
        decoders: dict[str | None, Callable[[bytes], tuple]] = {}
        for batch in batches:
            results = []
            columns = (column.to_numpy(zero_copy_only=False) for column in batch)
            for schema_id, body in zip(*columns, strict=True):
                if schema_id not in decoders:
                    decoders[schema_id] = build_decoder(schema_id)
                results.append(decoders[schema_id](body))
            yield pa.array(results, result_type)

    # Mark as nondeterministic so the optimizer does not inline it into every filter and projection.
    return arrow_udf(decode_bodies, from_arrow_type(result_type)).asNondeterministic()
