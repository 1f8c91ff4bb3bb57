"""The envelope: a common structure for events of any schema.

An envelope keeps a record's transport columns and adds the following:

* ``event_name``, ``bpi_id`` (the process id) and ``payload_timestamp``: null for non-string values.
* ``event_json``: the full event as JSON. Archives also provide it as a typed ``payload`` struct.
* ``event_ms``: ``event_time`` in epoch milliseconds, the precision used to pair events.
* ``is_start``: whether the event starts a process. Never null.
* ``reject_reason``: why the record cannot be processed, or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, unix_millis, when

from eventloom.functions.json_text import JSON_WRITE_OPTIONS
from eventloom.functions.nested import (
    find_text_field,
    is_non_text,
    json_form,
    get_match_text,
)
from eventloom.functions.text import equals_ignore_case, utf8_text
from eventloom.functions.times import ms_between
from eventloom.settings import Settings

RECORD_KEY = ("partition_no", "msg_offset")
EVENT_ORDER = ("event_ms", *RECORD_KEY)
ARRIVAL_ORDER = ("received_at", *RECORD_KEY)
MATCH_COLUMNS = ("name_match", "id_match", "timestamp_match")


def is_start_event(name: Column, process_id: Column, start_name: str) -> Column:
    """Check for a non-null (possibly empty) id and a case-insensitive match on ``start_name``."""
    name_matches = equals_ignore_case(name, start_name)
    return coalesce(process_id.isNotNull() & name_matches, lit(False))


def arrived_on_time(settings: Settings) -> Column:
    """Check whether a record arrived within the allowed lateness for pairing in a stream."""
    return ms_between("event_time", "received_at") <= settings.lateness_ms


def classify_envelopes(rows: DataFrame, settings: Settings) -> DataFrame:
    """Derive envelope columns from ``name_match``, ``id_match`` and ``timestamp_match``.

    An existing ``reject_reason`` is preserved. A start event's timestamp is never used, so only
    non-start events are rejected for a non-string timestamp.
    """
    name, process_id, timestamp = map(col, MATCH_COLUMNS)
    type_reject_reason = when(is_non_text(process_id), "id_not_text").when(
        is_non_text(timestamp) & ~col("is_start"), "timestamp_not_text"
    )
    return (
        rows.withColumns(
            {
                "event_name": get_match_text(name),
                "bpi_id": get_match_text(process_id),
                "payload_timestamp": get_match_text(timestamp),
            }
        )
        .transform(_with_branch, settings)
        .withColumn("reject_reason", coalesce("reject_reason", type_reject_reason))
        .drop(*MATCH_COLUMNS)
    )


def payload_envelopes(rows: DataFrame, settings: Settings) -> DataFrame:
    """Build envelopes from records with a ``payload`` struct of any schema."""
    payload = col("payload")
    schema = rows.schema["payload"].dataType
    matches = [find_text_field(payload, schema, field) for field in settings.fields]
    extracted_df = rows.withColumns(
        {
            **dict(zip(MATCH_COLUMNS, matches, strict=True)),
            "event_json": json_form(payload, schema),
            "reject_reason": when(payload.isNull(), "null_payload"),
        }
    )
    return classify_envelopes(extracted_df, settings)


def flat_envelopes(rows: DataFrame, settings: Settings) -> DataFrame:
    """Build envelopes from the flat archive, where name, id and timestamp are string columns."""
    payload = struct(
        col("event_name").alias(settings.name_field),
        col("bpi_id").alias(settings.id_field),
        col("payload_timestamp").alias(settings.timestamp_field),
        col("event_id").alias("eventId"),
        "producer",
        "channel",
        "amount",
        "note",
    )
    return _with_branch(rows, settings).withColumns(
        {
            "payload": payload,
            "event_json": to_json(payload, JSON_WRITE_OPTIONS),
            "reject_reason": lit(None).cast("string"),
        }
    )


def accepted(envelopes: DataFrame) -> DataFrame:
    return envelopes.where("reject_reason IS NULL").drop("reject_reason")


def rejected(envelopes: DataFrame) -> DataFrame:
    return envelopes.where("reject_reason IS NOT NULL")


def branch_name(default: str, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``default``. Null is treated as false."""
    return coalesce(
        *(when(cond, name) for name, cond in conditions.items()), lit(default)
    )


def branches(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split envelopes into start and non-start events. Each event is in exactly one output."""
    return envelopes.where("is_start"), envelopes.where("NOT is_start")


def keyed(envelopes: DataFrame, *columns: Column | str) -> DataFrame:
    """Filter to events with a process id and select the pairing columns plus ``columns``."""
    keyed_df = envelopes.where("bpi_id IS NOT NULL")
    return keyed_df.select("bpi_id", *EVENT_ORDER, "is_start", *columns)


def build_audit_trail(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the key and offset of every record as an audit trail of what was read."""
    key_text = utf8_text(col("msg_key")).alias("key_text")
    return records.select(*RECORD_KEY, "event_time", key_text, *columns)


def _with_branch(rows: DataFrame, settings: Settings) -> DataFrame:
    is_start = is_start_event(col("event_name"), col("bpi_id"), settings.start_name)
    return rows.withColumns(
        {"event_ms": unix_millis("event_time"), "is_start": is_start}
    )
