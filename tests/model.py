"""A brute-force Python reference model of the job, for results that SQL cannot express."""

import json
import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import table_rows

WINDOW = timedelta(minutes=40)
FIELDS = ("name", "bpiId", "timestamp")


class Struct(dict):
    """A struct or an Avro record. Plain dicts represent maps."""


@dataclass(frozen=True)
class Opaque:
    """An Avro enum symbol or fixed value."""

    text: str


def as_text(value):
    if isinstance(value, bytes):
        return value.decode(errors="replace")
    return value if isinstance(value, str) else None


def iter_lookup_candidates(struct, name, prefix=""):
    """Yield the path and value of each candidate field for a lookup, in order of precedence."""
    keys = list(struct)
    for key in keys[: keys.index(name)] if name in struct else keys:
        is_list = isinstance(struct[key], list)
        for child in struct[key] if is_list else [struct[key]]:
            if isinstance(child, Struct):
                yield from iter_lookup_candidates(
                    child, name, f"{prefix}{key}{'[]' * is_list}."
                )
    if name in struct:
        yield prefix + name, struct[name]


def lookup(struct, name):
    matches = (
        pair
        for pair in iter_lookup_candidates(struct or {}, name)
        if pair[1] is not None
    )
    return next(matches, (None, None))


def to_json_value(value):
    """Convert a value to its JSON-serializable form."""
    if isinstance(value, dict):
        return {key: to_json_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [to_json_value(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    if isinstance(value, Opaque):
        return value.text
    return as_text(value) if isinstance(value, bytes) else value


def leaves(value, path=None):
    """Yield the path and value of every scalar and null."""
    if isinstance(value, dict):
        for key, item in value.items():
            yield from leaves(item, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from leaves(item, f"{path}[{index}]")
    else:
        yield path, value


def make_envelope(row, event, reason=None, source=""):
    name, process_id, timestamp = (lookup(event, field)[1] for field in FIELDS)
    normalized_name = (as_text(name) or "").replace("ſ", "s").lower()
    is_start = as_text(process_id) is not None and normalized_name == "process_started"
    if process_id is not None and as_text(process_id) is None:
        reason = "id_not_text"
    elif timestamp is not None and as_text(timestamp) is None and not is_start:
        reason = "timestamp_not_text"
    return {
        **row,
        "source_table": source,
        "event": event,
        "event_json": None if event is None else json.dumps(to_json_value(event)),
        "event_name": as_text(name),
        "bpi_id": as_text(process_id),
        "payload_timestamp": as_text(timestamp),
        "is_start": is_start,
        "reason": reason,
    }


def read_archive(data_dir, name):
    """Return an envelope for each archive record, deduplicated by partition and offset."""
    rows = {
        (r["partition_no"], r["msg_offset"]): r for r in table_rows(data_dir, name)
    }.values()
    if name == "flat_events":
        columns = ("event_name", "bpi_id", "payload_timestamp")
        return [
            make_envelope(r, Struct(zip(FIELDS, map(r.get, columns))), source=name)
            for r in rows
        ]
    payload_type = pq.read_schema(f"{data_dir}/{name}.parquet").field("payload").type
    return [
        make_envelope(
            r,
            _to_typed_value(r["payload"], payload_type),
            "null_payload" if r["payload"] is None else None,
            name,
        )
        for r in rows
    ]


def accepted(envelopes):
    return [event for event in envelopes if event["reason"] is None]


def pairs(envelopes, on_time_only=False):
    eligible_events = [
        event
        for event in accepted(envelopes)
        if not (on_time_only and event["received_at"] - event["event_time"] > WINDOW)
    ]
    starts_by_id = defaultdict(list)
    for event in eligible_events:
        if event["is_start"]:
            starts_by_id[event["bpi_id"]].append(event)
    return [
        (followup, start)
        for followup in eligible_events
        for start in starts_by_id[followup["bpi_id"]]
        if not followup["is_start"]
        and abs(followup["event_time"] - start["event_time"]) <= WINDOW
    ]


def indexes(envelopes, time_column="event_time", on_time_only=False):
    """Apply every upsert in order and return the final documents, keyed by index name and id."""

    def sort_key(event):
        return (
            event[time_column],
            event["source_table"],
            event["partition_no"],
            event["msg_offset"],
        )

    writes = [
        ([sort_key(start)], start) for start in accepted(envelopes) if start["is_start"]
    ]
    for followup, start in pairs(
        envelopes, on_time_only or time_column == "received_at"
    ):
        writes.append(
            (sorted([sort_key(followup), sort_key(start)], reverse=True), followup)
        )
    documents = {}
    for write_order, event in sorted(writes, key=lambda write: write[0]):
        index_name = f"aggregated-info{write_order[0][0].astimezone(UTC):%Y-%m-%d}"
        documents[index_name, event["bpi_id"]] = {
            **event,
            "index_name": index_name,
            "doc_id": event["bpi_id"],
            "latest_update_timestamp": (
                None if event["is_start"] else event["payload_timestamp"]
            ),
            "start_event_added": False,
        }
    return documents


def build_backlog_index(envelopes):
    """Return the latest document per id for a single-batch read, with per-partition lateness."""
    stream_times, retimed_events = {}, []
    for event in sorted(accepted(envelopes), key=lambda event: event["msg_offset"]):
        event_time = event["event_time"]
        partition = event["partition_no"]
        stream_times[partition] = max(
            event_time, stream_times.get(partition, event_time)
        )
        retimed_events.append({**event, "received_at": stream_times[partition]})
    index_name = (
        f"aggregated-info{max(event['received_at'] for event in envelopes):%Y-%m-%d}"
    )
    latest_by_id = {
        doc_id: doc
        for (_, doc_id), doc in sorted(
            indexes(retimed_events, on_time_only=True).items()
        )
    }
    return [
        {**document, "index_name": index_name} for document in latest_by_id.values()
    ]


def only(row, columns):
    return {column: row[column] for column in columns}


def pick(rows, columns):
    return [only(row, columns) for row in rows]


def _to_typed_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_map(arrow_type):
        return {key: _to_typed_value(item, arrow_type.item_type) for key, item in value}
    if pa.types.is_list(arrow_type):
        return [_to_typed_value(item, arrow_type.value_type) for item in value]
    if not pa.types.is_struct(arrow_type):
        return value
    fields = Struct(
        (field.name, _to_typed_value(value[field.name], field.type))
        for field in arrow_type
    )
    if all(name.startswith("member") for name in fields):
        return next((member for member in fields.values() if member is not None), None)
    return fields
