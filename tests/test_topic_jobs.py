"""Tests for raw frame jobs against the Java Avro decoder and the brute-force reference model."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from eventloom.plans import fields, repairs
from eventloom.plans import topic as topic_jobs
from eventloom.plans.correlation import correlate_and_index_replay, index_content
from eventloom.sinks.target import Target
from eventloom.streaming.correlation import correlate_and_index_stream
from eventloom.streaming.hygiene import topic_audit_stream
from eventloom.streaming.live import live_join_figures_stream
from tests import java_avro, model
from tests.model import only, pick
from tests.support import assert_same_rows, table_rows

RECORD_KEY = ["partition_no", "msg_offset"]
RAW_COLUMNS = [*RECORD_KEY, "msg_key", "msg_value"]
DOCUMENT_COLUMNS = ["index_name", "doc_id", "latest_update_timestamp", *RECORD_KEY]
CONTENT_COLUMNS = [*DOCUMENT_COLUMNS, "start_event_added", "event_json"]


@pytest.fixture
def frames(spark, data_dir):
    return java_avro.topic(spark, data_dir)


def filter_decodable(frames):
    return [frame for frame in frames if frame["event"] is not None]


def rejected(frames):
    return [frame for frame in frames if frame["reason"]]


def test_replay_builds_indexes_audit_and_quarantine(spark, data_dir, frames, tmp_path):
    result = correlate_and_index_replay(spark, data_dir, str(tmp_path))
    assert_same_rows(result, pick(model.indexes(frames).values(), CONTENT_COLUMNS))
    target = Target(spark, str(tmp_path))
    assert_same_rows(
        target.table("audit").read().select(RECORD_KEY), pick(frames, RECORD_KEY)
    )
    assert_same_rows(
        target.table("quarantine").read().select(RAW_COLUMNS),
        pick(rejected(frames), RAW_COLUMNS),
    )


def test_stream_builds_indexes_audit_and_quarantine(spark, data_dir, frames, tmp_path):
    result = correlate_and_index_stream(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result, pick(model.indexes(frames, "received_at").values(), CONTENT_COLUMNS)
    )
    audit_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("audit", "quarantine")
    )
    assert_same_rows(audit_df.select(RECORD_KEY), pick(frames, RECORD_KEY))
    assert_same_rows(
        quarantine_df.select(RAW_COLUMNS), pick(rejected(frames), RAW_COLUMNS)
    )


def test_stream_produces_metrics_and_indexes_in_one_run(
    spark, data_dir, frames, tmp_path
):
    metric_names = ("read", "late", "start", "pair", "created", "replaced")
    counts_by_minute = defaultdict(
        lambda: {f"{metric}_count": 0 for metric in metric_names}
    )

    def increment(metric, timestamp, amount=1):
        counts_by_minute[timestamp.replace(second=0, microsecond=0)][
            f"{metric}_count"
        ] += amount

    for frame in frames:
        is_late = frame["received_at"] - frame["event_time"] > model.WINDOW
        increment("read", frame["received_at"])
        increment("late", frame["received_at"], is_late and not frame["reason"])
    starts_and_pairs = [
        (f,) for f in model.accepted(frames) if f["is_start"]
    ] + model.pairs(frames, True)
    writes = [
        (max(f["received_at"] for f in group), group[0]["bpi_id"], len(group))
        for group in starts_and_pairs
    ]
    existing_keys = set()
    for written_at, doc_id, record_count in sorted(writes):
        increment("start" if record_count == 1 else "pair", written_at)
        increment(
            "replaced" if (written_at.date(), doc_id) in existing_keys else "created",
            written_at,
        )
        existing_keys.add((written_at.date(), doc_id))

    result = live_join_figures_stream(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result,
        [
            {"minute_start": minute, **counts}
            for minute, counts in counts_by_minute.items()
        ],
    )
    documents_df = index_content(Target(spark, str(tmp_path)).index().read())
    assert_same_rows(
        documents_df,
        pick(model.indexes(frames, "received_at").values(), CONTENT_COLUMNS),
    )


def test_backfill_upserts_rebuilt_documents_and_deletes_stale_ones(
    spark, data_dir, frames, tmp_path
):
    rebuilt_documents = model.indexes(frames)
    expected = []
    existing_keys = {
        (row["index_name"], row["doc_id"])
        for row in table_rows(data_dir, "index_documents")
    }
    rebuilt_indexes = {index for index, _ in rebuilt_documents}
    for index, doc_id in {
        key for key in existing_keys if key[0] in rebuilt_indexes
    } | rebuilt_documents.keys():
        row = dict.fromkeys([*DOCUMENT_COLUMNS, "source_line"]) | {
            "index_name": index,
            "doc_id": doc_id,
        }
        action = row["repair"] = "delete"
        if document := rebuilt_documents.get((index, doc_id)):
            source = {
                "id": doc_id,
                "latestUpdateTimestamp": document["latest_update_timestamp"],
                "startEventAdded": False,
                "relatedEvents": [model.to_json_value(document["event"])],
            }
            action, row["repair"] = "index", (
                "replace" if (index, doc_id) in existing_keys else "insert"
            )
            row |= only(document, DOCUMENT_COLUMNS) | {
                "source_line": json.dumps(source)
            }
        row["action_line"] = json.dumps({action: {"_index": index, "_id": doc_id}})
        expected.append(row)
    assert_same_rows(
        repairs.backfill_search_index(spark, data_dir, str(tmp_path)), expected
    )
    line_count = spark.read.text(f"{tmp_path}/request_files/*").count()
    assert (
        line_count
        == len(expected) + len(rebuilt_documents)
        > 2 * len(rebuilt_documents)
    )


def test_replaying_quarantined_frames_repairs_indexes(
    spark, data_dir, frames, tmp_path
):
    cutoff = datetime(2025, 3, 24, tzinfo=UTC)
    initial_documents = model.indexes(
        [f for f in filter_decodable(frames) if f["registered_at"] < cutoff]
    )
    final_documents = model.indexes(frames)
    expected_changes = [
        {
            **only(document, DOCUMENT_COLUMNS),
            "change_kind": "replaced" if old_document else "added",
            "old_partition": old_document.get("partition_no"),
            "old_offset": old_document.get("msg_offset"),
        }
        for key, document in final_documents.items()
        if (old_document := initial_documents.get(key, {})) != document
    ]
    assert expected_changes
    assert_same_rows(
        repairs.replay_quarantined_frames(spark, data_dir, str(tmp_path)),
        expected_changes,
    )
    target = Target(spark, str(tmp_path))
    assert_same_rows(
        target.index().read().select(DOCUMENT_COLUMNS),
        pick(final_documents.values(), DOCUMENT_COLUMNS),
    )
    assert_same_rows(
        target.table("quarantine").read().select(RAW_COLUMNS),
        pick(rejected(frames), RAW_COLUMNS),
    )


def test_decode_frames(spark, data_dir, frames, tmp_path):
    columns = [*RECORD_KEY, "schema_id", "subject", "version_no", "event_json"]
    result = topic_jobs.decode_frames(spark, data_dir, str(tmp_path))
    assert_same_rows(result, pick(filter_decodable(frames), columns))
    quarantine_df = (
        Target(spark, str(tmp_path)).table("quarantine").read().select(RAW_COLUMNS)
    )
    assert_same_rows(
        quarantine_df, pick([f for f in frames if f["event"] is None], RAW_COLUMNS)
    )


def test_all_schema_versions_of_a_subject_decode_to_one_table(spark, data_dir, frames):
    expected = [
        {
            **only(
                frame,
                [
                    *RECORD_KEY,
                    "version_no",
                    "event_name",
                    "bpi_id",
                    "payload_timestamp",
                ],
            ),
            **{
                name: frame["event"].get(name)
                for name in ("attempt", "amount", "channel", "note")
            },
            "event_id": frame["event"].get("eventId"),
        }
        for frame in filter_decodable(frames)
        if frame["subject"] == "step"
    ]
    assert_same_rows(
        topic_jobs.decode_subject_to_typed_table(spark, data_dir), expected
    )


def test_each_frame_is_either_an_envelope_or_quarantined(spark, data_dir, frames):
    columns = [
        *RECORD_KEY,
        "event_time",
        "event_name",
        "bpi_id",
        "payload_timestamp",
        "is_start",
    ]
    envelopes = topic_jobs.frame_envelopes(spark, data_dir)
    assert_same_rows(envelopes, pick(model.accepted(frames), columns))
    quarantine_df = topic_jobs.quarantine_bad_frames(spark, data_dir)
    assert_same_rows(
        quarantine_df, pick(rejected(frames), [*RECORD_KEY, "reason", "schema_id"])
    )


def test_rekeying_preserves_message_values(spark, data_dir, frames):
    expected = [
        {
            **frame,
            "new_key": frame["bpi_id"],
            "old_key": model.as_text(frame["msg_key"]),
        }
        for frame in filter_decodable(frames)
        if frame["reason"] != "id_not_text"
    ]
    columns = [*RECORD_KEY, "new_key", "old_key", "event_time", "msg_value"]
    assert_same_rows(
        topic_jobs.rekey_by_process_id(spark, data_dir), pick(expected, columns)
    )


def test_stage_counts(spark, data_dir, frames):
    pair_counts = Counter(id(matched_frame) for matched_frame, _ in model.pairs(frames))
    counts_by_hour = defaultdict(Counter)
    for frame in frames:
        is_accepted = frame["reason"] is None
        counts_by_hour[
            frame["event_time"].replace(minute=0, second=0, microsecond=0)
        ].update(
            read_count=1,
            rejected_count=int(not is_accepted),
            start_count=int(is_accepted and frame["is_start"]),
            other_count=int(is_accepted and not frame["is_start"]),
            no_id_count=int(is_accepted and frame["bpi_id"] is None),
            matched_count=int(pair_counts[id(frame)] > 0),
            pair_count=pair_counts[id(frame)],
        )
    expected = [
        {"hour_start": hour, **counts} for hour, counts in counts_by_hour.items()
    ]
    assert_same_rows(topic_jobs.stage_counts(spark, data_dir), expected)


def test_audit_stream_forwards_every_record(spark, data_dir, tmp_path):
    records = table_rows(data_dir, "topic_frames")
    expected = [
        {
            **only(record, [*RECORD_KEY, "event_time"]),
            "key_text": model.as_text(record["msg_key"]),
            "value_bytes": (
                None if record["msg_value"] is None else len(record["msg_value"])
            ),
        }
        for record in records
    ]
    assert_same_rows(topic_audit_stream(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/records"), records)


def test_flatten_event_fields(spark, data_dir, frames):
    kind_by_type = {type(None): "null", bool: "boolean", int: "integer", float: "float"}
    expected = [
        {
            **only(frame, RECORD_KEY),
            "field_path": path,
            "value_kind": (kind := kind_by_type.get(type(value), "text")),
            "text_value": model.to_json_value(value) if kind == "text" else None,
            "long_value": value if kind == "integer" else None,
            "double_value": value if kind == "float" else None,
            "bool_value": value if kind == "boolean" else None,
        }
        for frame in filter_decodable(frames)
        for path, value in model.leaves(frame["event"])
    ]
    assert_same_rows(fields.flatten_event_fields(spark, data_dir), expected)


def test_lookup_path_usage(spark, data_dir, frames):
    usage = defaultdict(Counter)
    for frame in filter_decodable(frames):
        for field_name in model.FIELDS:
            path, value = model.lookup(frame["event"], field_name)
            is_non_text = value is not None and model.as_text(value) is None
            usage[frame["schema_id"], field_name, path].update(
                record_count=1, non_text_count=int(is_non_text)
            )
    key_columns = ("schema_id", "field_name", "found_path")
    expected = [
        {**dict(zip(key_columns, values)), **counts} for values, counts in usage.items()
    ]
    assert_same_rows(fields.lookup_path_usage(spark, data_dir), expected)


def json_kinds(value, path):
    if isinstance(value, list):
        return {
            path_and_kind for item in value for path_and_kind in json_kinds(item, path)
        }
    if isinstance(value, dict):
        nested_kinds = (
            json_kinds(item, f"{path}.{key}") for key, item in value.items()
        )
        return {(path, "object")}.union(*nested_kinds)
    kind_by_type = {str: "text", bool: "boolean", int: "number", float: "number"}
    return set() if value is None else {(path, kind_by_type[type(value)])}


def test_index_mapping_conflicts(spark, data_dir, frames):
    observed_mappings = defaultdict(lambda: defaultdict(list))
    for frame in filter_decodable(frames):
        index = f"aggregated-info{frame['received_at']:%Y-%m-%d}"
        for key, value in model.to_json_value(frame["event"]).items():
            for path, kind in json_kinds(value, key):
                observed_mappings[index, path][kind].append(frame["schema_id"])
    expected = [
        {
            "index_name": index,
            "field_path": path,
            "value_kind": kind,
            "record_count": len(schema_ids),
            "schema_count": len(set(schema_ids)),
        }
        for (index, path), schema_ids_by_kind in observed_mappings.items()
        for kind, schema_ids in schema_ids_by_kind.items()
        if len(schema_ids_by_kind) > 1
    ]
    assert expected
    assert_same_rows(fields.index_mapping_conflicts(spark, data_dir), expected)
