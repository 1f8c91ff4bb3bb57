"""Tests that compare the nested event archive jobs with the brute-force reference model."""

from collections import defaultdict

import pytest

from eventloom.plans import correlation, payloads
from eventloom.plans.merging import collect_process_events
from eventloom.plans.pairing import followup_documents
from eventloom.sinks.target import Target
from eventloom.sources.avro_files import write_avro
from eventloom.sources.datasets import read_dataset
from eventloom.streaming.correlation import start_documents_stream
from tests import model
from tests.model import only, pick
from tests.support import assert_same_rows

RECORD_KEY = ["partition_no", "msg_offset"]
SOURCE_RECORD_KEY = ["source_table", *RECORD_KEY]
DOCUMENT_COLUMNS = ["index_name", "doc_id", "latest_update_timestamp", *RECORD_KEY]


@pytest.fixture
def nested(data_dir):
    return model.read_archive(data_dir, "nested_events")


@pytest.fixture
def gateway(data_dir):
    return model.read_archive(data_dir, "gateway_events")


def filter_with_payload(events):
    return [event for event in events if event["event"] is not None]


def test_correlate_nested_archive(spark, data_dir, nested):
    expected = pick(
        model.indexes(nested).values(),
        [*DOCUMENT_COLUMNS, "start_event_added", "event_json"],
    )
    assert_same_rows(correlation.correlate_nested_archive(spark, data_dir), expected)


def test_correlate_mixed_archives(spark, data_dir, nested, gateway, tmp_path):
    events = model.read_archive(data_dir, "flat_events") + nested + gateway
    result_df = correlation.correlate_mixed_archives(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df,
        pick(model.indexes(events).values(), [*DOCUMENT_COLUMNS, "source_table"]),
    )
    quarantine_df = Target(spark, str(tmp_path)).table("quarantine").read()
    assert_same_rows(
        quarantine_df.selectExpr(*SOURCE_RECORD_KEY, "reject_reason AS reason"),
        pick(
            [event for event in events if event["reason"]],
            [*SOURCE_RECORD_KEY, "reason"],
        ),
    )


def test_lookup_preserves_type_of_matched_field(spark, data_dir, gateway):
    value_kinds = {type(None): "none", int: "integer", str: "text", bytes: "text"}
    expected = [
        {
            **only(event, RECORD_KEY),
            "field_name": name,
            "value_kind": value_kinds[
                type(value := model.lookup(event["event"], name)[1])
            ],
            "text_value": model.as_text(value),
            "long_value": value if isinstance(value, int) else None,
        }
        for event in gateway
        for name in model.FIELDS
    ]
    assert_same_rows(payloads.union_field_lookup(spark, data_dir), expected)


def test_normalize_nested_values(spark, data_dir, nested, gateway, tmp_path):
    expected = [
        {
            **only(event, SOURCE_RECORD_KEY),
            "field_path": path,
            "text_value": model.as_text(value),
            "lossy": model.as_text(value).encode() != value,
        }
        for event in nested + gateway
        for path, value in model.leaves(event["event"])
        if isinstance(value, bytes)
    ]
    assert_same_rows(
        payloads.normalize_nested_values(spark, data_dir, str(tmp_path)), expected
    )
    stored_df = Target(spark, str(tmp_path)).table("nested_events").read()
    assert "binary" not in stored_df.schema.simpleString()
    assert (
        stored_df.where("payload IS NOT NULL").count()
        == len(filter_with_payload(nested))
        < stored_df.count()
    )


def test_records_to_json_documents(spark, data_dir, nested, gateway, tmp_path):
    expected = [
        {
            **event,
            "null_count": sum(
                value is None for _, value in model.leaves(event["event"] or {})
            ),
        }
        for event in nested + gateway
    ]
    result_df = payloads.records_to_json_documents(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df, pick(expected, [*SOURCE_RECORD_KEY, "event_json", "null_count"])
    )
    files = tmp_path.glob("json_lines/*/*/part-*")
    lines = [
        {"event_json": line} for file in files for line in file.read_text().splitlines()
    ]
    assert_same_rows(lines, pick(filter_with_payload(expected), ["event_json"]))


def test_split_branches(spark, data_dir, gateway, tmp_path):
    expected = [
        {**e, "branch": "start" if e["is_start"] else "other"}
        for e in filter_with_payload(gateway)
    ]
    result_df = payloads.split_branches(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df, pick(expected, [*RECORD_KEY, "branch", "event_name", "bpi_id"])
    )
    starts_df = (
        Target(spark, str(tmp_path)).table("branches", ["branch"]).read({"start"})
    )
    expected_starts = pick(
        [event for event in expected if event["is_start"]], [*RECORD_KEY, "payload"]
    )
    assert_same_rows(starts_df.select(*RECORD_KEY, "payload"), expected_starts)


def test_avro_files_and_tables_yield_same_events(
    spark, data_dir, nested, gateway, tmp_path
):
    for name in ("nested_events", "gateway_events"):
        write_avro(
            read_dataset(spark, data_dir, name).repartition(2), f"{tmp_path}/{name}"
        )
    columns = [
        *SOURCE_RECORD_KEY,
        "event_time",
        "event_name",
        "bpi_id",
        "payload_timestamp",
    ]
    result_df = payloads.ingest_avro_archive(spark, str(tmp_path))
    assert_same_rows(result_df, pick(filter_with_payload(nested + gateway), columns))


def test_followup_documents(spark, data_dir, nested):
    expected = [
        {
            **only(followup, [*RECORD_KEY, "event_json"]),
            "start_partition": start["partition_no"],
            "start_offset": start["msg_offset"],
            "doc_id": followup["bpi_id"],
            "latest_update_timestamp": followup["payload_timestamp"],
            "start_event_added": False,
        }
        for followup, start in model.pairs(nested)
    ]
    assert expected
    assert_same_rows(followup_documents(spark, data_dir), expected)


def test_start_documents_stream(spark, data_dir, nested):
    constant_fields = {
        "latest_update_timestamp": None,
        "start_event_added": False,
        "event_count": 1,
    }
    expected = [
        {
            **only(event, [*RECORD_KEY, "event_json"]),
            "doc_id": event["bpi_id"],
            **constant_fields,
        }
        for event in nested
        if event["is_start"]
    ]
    assert_same_rows(start_documents_stream(spark, data_dir), expected)


def test_collect_process_events(spark, data_dir, nested):
    events_by_id = defaultdict(list)
    for event in sorted(
        nested, key=lambda e: (e["received_at"], e["partition_no"], e["msg_offset"])
    ):
        events_by_id[event["bpi_id"]].append(event)
    expected = [
        {**entry, "doc_id": doc_id, "entry_no": entry_no, "event_count": len(events)}
        for doc_id, events in events_by_id.items()
        for entry_no, entry in enumerate(
            pick(events, [*RECORD_KEY, "event_name", "event_json"]), start=1
        )
        if doc_id is not None
    ]
    assert_same_rows(collect_process_events(spark, data_dir), expected)
