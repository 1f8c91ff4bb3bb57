"""Tests for the Kafka, schema registry and search connectors, with network calls stubbed.

All addresses and credentials are placeholders.
"""

import json
import ssl
import subprocess
import sys
import urllib.request
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import current_timestamp

from eventloom.catalog import all_jobs
from eventloom.endpoint import Endpoint, HttpResponse
from eventloom.plans.indexing import bulk_index_requests
from eventloom.sinks.search import BulkWriter, save_documents
from eventloom.sinks.table import create_empty_df
from eventloom.sinks.target import Target
from eventloom.sources.datasets import SCHEMAS
from eventloom.sources.frames import AS_JSON, decode
from eventloom.sources.kafka import Topic, to_frames
from eventloom.sources.registry import LiveRegistry
from tests.support import assert_same_rows, collect_rows, table_rows


class StubEndpoint:
    """Returns canned responses in order and records the requests it receives."""

    def __init__(self, *responses):
        self.answers, self.received = list(responses), []

    def call(self, path, lines=None):
        self.received.append(lines or path)
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


def make_bulk_reply(*statuses):
    items = [{"index": {"status": status, "error": "why"}} for status in statuses]
    return HttpResponse(200, json.dumps({"items": items}).encode())


def send(cluster, operations, **options):
    return list(BulkWriter(cluster, backoff_seconds=0, **options).send(operations))


def test_bulk_requests_are_split_by_size():
    cluster = StubEndpoint(make_bulk_reply(201, 200), make_bulk_reply(201))
    assert send(cluster, ["a\n1", "b\n2", "c\n3"], request_bytes=8) == []
    assert cluster.received == [b"a\n1\nb\n2\n", b"c\n3\n"]


def test_only_transient_failures_are_retried():
    cluster = StubEndpoint(
        TimeoutError(),
        HttpResponse(503, b""),
        make_bulk_reply(201, 429, 400),
        make_bulk_reply(201),
    )
    assert send(cluster, ["a", "b", "c"]) == [{"operation": "c", "error": '"why"'}]
    assert cluster.received == [b"a\nb\nc\n"] * 3 + [b"b\n"]


def test_document_that_fails_entire_request_is_isolated():
    cluster = StubEndpoint(
        HttpResponse(400, b"empty id"),
        make_bulk_reply(201),
        HttpResponse(400, b"empty id"),
    )
    assert send(cluster, ["a", "b"]) == [{"operation": "b", "error": '"empty id"'}]


@pytest.mark.parametrize(
    "answer", [HttpResponse(401, b""), make_bulk_reply(403), make_bulk_reply(429)]
)
def test_raises_on_auth_failure_or_exhausted_retries(answer):
    with pytest.raises(ConnectionError):
        send(StubEndpoint(answer, answer), ["a"], attempts=2)


def test_documents_are_sent_from_executors(spark):
    class RejectingCluster:
        def call(self, path, lines=None):
            return HttpResponse(400, b"refused")

    documents_df = spark.range(0, 1, numPartitions=1).selectExpr(
        "'day' AS index_name",
        "'A' AS doc_id",
        "string(NULL) AS latest_update_timestamp",
        "false AS start_event_added",
        "array('{\"n\":1}') AS related_events",
    )
    (rejected_row,) = save_documents(
        documents_df, BulkWriter(RejectingCluster())
    ).collect()
    assert list(map(json.loads, rejected_row.operation.splitlines())) == [
        {"index": {"_index": "day", "_id": "A"}},
        {
            "id": "A",
            "latestUpdateTimestamp": None,
            "startEventAdded": False,
            "relatedEvents": [{"n": 1}],
        },
    ]


def test_not_found_is_ignored_only_for_deletes():
    not_found_response = HttpResponse(
        200, json.dumps({"items": [{"delete": {"status": 404}}]}).encode()
    )
    assert send(StubEndpoint(not_found_response), ["a"]) == []
    with pytest.raises(ConnectionError):
        send(StubEndpoint(make_bulk_reply(404)), ["a"])


@pytest.mark.parametrize(
    "name",
    [
        "backfill_search_index",
        "repair_live_index",
        "flush_stored_sessions",
        "periodic_flush_stream",
        "wall_clock_flush_stream",
    ],
)
def test_jobs_send_changes_to_search_cluster(spark, sample_dir, tmp_path, name):
    class RejectingCluster:
        """Rejects every action, so the ``refused`` table records everything that was sent."""

        def call(self, path, lines=None):
            actions = [
                json.loads(line)
                for line in lines.splitlines()
                if not line.startswith(b'{"id"')
            ]
            items = [
                {op_type: {"status": 400, "error": "no"}} for (op_type,) in actions
            ]
            return HttpResponse(200, json.dumps({"items": items}).encode())

    target = Target(spark, str(tmp_path))
    job = all_jobs()[name]
    result = collect_rows(
        job(spark, sample_dir, target.folder, search=BulkWriter(RejectingCluster()))
    )
    stored_documents = {
        (row["index_name"], row["doc_id"]): row
        for row in collect_rows(target.index().read())
    }
    sent_actions = {}
    for (operation,) in target.table("refused").read().select("operation").collect():
        action, _, source = operation.partition("\n")
        ((op_type, metadata),) = json.loads(action).items()
        sent_actions.setdefault((metadata["_index"], metadata["_id"]), []).append(
            (op_type, source)
        )
    assert sent_actions.keys() == {(row["index_name"], row["doc_id"]) for row in result}
    for key, actions in sent_actions.items():
        if key in stored_documents:
            events = [
                event
                for event in stored_documents[key]["related_events"] or []
                if event is not None
            ]
            expected_suffix = remove_whitespace(f"[{','.join(events)}]}}")
            assert any(
                remove_whitespace(source).endswith(expected_suffix)
                for _, source in actions
            )
        else:
            assert actions == [("delete", "")]


def remove_whitespace(text):
    return "".join(text.split())


def test_requests_use_tls_verification_and_basic_auth(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout, context):
        calls.append((request, context))
        return nullcontext(SimpleNamespace(status=200, read=lambda: b"{}"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = Endpoint("https://search.invalid/", "user", "made-up")
    assert endpoint.call("/_bulk", b"a\n") == HttpResponse(200, b"{}")
    ((request, context),) = calls
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://search.invalid/_bulk",
    )
    assert request.get_header("Authorization") == "Basic dXNlcjptYWRlLXVw"
    assert context.verify_mode == ssl.CERT_REQUIRED and context.check_hostname
    assert "made-up" not in repr(BulkWriter(endpoint))


def test_credentials_require_https():
    with pytest.raises(ValueError, match="https"):
        Endpoint("http://search.invalid", "user", "made-up")


def test_registry_reads_are_paginated(spark):
    pages = [
        [{"id": 1, "schema": "a"}, {"id": 2, "schema": "b"}],
        [{"id": 1, "schema": "a"}],
    ]
    endpoint = StubEndpoint(
        *(HttpResponse(200, json.dumps(page).encode()) for page in pages)
    )
    assert LiveRegistry(endpoint, page_size=2).table(spark).collect() == [
        ("1", "a"),
        ("2", "b"),
    ]
    assert "offset=2" in endpoint.received[1]


def test_executors_fetch_newly_registered_schemas(spark):
    class UpdatedRegistry:
        def call(self, path, lines=None):
            schema = json.dumps({"type": "record", "name": "New", "fields": []})
            response_body = json.dumps({"schema": schema}).encode()
            return (
                HttpResponse(200, response_body)
                if path == "/schemas/ids/5"
                else HttpResponse(404, b"")
            )

    topic_df = spark.range(5, 7, numPartitions=1).selectExpr(
        "0 AS partition_no", "id AS msg_offset", "unhex('000000000' || id) AS msg_value"
    )
    registry = LiveRegistry(UpdatedRegistry())
    decoded_df = decode(
        topic_df, registry.table(spark), registry.schema_of, event_json=AS_JSON
    )
    result = decoded_df.selectExpr(
        "msg_offset", "coalesce(reject_reason, event_json)"
    ).collect()
    assert dict(result) == {5: "{}", 6: "unknown_schema"}


def test_registry_outage_is_not_treated_as_unknown_schema():
    with pytest.raises(ConnectionError):
        LiveRegistry(StubEndpoint(HttpResponse(500, b""))).schema_of("5")


def test_executor_objects_unpickle_without_importing_package(tmp_path):
    endpoint = Endpoint("https://service.invalid")
    pickled = cloudpickle.dumps(
        [BulkWriter(endpoint), LiveRegistry(endpoint), AS_JSON.of_record]
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); print('eventloom' in sys.modules)"
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert output.strip() == b"False"


def test_new_consumer_subscribes_at_latest_offset():
    topic = Topic(
        "broker.invalid:9092", "events", options={"kafka.security.protocol": "SSL"}
    )
    expected = {
        "subscribe": "events",
        "startingOffsets": "latest",
        "kafka.security.protocol": "SSL",
    }
    assert expected.items() <= topic.source_options().items()


def test_kafka_frames_match_stored_frame_schema(spark):
    kafka_df = create_empty_df(
        spark,
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,"
        " timestamp TIMESTAMP, timestampType INT",
    )
    stored_df = create_empty_df(spark, SCHEMAS["topic_frames"])
    assert to_frames(kafka_df, current_timestamp()).dtypes == stored_df.dtypes


def parse_json_objects(entries):
    try:
        events = [json.loads(entry) for entry in entries or []]
    except (ValueError, TypeError):
        return None
    return events if all(isinstance(event, dict) for event in events) else None


def test_bulk_index_requests(spark, data_dir, tmp_path):
    expected, expected_rejects = {}, {}
    for row in sorted(
        table_rows(data_dir, "pending_documents"), key=lambda row: row["write_id"]
    ):
        events = parse_json_objects(row["related_events"])
        if row["doc_id"] is None or events is None:
            expected_rejects[row["write_id"]] = {"write_id": row["write_id"]}
            continue
        index_name = f"aggregated-info{row['written_at']:%Y-%m-%d}"
        source = {
            "id": row["doc_id"],
            "latestUpdateTimestamp": row["latest_update_timestamp"],
            "startEventAdded": bool(row["start_event_added"]),
            "relatedEvents": events,
        }
        expected[index_name, row["doc_id"]] = {
            "index_name": index_name,
            "doc_id": row["doc_id"],
            "write_id": row["write_id"],
            "event_count": len(events),
            "action_line": json.dumps(
                {"index": {"_index": index_name, "_id": row["doc_id"]}}
            ),
            "source_line": json.dumps(source),
        }
    assert_same_rows(
        bulk_index_requests(spark, data_dir, str(tmp_path)), list(expected.values())
    )

    quarantine_df = Target(spark, str(tmp_path)).table("quarantine").read()
    assert_same_rows(quarantine_df.select("write_id"), list(expected_rejects.values()))
    files = tmp_path.glob("request_files/*/part-*")
    lines = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(lines) == 2 * len(expected)
    assert [action["index"]["_id"] for action in lines[::2]] == [
        s["id"] for s in lines[1::2]
    ]
