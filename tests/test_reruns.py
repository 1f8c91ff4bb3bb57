"""Tests for persisted job output, idempotent reruns and failure recovery."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime
from operator import itemgetter

import pytest

from eventloom.catalog import all_jobs
from eventloom.filesystem import SharedPath
from eventloom.plans import sessions_sql
from eventloom.plans.correlation import correlate_into_existing_index
from eventloom.plans.indexing import append_to_index, route_valid_documents
from eventloom.plans.indexing_sql import ACCUMULATED_INDEXES
from eventloom.plans.repairs import repair_live_index
from eventloom.plans.sessions import flush_stored_sessions
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset
from eventloom.streaming.indexing import wall_clock_flush_stream
from tests import model
from tests.support import (
    assert_same_rows,
    flat_event,
    collect_rows,
    query_duckdb,
    write_rows,
)

DOCUMENT_COLUMNS = [
    "index_name",
    "doc_id",
    "latest_update_timestamp",
    "partition_no",
    "msg_offset",
]


@pytest.mark.parametrize(
    "name",
    [
        "correlate_and_index_replay",
        "correlate_into_existing_index",
        "rebuild_index_day",
        "index_upsert",
        "accumulate_into_index",
        "flush_stored_sessions",
        "bulk_index_requests",
        "topic_audit_stream",
        "index_upsert_stream",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    first, second = (
        collect_rows(all_jobs()[name](spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first
    assert_same_rows(second, first)


def test_backfill_does_not_rewrite_unaffected_partitions(spark, awkward_dir, tmp_path):
    correlate_into_existing_index(spark, awkward_dir, str(tmp_path))
    index = Target(spark, str(tmp_path)).index()
    files = index.read({min(index.partitions())}).inputFiles()
    assert files and all("commit=0000000001" in file for file in files)


def test_incremental_append_applies_each_write_once(spark, awkward_dir, tmp_path):
    index = Target(spark, str(tmp_path)).index()
    index.overwrite(read_dataset(spark, awkward_dir, "index_documents"))
    pending_df = route_valid_documents(
        read_dataset(spark, awkward_dir, "pending_documents"), Settings()
    )
    append_to_index(pending_df.where(f"write_id < {2**33 + 200}"), index)
    result = all_jobs()["accumulate_into_index"](spark, awkward_dir, str(tmp_path))
    assert_same_rows(result, query_duckdb(awkward_dir, ACCUMULATED_INDEXES))


def test_repaired_live_indexes_match_replay(spark, awkward_dir, tmp_path):
    repair_live_index(spark, awkward_dir, str(tmp_path))
    expected = model.indexes(model.read_archive(awkward_dir, "flat_events")).values()
    index_df = Target(spark, str(tmp_path)).index().read()
    assert_same_rows(
        index_df.select(DOCUMENT_COLUMNS), model.pick(expected, DOCUMENT_COLUMNS)
    )


@pytest.mark.parametrize("finished_steps", [1, 2])
def test_flush_recovers_from_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch, finished_steps
):
    original_publish = SharedPath.publish_text
    # Copying the session store and the processed keys takes two commits before the flush starts.
    allowed_commits = iter(range(2 + finished_steps))

    def publish_or_fail(manifest, text):
        if next(allowed_commits, None) is None:
            raise OSError("a crash made up for the test")
        original_publish(manifest, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(SharedPath, "publish_text", publish_or_fail)
        flush_stored_sessions(spark, awkward_dir, str(tmp_path))

    flushed_df = flush_stored_sessions(spark, awkward_dir, str(tmp_path))
    assert_same_rows(flushed_df, query_duckdb(awkward_dir, sessions_sql.FLUSHED_INDEX))
    target = Target(spark, str(tmp_path))
    skipped_query = f"FROM stored_sessions EXCEPT {sessions_sql.UNPROCESSED_SESSIONS}"
    assert_same_rows(
        target.table("stored_sessions").read(), query_duckdb(awkward_dir, skipped_query)
    )
    assert target.table("processed_keys").read().join(flushed_df, "doc_id").isEmpty()


def reassemble_pages(pages_df, *key_columns):
    """Return each document's entries in page order, asserting that some document has 3+ pages."""
    entries_by_key = defaultdict(list)
    page_counts = Counter()
    for page in collect_rows(pages_df.orderBy("page_no")):
        entries_by_key[itemgetter(*key_columns)(page)] += page["related_events"]
        page_counts[itemgetter(*key_columns)(page)] += 1
    assert max(page_counts.values()) >= 3
    return entries_by_key


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("session_documents", sessions_sql.SESSION_LISTS),
        ("extend_stored_sessions", sessions_sql.EXTENDED_SESSION_LISTS),
    ],
    ids=["new", "extended"],
)
def test_pagination_preserves_all_session_entries(
    spark, awkward_dir, tmp_path, strained, name, statement
):
    all_jobs()[name](spark, awkward_dir, str(tmp_path))
    pages_df = Target(spark, str(tmp_path)).table("sessions").read()
    assert reassemble_pages(pages_df, "doc_id", "window_start") == {
        (row["doc_id"], row["window_start"]): row["entries"]
        for row in query_duckdb(awkward_dir, statement)
    }


def test_wall_clock_flush_indexes_complete_sessions(spark, tmp_path, strained):
    queue_dir = tmp_path / "pending_documents.parquet"
    target = Target(spark, f"{tmp_path}/target")
    queue_dir.mkdir()
    write_rows(tmp_path / "processed_keys.parquet", "processed_keys", [])
    document = {"doc_id": "A", "written_at": datetime(2024, 1, 1, tzinfo=UTC)}
    for write_ids in (range(40), range(40, 55)):
        rows = (
            {**document, "write_id": n, "related_events": [str(n)]} for n in write_ids
        )
        write_rows(queue_dir / f"{write_ids[0]}.parquet", "pending_documents", rows)
        wall_clock_flush_stream(spark, str(tmp_path), target.folder)
        latest_partition_df = target.index().read({max(target.index().partitions())})
        assert reassemble_pages(latest_partition_df, "doc_id") == {
            "A": list(map(str, write_ids))
        }


@pytest.mark.parametrize(
    "name", ["correlate_sessions_to_index", "accumulated_process_documents"]
)
def test_multi_page_document_is_fully_written_and_overwritten(
    spark, tmp_path, strained, name
):
    target = Target(spark, f"{tmp_path}/target")
    table = target.index() if "index" in name else target.table("documents")
    for hour, num_events in ((1, 40), (5, 9)):
        event_times = [f"{hour}:{minute}" for minute in range(num_events)]
        event_names = ["process_started", *["view"] * num_events]
        rows = [
            flat_event(-n, event_time, "A", event_names[n])
            for n, event_time in enumerate(event_times)
        ]
        write_rows(tmp_path / "flat_events.parquet", "flat_events", reversed(rows))
        all_jobs()[name](spark, str(tmp_path), target.folder)
        events = reassemble_pages(table.read(), "doc_id")["A"]
        assert [json.loads(event)["timestamp"] for event in events] == event_times
