"""Tests for the metered indexing job's metrics, output and number of scans per micro-batch."""

import pytest
from pyspark.sql.functions import col

from eventloom.operators.envelopes import flat_envelopes
from eventloom.streaming.live import (
    MINUTE_METRICS,
    get_minute_metrics_table,
    start_metered_indexing,
)
from tests.support import flat_event, count_rows_scanned
from tests.test_streams import SETTINGS, StreamHarness, make_hot_key_events


@pytest.fixture
def events(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "flat_events")


def deliver(harness, *rows):
    """Run the job on additional rows, treating those with a non-null ``note`` as rejected."""
    envelopes_df = flat_envelopes(harness.stream, SETTINGS).withColumn(
        "reject_reason", col("note")
    )
    harness.deliver(
        lambda: start_metered_indexing(envelopes_df, harness.target, SETTINGS), *rows
    )


def figures(harness):
    metrics_df = get_minute_metrics_table(harness.target).read().orderBy("minute_start")
    return metrics_df.select(*MINUTE_METRICS).collect()


def test_metered_indexing_does_not_recompute_join_for_documents(spark, events):
    rows = make_hot_key_events()
    # Only the last event of each process has a later arrival time.
    rows += [flat_event(len(rows) + n, "10:01", str(n), "view") for n in range(20)]
    assert count_rows_scanned(spark, lambda: deliver(events, *rows)) < 13 * len(rows)
    assert figures(events) == [(4000, 0, 20, 3980, 20), (20, 0, 0, 20, 0)]
    documents = events.target.index().read().collect()
    assert sorted(row.msg_offset for row in documents) == list(range(4000, 4020))


def test_metered_indexing_handles_edge_cases_ties_and_pairs_across_midnight(events):
    duplicate_event = flat_event(1, "23:50", "", None)
    deliver(
        events,
        flat_event(0, "23:50", "", "start"),
        duplicate_event,
        duplicate_event,
        flat_event(2, "20:00", None, "start", received="23:50"),
        flat_event(3, "20:00", "late", "start", received="23:50"),
        flat_event(4, "20:00", "rejected", "start", received="23:50", note="bad_body"),
        flat_event(5, "23:20", "tied", "view", received="23:50"),
        flat_event(6, "25:00", "tied", "view", received="23:50:30"),
    )
    deliver(
        events,
        flat_event(7, "24:10", "", "view"),
        flat_event(8, "25:00", "tied", "start", received="24:10"),
        flat_event(9, "23:40", "tied", "start", received="24:10"),
    )
    assert figures(events) == [(8, 2, 2, 1, 2), (3, 0, 2, 3, 2)]
    documents = (
        events.target.index()
        .read()
        .select("index_name", "doc_id", "msg_offset")
        .collect()
    )
    assert sorted(documents) == [
        ("aggregated-info2024-01-01", "", 1),
        ("aggregated-info2024-01-01", "late", 3),
        ("aggregated-info2024-01-02", "", 7),
        ("aggregated-info2024-01-02", "tied", 5),
    ]
