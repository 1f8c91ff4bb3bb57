"""Tests for streaming output timing, state eviction and checkpoint recovery.

Each delivery starts a new query on the same checkpoint, so every step is also a restart.
"""

import json
import time
from datetime import UTC, datetime, timedelta
from itertools import count
from random import Random

import pytest
from pyspark.sql.functions import lit

from eventloom.operators.envelopes import flat_envelopes
from eventloom.operators.writes import with_position_and_content
from eventloom.settings import Settings
from eventloom.sinks.table import Table
from eventloom.sinks.target import Target
from eventloom.sources.datasets import SCHEMAS
from eventloom.sources.replay import replay
from eventloom.streaming.correlation import deciding_starts, start_indexing
from eventloom.streaming.hygiene import (
    start_late_record_report,
    start_retry_deduplication,
)
from eventloom.streaming.indexing import start_periodic_flush, start_wall_clock_flush
from eventloom.streaming.lanes import SaltBuckets
from eventloom.streaming.live import BATCH_METRICS, StreamTimeIndexer
from eventloom.streaming.monitoring import start_status_updates, get_status_table
from eventloom.streaming.pairing import start_timeout_alerts
from eventloom.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    get_state_table,
    run_replay,
    read_folder_stream,
    for_each_batch,
    read_folder,
    write_stream_to_folder,
)
from tests import model
from tests.support import (
    assert_same_rows,
    measure_bytes_written,
    flat_event,
    generate_incompressible_text,
    count_rows_scanned,
    session_conf,
    table_rows,
    write_rows,
)

SETTINGS = Settings(start_name="start")


class StreamHarness:
    """A file stream source, output target and checkpoint for testing a streaming query."""

    def __init__(self, spark, base_dir, table_name):
        self.folder = base_dir / "inbox"
        self.table = table_name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self.folder)
        )
        self.target = Target(spark, str(base_dir / "target"))
        self.checkpoint = self.target.checkpoint(SETTINGS)

    def put(self, *rows):
        staging_path = self.folder / "_draft"
        write_rows(staging_path, self.table, rows)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")

    def deliver(self, start_query, *rows):
        self.put(*rows)
        query = start_query()
        query.awaitTermination()
        return query


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def events(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "flat_events")


@pytest.fixture
def queue(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "pending_documents")


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a function that injects a failure between the next append and the checkpoint commit."""
    original_append = Table.append

    def append_and_crash(table, df, batch=None):
        original_append(table, df, batch)
        monkeypatch.setattr(Table, "append", original_append)
        raise OSError("a crash made up for the test")

    return lambda: monkeypatch.setattr(Table, "append", append_and_crash)


def document(write_id, doc_id, offset_seconds):
    written_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)
    related_events = [f"e{write_id}"]
    return dict(
        write_id=write_id,
        doc_id=doc_id,
        written_at=written_at,
        related_events=related_events,
    )


def test_indexing_emits_immediately_evicts_state_and_tolerates_clock_skew(events):
    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return start_indexing(envelopes, events.target, SETTINGS, SaltBuckets(2))

    def get_indexed_offsets():
        return dict(
            events.target.index().read().select("doc_id", "msg_offset").collect()
        )

    future_event = flat_event(2, "34:00", "X", "view", received="10:30")
    events.deliver(start_query, flat_event(1, "10:00", "A", "start"), future_event)
    assert get_indexed_offsets() == {"A": 1}

    query = events.deliver(
        start_query,
        flat_event(3, "9:50", "A", "view", received="10:30"),
        flat_event(4, "10:10", "A", "view", received="10:50:00.001"),
        flat_event(5, "5:00", "C", "start", received="11:00"),
        flat_event(6, "20:00", "B", "view"),
    )
    assert get_indexed_offsets() == {"A": 3, "C": 5}
    state_reader = events.target.spark.read.format("statestore").option(
        "joinSide", "left"
    )
    state_df = state_reader.load(
        f"{events.target.checkpoint(SETTINGS, 'indexing')}/progress"
    )
    assert {row.key[0] for row in state_df.collect()} == {"X", "B"}
    assert query.lastProgress.stateOperators[0].numRowsRemoved > 1


def test_indexing_scans_batch_three_times_without_rescanning_output(spark, events):
    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return start_indexing(
            envelopes, events.target, SETTINGS, SaltBuckets(1), clock="event_time"
        )

    rows = make_hot_key_events()
    assert count_rows_scanned(
        spark, lambda: events.deliver(start_query, *rows)
    ) == 3 * len(rows)
    documents = events.target.index().read().collect()
    assert sorted(row.msg_offset for row in documents) == list(range(3980, 4000))


def test_indexing_retries_edge_case_batch_without_data_loss(
    events, crash_after_next_write
):
    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return start_indexing(
            envelopes, events.target, SETTINGS, SaltBuckets(1), clock="event_time"
        )

    initial_rows = [
        flat_event(0, "24:10", "", "start"),
        flat_event(1, "23:00", "late", "start", received="24:10"),
        flat_event(2, "24:10", None, "start"),
    ]
    crash_after_next_write()
    with pytest.raises(Exception, match="made up"):
        events.deliver(start_query, *initial_rows, *initial_rows)
    events.deliver(
        start_query,
        flat_event(3, "23:35", "late", "view", "24:11"),
        flat_event(4, "24:50", "", None),
    )
    documents = (
        events.target.index()
        .read()
        .select("index_name", "doc_id", "msg_offset")
        .collect()
    )
    assert sorted(documents) == [
        ("aggregated-info2024-01-01", "late", 1),
        ("aggregated-info2024-01-02", "", 4),
    ]


def test_indexing_prunes_redundant_starts_without_losing_documents(events):
    rng = Random(1)

    def make_event(offset, process_id, event_name):
        minute = rng.randrange(22 * 60, 26 * 60) + rng.choice([0, 0, 0, -100, 100])
        received_at = f"0:{minute + rng.randrange(-30, 45)}"
        return flat_event(offset, f"0:{minute}", process_id, event_name, received_at)

    event_specs = [(str(n), "view") for n in range(60) for _ in range(10)]
    event_specs += [
        (str(n), "process_started") for n in range(60) for _ in range(n * n // 10)
    ]
    settings = Settings()
    envelopes = flat_envelopes(events.stream, settings)
    query = events.deliver(
        lambda: start_indexing(envelopes, events.target, settings, SaltBuckets(1)),
        *(make_event(offset, *spec) for offset, spec in enumerate(event_specs)),
    )
    assert (
        query.recentProgress[0].stateOperators[0].numRowsUpdated < len(event_specs) / 2
    )

    model_envelopes = [
        model.make_envelope(
            row, model.Struct(name=row["event_name"], bpiId=row["bpi_id"])
        )
        for row in table_rows(events.folder, "0")
    ]
    documents_df = (
        events.target.index().read().select("index_name", "doc_id", "msg_offset")
    )
    expected = model.indexes(model_envelopes, "received_at").values()
    assert_same_rows(documents_df, model.pick(expected, documents_df.columns))


def test_timeout_alert_waits_until_no_match_can_arrive(spark, events):
    alerts = events.target.table("alerts")

    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return start_timeout_alerts(envelopes, alerts, events.checkpoint, SETTINGS)

    start_events = [
        flat_event(offset, "10:00", process_id, "start")
        for offset, process_id in enumerate("AB")
    ]
    events.deliver(start_query, *start_events, flat_event(2, "11:20", "C", "view"))
    assert not alerts.read().collect()

    boundary_event = flat_event(3, "10:40", "A", "view", received="11:20")
    matched_start = flat_event(4, "10:50", "C", "start", received="11:25")
    events.deliver(
        start_query, boundary_event, matched_start, flat_event(5, "20:00", None, "view")
    )
    assert [alert.bpi_id for alert in alerts.read().collect()] == ["B"]
    assert not get_state_table(spark, events.checkpoint).read().collect()


def test_stream_time_persists_across_restarts_and_redeliveries_are_reported_once(
    events,
):
    late_table = events.target.table("late")

    def start_query():
        return start_late_record_report(
            events.stream, late_table, events.checkpoint, SETTINGS.lateness
        )

    event_times = ["10:00", "9:00", "9:20", "9:19:59.999"]
    records = [
        flat_event(offset, event_time, None, "view")
        for offset, event_time in enumerate(event_times)
    ]
    events.deliver(start_query, *records[:2])
    events.deliver(start_query, *records[1:])
    actual = late_table.read().select("msg_offset", "behind_ms", "event_name").collect()
    assert sorted(actual) == [(1, 3_600_000, "view"), (3, 2_400_001, "view")]


def test_deduplication_refreshes_ttl_on_retry_and_evicts_expired_ids(
    spark, events, crash_after_next_write
):
    deduplicated_table = events.target.table("kept")

    def start_query():
        return start_retry_deduplication(
            events.stream, deduplicated_table, events.checkpoint, timedelta(minutes=80)
        )

    def make_event(offset, event_time, event_id):
        return flat_event(offset, event_time, "A", "view", event_id=event_id)

    events.deliver(
        start_query,
        make_event(0, "8:00", 1),
        make_event(1, "8:00", 2),
        make_event(2, "9:20", 1),
    )
    crash_after_next_write()
    with pytest.raises(Exception, match="made up"):
        events.deliver(
            start_query, make_event(3, "10:40", 1), make_event(4, "12:01", 1)
        )
    events.deliver(start_query)
    assert sorted(row.msg_offset for row in deduplicated_table.read().collect()) == [
        0,
        1,
        4,
    ]
    assert get_state_table(spark, events.checkpoint).read().count() == 1


def test_status_updates_count_each_record_once_regardless_of_order(
    spark, events, crash_after_next_write
):
    statuses = get_status_table(spark, events.target.path("statuses"))

    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return start_status_updates(envelopes, statuses, events.checkpoint)

    terminal_event = flat_event(2**60 + 1, "90:00", "A", "process_failed")
    crash_after_next_write()
    with pytest.raises(Exception, match="made up"):
        events.deliver(start_query, terminal_event)
    events.deliver(start_query, flat_event(2**60, "1:00", "A", "start"), terminal_event)
    assert statuses.read().select("event_count", "last_change.state").collect() == [
        (2, "failed")
    ]


def test_failed_flush_is_retried_without_data_loss(queue, crash_after_next_write):
    def start_query():
        return start_periodic_flush(queue.stream, queue.target, SETTINGS)

    crash_after_next_write()
    with pytest.raises(Exception, match="made up"):
        queue.deliver(
            start_query, document(2, "A", 0), document(1, "A", 29), document(3, "A", 40)
        )
    queue.deliver(start_query, document(4, "A", 59), document(5, "B", 100))
    flushes = queue.target.table("flushes").read().orderBy("written_at").collect()
    assert [flush.related_events for flush in flushes] == [["e2", "e1"], ["e3", "e4"]]
    assert [d.related_events for d in queue.target.index().read().collect()] == [
        ["e3", "e4"]
    ]


def test_wall_clock_flush_runs_without_new_input(spark, queue):
    processed_ids = ["B"]

    def read_processed_flags():
        return spark.sql(f"SELECT '{processed_ids[-1]}' AS doc_id, true AS processed")

    def wait_for_document(doc_id):
        index = queue.target.index()
        deadline = time.monotonic() + 300
        while not query.awaitTermination(0.5) and time.monotonic() < deadline:
            documents_by_id = (
                {d.doc_id: d for d in index.read().collect()} if index.exists() else {}
            )
            if doc_id in documents_by_id:
                return documents_by_id
        raise TimeoutError(doc_id)

    queue.put(document(1, "A", 0), document(2, "A", 5), document(3, "B", 0))
    started_at = datetime.now(UTC)
    flush_interval = timedelta(seconds=1)
    query = start_wall_clock_flush(
        queue.stream, read_processed_flags, queue.target, SETTINGS, flush_interval
    )
    try:
        first_snapshot = wait_for_document("A")
        processed_ids.append("someone else")
        assert wait_for_document("B")["B"].related_events == ["e3"]
    finally:
        query.stop()
    assert {key: d.related_events for key, d in first_snapshot.items()} == {
        "A": ["e1", "e2"]
    }
    assert first_snapshot["A"].index_name in {
        f"aggregated-info{ts.date()}" for ts in (started_at, datetime.now(UTC))
    }


def start_batch_collector(
    stream, batches, base_dir, trigger=IMMEDIATE_TRIGGER, pause=0
):
    """Start a query that appends each micro-batch's sorted values to ``batches``."""

    def collect_batch(batch_df, _):
        time.sleep(pause)
        batches.append(sorted(value for (value,) in batch_df.collect()))

    return for_each_batch(stream, collect_batch, f"{base_dir}/checkpoint", trigger)


def test_replay_preserves_order_across_batches(spark, tmp_path, strained):
    batches = []
    source = replay(
        spark.range(1000).selectExpr("id * 7 % 1000 AS n"), ["n"], f"{tmp_path}/in"
    )
    run_replay(source, start_batch_collector(source.stream, batches, tmp_path))
    assert len(batches) == 5
    assert [value for batch in batches for value in batch] == list(range(1000))


def test_slow_consumer_applies_backpressure_to_replay(spark, tmp_path, strained):
    source = replay(spark.range(1000), ["id"], f"{tmp_path}/in")
    batches = []
    copy_query = write_stream_to_folder(
        source.stream, f"{tmp_path}/copy", f"{tmp_path}/copying", IMMEDIATE_TRIGGER
    )
    copied_stream = read_folder_stream(source.stream, f"{tmp_path}/copy")
    run_replay(
        source,
        copy_query,
        start_batch_collector(copied_stream, batches, tmp_path, pause=2),
    )
    assert max(map(len, batches)) < 500
    assert [value for batch in batches for value in batch] == list(range(1000))


def test_replay_fails_on_stopped_query_and_can_resume(spark, tmp_path, strained):
    spark.range(1000).write.parquet(f"{tmp_path}/table")
    input_df = spark.read.parquet(f"{tmp_path}/table")
    batches = []
    source = replay(input_df, ["id"], f"{tmp_path}/in")
    next(source.releases())
    stopped_query = start_batch_collector(
        source.stream, batches, tmp_path, trigger=None
    )
    stopped_query.awaitTermination()
    with pytest.raises(RuntimeError, match="before its input ended"):
        run_replay(source, stopped_query)

    source = replay(input_df, ["id"], f"{tmp_path}/in")
    run_replay(source, start_batch_collector(source.stream, batches, tmp_path))
    assert [value for batch in batches for value in batch] == list(range(1000))


def test_replay_of_empty_table_emits_no_rows(spark, tmp_path):
    source = replay(spark.range(0), ["id"], f"{tmp_path}/in")
    run_replay(
        source,
        write_stream_to_folder(
            source.stream, f"{tmp_path}/copy", f"{tmp_path}/copying", IMMEDIATE_TRIGGER
        ),
    )
    assert read_folder(source.stream, f"{tmp_path}/copy").isEmpty()


def test_starts_are_pruned_across_arrow_batches_in_a_partition(spark):
    starts_df = spark.range(1000, numPartitions=1).selectExpr(
        "'A' AS bpi_id",
        "0L AS partition_no",
        "id AS msg_offset",
        "(id + 300) % 1000 AS event_ms",
        "timestamp_millis((id + 300) % 1000) AS event_time",
        "timestamp_millis(id) AS received_at",
        "'{}' AS event_json",
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        retained_starts = deciding_starts(
            with_position_and_content(starts_df, "received_at"), SETTINGS
        ).collect()
    assert sorted(row.msg_offset for row in retained_starts) == [699, 700, 999]


def test_unordered_consumer_reads_backlog_in_bounded_batches(spark, tmp_path):
    backlog_df = spark.range(30, numPartitions=30)
    batches = []
    backlog_df.write.parquet(f"{tmp_path}/in")
    stream = read_folder_stream(backlog_df, f"{tmp_path}/in", in_order=False)
    for_each_batch(
        stream,
        lambda batch_df, _: batches.append(batch_df.collect()),
        f"{tmp_path}/checkpoint",
    ).awaitTermination()
    assert [len(batch) for batch in batches] == [12, 12, 6]
    assert sorted(row.id for batch in batches for row in batch) == list(range(30))


def test_salt_buckets_scale_with_skew_and_are_pinned_per_checkpoint(spark, tmp_path):
    skewed_df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS bpi_id",
        "timestamp_millis(id) AS event_time",
    )
    with session_conf(spark, {"spark.sql.shuffle.partitions": "60"}):
        salt_buckets = SaltBuckets.measure(skewed_df, SETTINGS).pinned(
            spark, str(tmp_path)
        )
    assert salt_buckets.busy == {"hot": pytest.approx(40, abs=4)}
    assert SaltBuckets().pinned(spark, str(tmp_path)) == salt_buckets


def test_short_burst_gets_multiple_salt_buckets(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "if(id BETWEEN 50000 AND 57999, 'burst', string(id)) AS bpi_id",
        "timestamp_seconds(id) AS event_time",
    )
    assert SaltBuckets.measure(skewed_df, SETTINGS).busy == {"burst": 4}


def test_old_backlog_is_fully_joined_and_reported_in_metrics(
    spark, events, crash_after_next_write
):
    indexer = StreamTimeIndexer(events.target, SETTINGS)
    indexer.expect(spark.range(2).toDF("partition_no"))
    processing_time = lit(datetime(2024, 1, 2, tzinfo=UTC))

    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return for_each_batch(
            envelopes,
            lambda batch_df, batch_id: indexer.index(
                batch_df, processing_time, batch_id
            ),
            indexer.checkpoint,
        )

    def make_event(partition, offset, event_time, event_name):
        return flat_event(
            offset,
            event_time,
            "A",
            event_name,
            received="24:00",
            partition_no=partition,
        )

    leading_rows = [
        make_event(0, 0, "10:00", "start"),
        make_event(0, 1, "21:00", "view"),
    ]
    events.deliver(start_query, *leading_rows, make_event(0, 2, "10:20", "view"))
    crash_after_next_write()
    with pytest.raises(Exception, match="made up"):
        events.deliver(
            start_query,
            leading_rows[0],
            make_event(1, 7, "10:10", "view"),
            make_event(1, 8, "21:00", "x"),
        )
    start_query().awaitTermination()

    documents = (
        events.target.index().read().select("index_name", "msg_offset").collect()
    )
    assert documents == [("aggregated-info2024-01-02", 7)]
    metrics = (
        indexer.figures.read().orderBy("batch_no").select(*BATCH_METRICS).collect()
    )
    assert metrics == [(3, 1, 1, 0, 1), (2, 0, 0, 1, 1)]
    state_df = get_state_table(spark, indexer.checkpoint).read()
    assert sorted(row.msg_offset for row in state_df.collect()) == [1, 8]


def test_backlog_writes_events_once_without_rewriting_unrelated_ids(spark, events):
    indexer = StreamTimeIndexer(events.target, SETTINGS)
    indexer.expect(spark.range(2).toDF("partition_no"))
    processing_time = lit(datetime(2024, 1, 2, tzinfo=UTC))

    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return for_each_batch(
            envelopes,
            lambda batch_df, batch_id: indexer.index(
                batch_df, processing_time, batch_id
            ),
            indexer.checkpoint,
        )

    def measure_batch_bytes(*rows):
        return measure_bytes_written(spark, lambda: events.deliver(start_query, *rows))

    view_events = [
        flat_event(
            n,
            "10:00",
            generate_incompressible_text(n, 32),
            "view",
            note=generate_incompressible_text(n, 1000),
        )
        for n in range(9000)
    ]
    assert measure_batch_bytes(*view_events) < 1.5 * 1000 * len(view_events)
    lagging_start = flat_event(
        0, "10:40", view_events[7]["bpi_id"], "start", partition_no=1
    )
    assert measure_batch_bytes(lagging_start) < 32 * len(view_events)

    (document,) = events.target.index().read().collect()
    assert document.latest_update_timestamp == "10:00"
    assert [json.loads(event)["note"] for event in document.related_events] == [
        view_events[7]["note"]
    ]
    assert indexer.pair_counts.read().collect() == [(view_events[7]["bpi_id"], 1)]


def make_backlog_indexer(spark, harness):
    """Return an indexer that expects two partitions and a function that starts its query."""
    indexer = StreamTimeIndexer(harness.target, SETTINGS)
    indexer.expect(spark.range(2).toDF("partition_no"))
    envelopes = flat_envelopes(harness.stream, SETTINGS)

    def index_batch(batch_df, batch_id):
        indexer.index(batch_df, lit(datetime(2024, 1, 2, tzinfo=UTC)), batch_id)

    return indexer, lambda: for_each_batch(envelopes, index_batch, indexer.checkpoint)


def make_hot_key_events():
    """Return one start and 199 view events for each of 20 processes, all with the same event time."""
    event_names = ["start"] * 20 + ["view"] * 3980
    return [
        flat_event(n, "10:00", str(n % 20), name) for n, name in enumerate(event_names)
    ]


def test_backlog_batch_scan_count_is_bounded(spark, events):
    (indexer, start_query), rows = (
        make_backlog_indexer(spark, events),
        make_hot_key_events(),
    )
    assert count_rows_scanned(
        spark, lambda: events.deliver(start_query, *rows)
    ) < 12 * len(rows)
    assert indexer.figures.read().select(*BATCH_METRICS).collect() == [
        (4000, 0, 20, 3980, 20)
    ]


def test_backlog_with_edge_cases_keeps_latest_write_per_document(spark, events):
    indexer, start_query = make_backlog_indexer(spark, events)
    leading_rows = [
        flat_event(0, "8:00", "restarted", "start"),
        flat_event(1, "8:10", "restarted", "view"),
        flat_event(2, "9:00", "late", "start"),
        flat_event(3, "9:50", "", None),
        flat_event(4, "10:00", "", "start"),
        flat_event(5, "10:00", "restarted", "start"),
        flat_event(6, "10:41", "", "view"),
        flat_event(7, "12:00", None, "start"),
        flat_event(8, "10:00", "late", "start"),
        flat_event(9, "10:05", "", "view"),
    ]
    events.deliver(start_query, *leading_rows, *leading_rows)
    lagging_specs = [("9:10", "late"), ("10:10", "late"), ("10:10", "never started")]
    lagging_rows = [
        flat_event(n, *spec, "view", partition_no=1)
        for n, spec in enumerate(lagging_specs)
    ]
    events.deliver(start_query, leading_rows[4], *lagging_rows)

    documents_df = (
        events.target.index().read().join(indexer.pair_counts.read(), "doc_id")
    )
    actual = documents_df.select(
        "doc_id", "partition_no", "msg_offset", "pair_count"
    ).collect()
    assert sorted(actual) == [("", 0, 3, 1), ("late", 0, 8, 1), ("restarted", 0, 5, 1)]
    metrics = (
        indexer.figures.read().orderBy("batch_no").select(*BATCH_METRICS).collect()
    )
    assert metrics == [(10, 2, 5, 2, 3), (3, 0, 0, 1, 1)]


def test_alert_is_emitted_once_without_rewriting_existing_state(spark, events):
    alerts = events.target.table("alerts")
    state_table = get_state_table(spark, events.checkpoint)

    def start_query():
        envelopes = flat_envelopes(events.stream, SETTINGS)
        return start_timeout_alerts(envelopes, alerts, events.checkpoint, SETTINGS)

    events.deliver(start_query, flat_event(0, "10:00", "A", "start"))
    initial_files = set(state_table.read().inputFiles())
    for offset in (1, 2):
        events.deliver(start_query, flat_event(offset, f"11:2{offset}", "B", "view"))
    assert [alert.bpi_id for alert in alerts.read().collect()] == ["A"]
    assert set() < initial_files < set(state_table.read().inputFiles())
