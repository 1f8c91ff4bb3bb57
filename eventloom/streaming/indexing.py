"""Streaming document indexing jobs: upserts, sessions and periodic flushes."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    current_timestamp,
    first,
    lit,
    min_by,
    session_window,
    struct,
    timestamp_millis,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from eventloom.catalog import job
from eventloom.functions.times import format_duration
from eventloom.operators.documents import (
    DOCUMENT_FIELDS,
    SESSION_KEY,
    to_session_fragments,
    build_header_aggregates,
    merge_into_pages,
    build_session_pages,
    assemble_documents,
    with_processed_flag,
)
from eventloom.operators.envelopes import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    RECORD_KEY,
    arrived_on_time,
    flat_envelopes,
    keyed,
)
from eventloom.operators.latest import latest_version_per_key
from eventloom.operators.sequences import Sequences
from eventloom.operators.writes import DOCUMENT_KEY, index_name, routed
from eventloom.plans.indexing import (
    SAVED_COLUMNS,
    route_valid_documents,
    get_documents_missing_id,
)
from eventloom.settings import Settings
from eventloom.sinks.daily_index import newest
from eventloom.sinks.search import BulkWriter, save_documents
from eventloom.sinks.table import BatchId, create_empty_df
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset, stream_dataset
from eventloom.sources.replay import replay
from eventloom.streaming.arrival import bound_watermark_by_arrival, with_event_watermark
from eventloom.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    WATERMARK_MARGIN,
    add_batch,
    get_state_table,
    run_replay,
    for_each_batch,
    read_folder,
    write_stream_to_folder,
)
from eventloom.workspace import materialize

FLUSH_PERIOD = timedelta(seconds=30)


def start_index_upserts(
    documents: DataFrame,
    target: Target,
    settings: Settings,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Upsert documents into the target's indexes. Older versions never overwrite newer ones."""
    index = target.index().declare(routed(documents, settings).schema)
    quarantine = target.table("quarantine").declare(
        get_documents_missing_id(documents).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        add_batch(quarantine, get_documents_missing_id(batch_df).distinct(), batch_id)
        add_batch(index, newest(route_valid_documents(batch_df, settings)), batch_id)

    return for_each_batch(documents, upsert_batch, target.checkpoint(settings), trigger)


@job
def index_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert pending documents, keeping the latest ``written_at`` regardless of arrival order.

    Ties are broken by the highest ``write_id``. Documents without an id are quarantined. Returns
    the contents of the indexes.
    """
    output = Target(spark, target)
    index = output.index().create_if_missing(
        read_dataset(spark, data_dir, "index_documents")
    )
    pending_documents = stream_dataset(spark, data_dir, "pending_documents")
    start_index_upserts(pending_documents, output, settings).awaitTermination()
    return index.read().select(*SAVED_COLUMNS)


def aggregate_closed_sessions(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate on-time events into one document per session, emitted when its window closes."""
    on_time_events = keyed(
        envelopes.where(arrived_on_time(settings)), "event_time", "payload_timestamp"
    )
    sessions = (
        with_event_watermark(on_time_events, settings)
        .dropDuplicates([*RECORD_KEY, "event_time"])
        .groupBy(
            "bpi_id",
            session_window("event_time", format_duration(settings.session_gap)),
        )
        .agg(
            timestamp_millis(F.min("event_ms")).alias("window_start"),
            timestamp_millis(F.max("event_ms")).alias("window_end"),
            count("*").alias("event_count"),
            bool_or("is_start").alias("start_event_added"),
            min_by("payload_timestamp", struct(*EVENT_ORDER)).alias(
                "latest_update_timestamp"
            ),
        )
        .selectExpr("bpi_id AS doc_id", "* EXCEPT (bpi_id, session_window)")
    )
    return bound_watermark_by_arrival(sessions, envelopes, settings)


@job
def session_documents_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    input_ended: bool = True,
) -> DataFrame:
    """Emit a summary of each process session when it closes, then evict its state.

    Late records and records without an id are dropped. If ``input_ended`` is true, all sessions
    close and the target accepts no more rows. Otherwise open sessions carry over to the next run.
    """
    output = Target(spark, target)
    records = read_dataset(spark, data_dir, "flat_events")
    replay_source = replay(
        records, ARRIVAL_ORDER, output.path("replay"), ends=input_ended
    )
    events = flat_envelopes(replay_source.stream, settings)
    sessions = aggregate_closed_sessions(events, settings)
    query = write_stream_to_folder(
        sessions,
        output.path("sessions"),
        output.checkpoint(settings),
        IMMEDIATE_TRIGGER,
    )
    run_replay(replay_source, query)
    return read_folder(sessions, output.path("sessions"))


def start_periodic_flush(
    documents: DataFrame,
    target: Target,
    settings: Settings,
    period: timedelta = FLUSH_PERIOD,
    allowed_lateness: timedelta = timedelta(0),
    trigger: timedelta | None = None,
    search: BulkWriter | None = None,
) -> StreamingQuery:
    """Merge documents per id and ``period`` window of ``written_at``, indexing them on close.

    ``allowed_lateness`` bounds how far out of order ``written_at`` may be, and delays each flush by
    that amount. Until then each document is a separate state row. Pages are written to the indexes
    and the ``flushes`` table, and assembled documents to the ``search`` cluster if given. Documents
    without an id are dropped.
    """
    windowed_documents = (
        documents.where("doc_id IS NOT NULL")
        .withWatermark(
            "written_at", format_duration(allowed_lateness + WATERMARK_MARGIN)
        )
        .groupBy(window("written_at", format_duration(period)), "write_id")
        .agg(first(struct("doc_id", "written_at", *DOCUMENT_FIELDS)).alias("document"))
        .selectExpr("window.end AS flush_time", "write_id", "document.*")
    )

    def build_pages(df: DataFrame) -> DataFrame:
        buffers = Sequences.of(df, ["flush_time", "doc_id"], ["written_at", "write_id"])
        pages = merge_into_pages(buffers, count("*").alias("document_count"))
        return routed(pages.withColumnRenamed("flush_time", "written_at"), settings)

    page_schema = build_pages(
        create_empty_df(target.spark, windowed_documents.schema)
    ).schema
    index = target.index().declare(page_schema)
    flush_log = target.table("flushes").declare(page_schema)
    send_pages = _make_page_sender(target, search)

    def flush_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        pages = materialize(build_pages(batch_df))
        send_pages(newest(pages), batch_id)
        add_batch(index, newest(pages), batch_id)
        add_batch(flush_log, pages, batch_id)

    return for_each_batch(
        windowed_documents, flush_batch, target.checkpoint(settings), trigger
    )


@job
def periodic_flush_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    period: timedelta = FLUSH_PERIOD,
    input_ended: bool = True,
    search: BulkWriter | None = None,
) -> DataFrame:
    """Reduce index writes by merging each id's documents within each ``period``.

    Windows are based on the documents' ``written_at``, so runs are reproducible. If ``input_ended``
    is true, the final buffer is also flushed and the target accepts no more rows. Returns every
    flushed document.
    """
    output = Target(spark, target)
    pending_documents = read_dataset(spark, data_dir, "pending_documents")
    replay_source = replay(
        pending_documents,
        ["written_at", "write_id"],
        output.path("replay"),
        ends=input_ended,
    )
    query = start_periodic_flush(
        replay_source.stream,
        output,
        settings,
        period,
        trigger=IMMEDIATE_TRIGGER,
        search=search,
    )
    run_replay(replay_source, query)
    return assemble_documents(
        output.table("flushes").read().withColumnRenamed("written_at", "flush_time"),
        ["flush_time", "doc_id", "index_name"],
        F.sum("document_count").alias("document_count"),
    )


def start_wall_clock_flush(
    documents: DataFrame,
    read_processed_keys: Callable[[], DataFrame],
    target: Target,
    settings: Settings,
    period: timedelta = FLUSH_PERIOD,
    search: BulkWriter | None = None,
) -> StreamingQuery:
    """Merge buffered documents into sessions and index them every ``period`` of wall-clock time.

    Open sessions are also flushed, into the index for the wall-clock date. Documents whose ids are
    marked as processed stay buffered. Processed keys are reloaded on every flush, and a rate source
    triggers flushes while the input is idle, so unmarking an id is enough to release its documents.

    The ``sessions`` table stores every flushed session as pages. Each id's latest session is written
    to the index as pages, and to the ``search`` cluster, if given, as a single document.
    """
    spark = target.spark
    checkpoint = target.checkpoint(settings)
    heartbeat_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    with_heartbeats = documents.unionByName(
        heartbeat_reader.load().select(), allowMissingColumns=True
    )
    buffer = get_state_table(spark, checkpoint).declare(documents.schema)
    sessions = target.table("sessions")
    quarantine = target.table("quarantine")
    index = target.index()
    send_pages = _make_page_sender(target, search)

    def flush_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if buffer.has_applied(batch_id):
            return
        flush_time = timestamp_millis(lit(batch_df.select("flush_ms").first()[0]))
        flush_columns = {
            "flush_no": lit(batch_id.number + 1).cast("long"),
            "written_at": flush_time,
            "index_name": index_name(flush_time, settings),
        }
        new_documents = batch_df.where("write_id IS NOT NULL").drop("flush_ms")
        add_batch(
            quarantine, get_documents_missing_id(new_documents).distinct(), batch_id
        )
        combined = new_documents.where("doc_id IS NOT NULL").selectExpr(
            "*", "true AS is_new"
        )
        combined = combined.unionByName(
            buffer.read().selectExpr("*", "false AS is_new")
        )
        buffered = materialize(with_processed_flag(combined, read_processed_keys()))
        to_flush = buffered.where("NOT processed")
        to_retain = buffered.where("processed")
        sort_columns = ["window_start", "write_id"]
        fragments = Sequences.of(
            to_session_fragments(to_flush), ["doc_id"], sort_columns, distinct=True
        )
        pages = materialize(
            build_session_pages(fragments, settings.session_gap)
        ).withColumns(flush_columns)
        add_batch(sessions, pages, batch_id)
        latest_sessions = latest_version_per_key(pages, DOCUMENT_KEY, "window_start")
        send_pages(latest_sessions, batch_id)
        add_batch(index, latest_sessions, batch_id)
        if to_flush.where("NOT is_new").isEmpty():
            add_batch(
                buffer, to_retain.where("is_new").select(*documents.columns), batch_id
            )
        else:
            buffer.overwrite(
                to_retain.select(*documents.columns), batch=batch_id
            ).prune(keep=1)

    # Spark checkpoints the micro-batch timestamp, so a retried flush writes to the same index.
    timestamped = with_heartbeats.withColumn(
        "flush_ms", unix_millis(current_timestamp())
    )
    return for_each_batch(timestamped, flush_batch, checkpoint, trigger=period)


@job
def wall_clock_flush_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    period: timedelta = FLUSH_PERIOD,
    flushes: int = 1,
    search: BulkWriter | None = None,
) -> DataFrame:
    """Flush on wall-clock time so that documents become visible within ``period``.

    Stops after the given number of ``flushes`` and returns the flushed sessions. The first flush
    runs immediately and consumes all documents pending at that point.
    """
    output = Target(spark, target)
    query = start_wall_clock_flush(
        stream_dataset(spark, data_dir, "pending_documents", in_steps=False),
        lambda: read_dataset(spark, data_dir, "processed_keys"),
        output,
        settings,
        period,
        search,
    )
    try:
        completed_batch_ids: set[int] = set()
        while len(completed_batch_ids) < flushes and not query.awaitTermination(0.05):
            completed_batch_ids.update(
                p.batchId for p in query.recentProgress if p.numInputRows
            )
    finally:
        query.stop()
    return (
        output.table("sessions")
        .read()
        .groupBy("flush_no", "index_name", *SESSION_KEY)
        .agg(
            F.max("window_end").alias("window_end"),
            F.sum("document_count").alias("document_count"),
            F.sum("event_count").alias("event_count"),
            *build_header_aggregates(["page_no"]),
        )
    )


def _make_page_sender(
    target: Target, search: BulkWriter | None
) -> Callable[[DataFrame, BatchId], None]:
    """Return a callback that assembles a micro-batch's pages and sends them to ``search``, if set."""
    rejected_table = target.table("refused")

    def send_pages(pages: DataFrame, batch_id: BatchId) -> None:
        if search is not None:
            add_batch(
                rejected_table,
                save_documents(assemble_documents(pages, DOCUMENT_KEY), search),
                batch_id,
            )

    return send_pages
