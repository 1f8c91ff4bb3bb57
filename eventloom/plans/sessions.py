"""Sessionization jobs: build document sessions, extend stored ones, and flush them to the index."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    get,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
)

from eventloom.catalog import job
from eventloom.operators.documents import (
    DOCUMENT_FIELDS,
    SESSION_KEY,
    to_session_fragments,
    build_session_pages,
    summarize_sessions,
    with_processed_flag,
)
from eventloom.operators.sequences import Sequences
from eventloom.operators.writes import DOCUMENT_KEY, routed
from eventloom.plans.indexing import get_documents_missing_id
from eventloom.settings import Settings
from eventloom.sinks.daily_index import DailyIndex
from eventloom.sinks.search import BulkWriter
from eventloom.sinks.table import Table
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset

_SESSION_COLUMNS = ("window_start", "window_end", *DOCUMENT_FIELDS)


@job
def session_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Sessionize pending documents by id, merging each session into one document.

    A session ends when inactivity exceeds the session gap, and can span midnight. Writes each
    session's full, paginated event list to the ``sessions`` table and returns a summary per session.
    """
    pending = read_dataset(spark, data_dir, "pending_documents").where(
        "doc_id IS NOT NULL"
    )
    fragments = Sequences.of(
        to_session_fragments(pending),
        ["doc_id"],
        ["window_start", "write_id"],
        distinct=True,
    )
    pages = Target(spark, target).publish(
        "sessions", build_session_pages(fragments, settings.session_gap)
    )

    non_empty_page_no = expr("if(event_count > 0, page_no, NULL)")
    return summarize_sessions(
        pages,
        min_by(get("related_events", 0), non_empty_page_no).alias("first_entry"),
        max_by(try_element_at("related_events", lit(-1)), non_empty_page_no).alias(
            "last_entry"
        ),
    ).select(
        *SESSION_KEY,
        "window_end",
        "document_count",
        "event_count",
        "first_entry",
        "last_entry",
        "start_event_added",
        "latest_update_timestamp",
    )


@job
def extend_stored_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally merge pending documents into the session store, without reprocessing events.

    Sessions are merged if they overlap or a new document brings them within the session gap. Stored
    sessions that end before they start are dropped. Writes the updated, paginated store to the
    ``sessions`` table and returns a summary per session.
    """
    output = Target(spark, target)
    pending = read_dataset(spark, data_dir, "pending_documents")
    output.quarantine(get_documents_missing_id(pending).distinct())

    stored = read_dataset(spark, data_dir, "stored_sessions").where(
        "window_start <= window_end"
    )
    pending_fragments = to_session_fragments(pending.where("doc_id IS NOT NULL"))
    combined = stored.unionByName(pending_fragments, allowMissingColumns=True)
    # Stored sessions have a null write_id, so they sort before new documents on ties.
    order_by = ["window_start", "window_end", "write_id"]
    fragments = Sequences.of(combined, ["doc_id"], order_by, distinct=True)
    pages = build_session_pages(
        fragments, settings.session_gap, count("write_id").alias("pending_count")
    )
    return summarize_sessions(
        output.publish("sessions", pages), F.sum("pending_count").alias("pending_count")
    ).selectExpr(
        *SESSION_KEY,
        "window_end",
        "document_count - pending_count AS stored_count",
        "pending_count",
        "event_count",
        "start_event_added",
        "latest_update_timestamp",
    )


@job
def skip_processed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sessions that a flush would write, as a dry run.

    If any marker for an id has ``processed`` set to true, all sessions for that id are skipped.
    """
    sessions = read_dataset(spark, data_dir, "stored_sessions")
    flagged = with_processed_flag(
        sessions, read_dataset(spark, data_dir, "processed_keys")
    )
    return flagged.where("NOT processed").select("doc_id", *_SESSION_COLUMNS)


@job
def flush_stored_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    clock: datetime = datetime(2025, 4, 7, tzinfo=UTC),
    search: BulkWriter | None = None,
) -> DataFrame:
    """Flush the session store to the daily index for ``clock``, skipping processed ids.

    Operates on the target's own copies of the session store and processed keys. Sessions with the
    same id overwrite each other in the index, and ``sessions_written`` counts them. If ``search``
    is given, the same documents are sent to the search cluster.
    """
    output = Target(spark, target)
    session_store, processed_keys = (
        output.table(name).create_if_missing(read_dataset(spark, data_dir, name))
        for name in ("stored_sessions", "processed_keys")
    )
    index = output.index()
    flush(
        session_store,
        processed_keys,
        index,
        clock,
        settings,
        partial(output.send, search=search),
    )
    return index.read().select(*DOCUMENT_KEY, *_SESSION_COLUMNS, "sessions_written")


def flush(
    session_store: Table,
    processed_keys: Table,
    index: DailyIndex,
    clock: datetime,
    settings: Settings,
    send: Callable[[DataFrame], None],
) -> None:
    """Flush unprocessed sessions to the index, keeping the latest session per id by end time.

    The index is updated first and the session store last, and true ``processed`` markers are always
    preserved. A retry after a failure at any step therefore selects the same sessions.
    """
    sessions = with_processed_flag(session_store.read(), processed_keys.read())
    unprocessed = sessions.where("NOT processed")
    latest_session = max_by(
        struct(*_SESSION_COLUMNS), struct("window_end", "window_start")
    )
    documents = (
        unprocessed.groupBy("doc_id")
        .agg(latest_session.alias("session"), count("*").alias("sessions_written"))
        .select(
            "doc_id", lit(clock).alias("written_at"), "session.*", "sessions_written"
        )
    )
    send(routed(documents, settings))
    index.append(routed(documents, settings)).compact()
    written_ids = unprocessed.select("doc_id").distinct()
    processed_keys.overwrite(
        processed_keys.read().distinct().join(written_ids, "doc_id", "left_anti")
    )
    session_store.overwrite(sessions.where("processed").drop("processed"))
