"""Operators for merging documents.

A document has ``latest_update_timestamp``, ``start_event_added`` and ``related_events``. Merging
concatenates the event lists in order, ORs the flags, and keeps the timestamp of the first document,
even if it is null or older. Merging is associative, so it can be done in stages.

This allows an event list of any length to be stored: it is split into *pages*, each a document of
bounded size, and merging the pages in ``page_no`` order reconstructs the full document.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from eventloom.functions.times import floor_div, to_millis, ms_between
from eventloom.operators.sequences import Sequences, before, overall, previous
from eventloom.operators.sieve import BloomFilter
from eventloom.operators.skew import lookup_join

DOCUMENT_FIELDS = ("latest_update_timestamp", "start_event_added", "related_events")
SESSION_KEY = ("doc_id", "window_start")

PAGE_BYTES = "spark.eventloom.pageBytes"
DEFAULT_PAGE_BYTES = 4 * 1024 * 1024
_DOCUMENT_OVERHEAD_BYTES = 64


def events_or_empty() -> Column:
    return expr("coalesce(related_events, array())")


def build_header_aggregates(order_cols: Sequence[str]) -> list[Column]:
    """Build aggregates for the timestamp and flag of documents merged in ``order_cols`` order."""
    return [
        min_by("latest_update_timestamp", struct(*order_cols)).alias(
            "latest_update_timestamp"
        ),
        expr("bool_or(start_event_added IS TRUE) AS start_event_added"),
    ]


def build_document_aggregates(order_cols: Sequence[str]) -> list[Column]:
    """Build aggregates for all three document fields. Each merged group must fit in a single row."""
    sorted_parts = sort_array(
        collect_list(struct(*order_cols, events_or_empty().alias("events")))
    )
    return [
        *build_header_aggregates(order_cols),
        flatten(sorted_parts["events"]).alias("related_events"),
    ]


def merge_into_entries(documents: Sequences) -> DataFrame:
    """Merge each group's documents, emitting one row per list entry to support lists of any length.

    ``entry_no`` starts at 1. A merged document with an empty list gets one row with ``entry_no`` 0.
    """
    offsets_df = documents.running(
        entries_before=before("sum", size(events_or_empty())),
        first=overall("min", struct(*documents.order, "latest_update_timestamp")),
        any_start=overall("max", expr("start_event_added IS TRUE")),
        entry_count=overall("sum", size(events_or_empty())),
    ).rows
    is_first = struct(*documents.order, "latest_update_timestamp") == col("first")
    return (
        offsets_df.where(
            (size(events_or_empty()) > 0) | (is_first & (col("entry_count") == 0))
        )
        .select("*", posexplode_outer("related_events").alias("place", "entry_text"))
        .selectExpr(
            *documents.keys,
            "coalesce(entries_before + place + 1, 0) AS entry_no",
            "entry_text",
            "first.latest_update_timestamp",
            "any_start AS start_event_added",
        )
    )


def merge_into_pages(documents: Sequences, *aggregates: Column) -> DataFrame:
    """Merge each group's documents into pages, computing additional ``aggregates`` per page."""
    with_offsets = documents.running(
        bytes_before=before("sum", _estimate_document_bytes())
    )
    return with_offsets.within_groups(
        lambda df: _aggregate_pages(
            df, with_offsets.keys, with_offsets.order, col("bytes_before"), aggregates
        )
    )


def build_session_pages(
    fragments: Sequences, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Sessionize each id's fragments into pages, computing additional ``aggregates`` per page.

    A fragment is a document with ``window_start`` and ``window_end``, and the sort order must begin
    with ``window_start``. A fragment starts a new session if it begins more than ``gap`` after all
    earlier fragments have ended. A page has its session's ``window_start`` and its own ``window_end``.
    """
    is_new_session = coalesce(
        ms_between("busy_until", "window_start") > to_millis(gap), lit(True)
    )
    session_start = when(is_new_session, struct("window_start", "bytes_before"))
    with_offsets = fragments.running(
        busy_until=before("max", "window_end"),
        bytes_before=before("sum", _estimate_document_bytes()),
    ).running(earlier_opener=previous(session_start))
    base_aggregates = [
        F.max("window_end").alias("window_end"),
        count("*").alias("document_count"),
    ]
    session_byte_offset = expr("bytes_before - opener.bytes_before")

    def paginate_sessions(df: DataFrame) -> DataFrame:
        with_start_df = df.withColumn(
            "opener", coalesce(session_start, "earlier_opener")
        )
        sessions = with_start_df.withColumn("window_start", col("opener.window_start"))
        page_aggregates = [*base_aggregates, *aggregates]
        return _aggregate_pages(
            sessions,
            SESSION_KEY,
            ["bytes_before"],
            session_byte_offset,
            page_aggregates,
        )

    return with_offsets.within_groups(paginate_sessions)


def with_session_end(pages: DataFrame, name: str) -> DataFrame:
    """Add each page's session end time as column ``name``, dropping pages with a null id or start.

    A single-page session ends with that page, so only the event lists of multi-page sessions need
    to go through the join.
    """
    pages = pages.dropna(subset=SESSION_KEY)
    bloom_filter = BloomFilter.of(pages.where("page_no > 0"), SESSION_KEY)
    single_page_df = bloom_filter.misses(pages).withColumn(name, col("window_end"))
    multi_page_df = bloom_filter.hits(pages)
    session_ends = multi_page_df.groupBy(*SESSION_KEY).agg(
        F.max("window_end").alias(name)
    )
    return multi_page_df.join(session_ends, list(SESSION_KEY)).unionByName(
        single_page_df
    )


def summarize_sessions(pages: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate pages to one row per session, with additional ``aggregates`` and no event list."""
    return pages.groupBy(*SESSION_KEY).agg(
        F.max("window_end").alias("window_end"),
        F.sum("document_count").alias("document_count"),
        F.sum("event_count").alias("event_count"),
        *build_header_aggregates(["page_no"]),
        *aggregates,
    )


def assemble_documents(
    pages: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each document's pages into a single row, for consumers that do not support pages."""
    return pages.groupBy(*key_cols).agg(
        *aggregates, *build_document_aggregates(["page_no"])
    )


def to_session_fragments(documents: DataFrame) -> DataFrame:
    """Convert documents to session fragments that start and end at ``written_at``."""
    return documents.selectExpr(
        "*", "written_at AS window_start", "written_at AS window_end"
    )


def with_processed_flag(documents: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``processed``, which is true if any marker records the document's id as already written."""
    processed_ids = markers.where("processed").select("doc_id", "processed").distinct()
    joined_df = lookup_join(documents, processed_ids, ["doc_id"], "left")
    return joined_df.withColumn("processed", col("processed").isNotNull())


def _estimate_document_bytes() -> Column:
    text_bytes = octet_length(array_join(events_or_empty(), ",", "null"))
    return text_bytes.cast("long") + _DOCUMENT_OVERHEAD_BYTES


def _aggregate_pages(
    documents: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    byte_offset: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    page_bytes = int(
        documents.sparkSession.conf.get(PAGE_BYTES, str(DEFAULT_PAGE_BYTES))
    )
    page_no = floor_div(byte_offset, page_bytes).alias("page_no")
    event_count = F.sum(size(events_or_empty())).alias("event_count")
    return documents.groupBy(*key_cols, page_no).agg(
        *build_document_aggregates(order_cols), event_count, *aggregates
    )
