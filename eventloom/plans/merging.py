"""Jobs that merge all events of a process into a single document of unbounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lit,
    struct,
    timestamp_millis,
    when,
)

from eventloom.catalog import job
from eventloom.operators.documents import merge_into_entries, merge_into_pages
from eventloom.operators.envelopes import ARRIVAL_ORDER, EVENT_ORDER, RECORD_KEY, keyed
from eventloom.operators.sequences import (
    Sequences,
    before,
    following,
    overall,
    previous,
)
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset, read_events


@job
def collect_process_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    archive: str = "nested_events",
) -> DataFrame:
    """Return each process's full event history in arrival order, even if it has no start event."""
    return list_events_by_arrival(read_events(spark, data_dir, settings, archive))


def list_events_by_arrival(envelopes: DataFrame) -> DataFrame:
    """Return one row per event with its arrival position and the event count of its process."""
    events = envelopes.where("bpi_id IS NOT NULL").selectExpr(
        "bpi_id AS doc_id", *ARRIVAL_ORDER, "event_name", "event_json"
    )
    return (
        Sequences.of(events, ["doc_id"], ARRIVAL_ORDER, distinct=True)
        .running(earlier=before("sum", lit(1)), event_count=overall("sum", lit(1)))
        .rows.selectExpr(
            "doc_id",
            "earlier + 1 AS entry_no",
            *RECORD_KEY,
            "event_name",
            "event_count",
            "event_json",
        )
    )


@job
def merge_pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge queued documents by id and return one row per event list entry.

    Event lists are concatenated in queue order. Each row carries the merged ``start_event_added``
    flag and the first document's timestamp.
    """
    queue = read_dataset(spark, data_dir, "pending_documents").where(
        "doc_id IS NOT NULL"
    )
    return merge_into_entries(
        Sequences.of(queue, ["doc_id"], ["write_id"], distinct=True)
    )


@job
def accumulated_process_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Accumulate all start and paired events per process, including those the indexes overwrite.

    The ``documents`` table stores the deduplicated records as pages, in event order. Returns one
    summary row per process, with the last non-null payload timestamp of its follow-up events.
    """
    events = keyed(
        read_events(spark, data_dir, settings), "payload_timestamp", "event_json"
    )
    documents = events.selectExpr(
        "bpi_id AS doc_id",
        *EVENT_ORDER,
        "if(is_start, NULL, payload_timestamp) AS latest_update_timestamp",
        "is_start AS start_event_added",
        "array(event_json) AS related_events",
    )
    start_ms = expr("if(start_event_added, event_ms, NULL)")
    is_paired = (
        f"least(event_ms - previous_ms, next_ms - event_ms) <= {settings.window_ms}"
    )
    correlated = (
        Sequences.of(documents, ["doc_id"], EVENT_ORDER, distinct=True)
        .running(previous_ms=previous(start_ms), next_ms=following(start_ms))
        .where(f"start_event_added OR {is_paired}")
    )
    update_ts = col("latest_update_timestamp")
    pages = merge_into_pages(
        correlated,
        count_if("start_event_added").alias("start_count"),
        timestamp_millis(F.min("event_ms")).alias("first_time"),
        timestamp_millis(F.max("event_ms")).alias("last_time"),
        F.max(when(update_ts.isNotNull(), struct(*EVENT_ORDER, update_ts))).alias(
            "last_stamped"
        ),
    )
    return (
        Target(spark, target)
        .publish("documents", pages)
        .groupBy("doc_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("start_count").alias("start_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("last_stamped")["latest_update_timestamp"].alias(
                "latest_update_timestamp"
            ),
            bool_or("start_event_added").alias("start_event_added"),
        )
    )
