"""End-to-end batch correlation pipeline, from stored events to daily indexes."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from eventloom.catalog import job
from eventloom.operators.documents import (
    DOCUMENT_FIELDS,
    SESSION_KEY,
    to_session_fragments,
    build_session_pages,
    summarize_sessions,
    with_session_end,
)
from eventloom.operators.envelopes import (
    RECORD_KEY,
    accepted,
    build_audit_trail,
    rejected,
    is_start_event,
)
from eventloom.operators.pairs import pair_with_few_starts
from eventloom.operators.sequences import Sequences
from eventloom.operators.writes import (
    DOCUMENT_KEY,
    NON_START_COLUMNS,
    START_COLUMNS,
    build_all_writes,
    route_writes,
    get_last_daily_starts,
    build_final_documents,
    build_pair_writes,
    with_position_and_content,
    routed,
    get_latest_writes,
)
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import (
    ARCHIVES,
    union_sources,
    read_dataset,
    read_events,
)
from eventloom.sources.frames import (
    AS_JSON,
    decode,
    decode_envelopes,
    get_quarantined_frames,
)
from eventloom.workspace import materialize

# Maximum number of deployments processed in one pass over the events.
_DEPLOYMENTS_PER_PASS = 32


def index_content(documents: DataFrame) -> DataFrame:
    """Select the output columns of single-event documents, including the source record key."""
    return documents.selectExpr(
        *DOCUMENT_KEY,
        "latest_update_timestamp",
        "start_event_added",
        *RECORD_KEY,
        "related_events[0] AS event_json",
    )


def replay_topic(
    frames: DataFrame, registry: DataFrame, target: Target, settings: Settings
) -> DataFrame:
    """Rebuild the daily indexes from raw frames and return their documents.

    Frames are decoded once into the ``intake`` table. The ``audit`` and ``quarantine`` tables and
    the indexes are all derived from it, each reading only the columns it needs.
    """
    decoded = decode_envelopes(frames, registry, settings, with_json=False)
    envelopes = target.publish("intake", decoded)
    target.publish("audit", build_audit_trail(envelopes))
    target.quarantine(get_quarantined_frames(envelopes, frames))
    return (
        target.index()
        .overwrite(build_frame_documents(accepted(envelopes), registry, settings))
        .read()
    )


def build_frame_documents(
    envelopes: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Build final documents from raw-frame envelopes, decoding only the latest writes to JSON."""
    raw_documents = build_final_documents(envelopes, settings)
    frames = raw_documents.withColumn("msg_value", col("related_events")[0])
    decoded = decode(frames, registry, event_json=AS_JSON)
    return decoded.withColumn("related_events", array("event_json")).select(
        *raw_documents.columns
    )


@job
def correlate_and_index_replay(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill by rebuilding the daily indexes from the raw frames retained in the topic.

    Only event time is used, so late-arriving records are paired like any other. Returns the indexed
    documents.
    """
    frames = read_dataset(spark, data_dir, "topic_frames")
    registry = read_dataset(spark, data_dir, "schema_registry")
    return index_content(
        replay_topic(frames, registry, Target(spark, target), settings)
    )


@job
def correlate_nested_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill from decoded events, resolving the name, id and timestamp fields from their schema.

    Null payloads are quarantined. Returns the indexed documents.
    """
    envelopes = read_events(spark, data_dir, settings, "nested_events")
    return index_content(correlate_archive(envelopes, Target(spark, target), settings))


@job
def correlate_mixed_archives(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill from the union of all archives, so events can pair with starts across archives.

    Timestamp ties are broken by archive name. ``source_table`` identifies the archive that each
    document came from.
    """
    common_cols = [
        "event_time",
        "event_ms",
        "bpi_id",
        "payload_timestamp",
        "event_json",
        "is_start",
    ]

    def read_envelopes(archive: str) -> DataFrame:
        events = read_events(spark, data_dir, settings, archive)
        return events.select(*RECORD_KEY, *common_cols, "reject_reason")

    documents = correlate_archive(
        union_sources(ARCHIVES, read_envelopes), Target(spark, target), settings
    )
    return documents.select(
        *DOCUMENT_KEY, "latest_update_timestamp", "source_table", *RECORD_KEY
    )


def correlate_archive(
    envelopes: DataFrame, target: Target, settings: Settings
) -> DataFrame:
    """Quarantine the rejected envelopes, index the rest, and return the indexed documents."""
    dedup_keys = [
        name for name in ("source_table", *RECORD_KEY) if name in envelopes.columns
    ]
    target.quarantine(rejected(envelopes).dropDuplicates(dedup_keys))
    return (
        target.index()
        .overwrite(build_final_documents(accepted(envelopes), settings))
        .read()
    )


@job
def correlate_into_existing_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill by upserting into existing indexes, without overwriting newer documents.

    A target with no indexes is initialized from ``index_documents``. ``outcome`` reports whether
    each document was ``inserted``, ``replaced`` or ``kept``.
    """
    existing_documents = read_dataset(spark, data_dir, "index_documents")
    index = Target(spark, target).index().create_if_missing(existing_documents)
    index.append(
        build_final_documents(read_events(spark, data_dir, settings), settings)
    ).compact()

    outcome = """
        CASE WHEN write_order IS NULL THEN 'kept'
             WHEN was_stored THEN 'replaced'
             ELSE 'inserted' END AS outcome
    """
    return (
        index.read()
        .join(
            existing_documents.selectExpr(*DOCUMENT_KEY, "true AS was_stored"),
            list(DOCUMENT_KEY),
            "left",
        )
        .selectExpr(*DOCUMENT_KEY, "latest_update_timestamp", outcome, *RECORD_KEY)
    )


@job
def correlate_sessions_to_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill by sessionizing writes and indexing sessions instead of individual events.

    Each session is routed to the index for its end date, with its events paginated in write order.
    The ``sessions`` table also retains sessions that were superseded by later ones.
    """
    output = Target(spark, target)
    events = read_events(spark, data_dir, settings)
    writes = build_all_writes(events, replace(settings, flag_starts=True)).select(
        "doc_id", "written_at", "write_order", *RECORD_KEY, *DOCUMENT_FIELDS
    )
    fragments = to_session_fragments(materialize(writes))
    ordered_fragments = Sequences.of(
        fragments, ["doc_id"], ["window_start", "write_order"]
    )
    last_record = max_by(struct(*RECORD_KEY), "write_order").alias("last_record")
    pages = output.publish(
        "sessions",
        build_session_pages(ordered_fragments, settings.session_gap, last_record),
    )

    index = output.index().save_if_newer(
        routed(with_session_end(pages, "written_at"), settings)
    )
    return summarize_sessions(
        index.compact().read(),
        F.max("index_name").alias("index_name"),
        max_by("last_record", "page_no").alias("last_record"),
    ).selectExpr(
        *DOCUMENT_KEY,
        "window_start",
        "window_end",
        "event_count",
        "start_event_added",
        "last_record.partition_no AS last_partition",
        "last_record.msg_offset AS last_offset",
    )


@job
def correlate_per_application(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill every deployment in ``app_settings``, with one pass over the events per batch.

    Each deployment has its own start name, window, index prefix and output partition.
    """
    events = read_events(spark, data_dir, settings)
    deployments = (
        replace(
            settings,
            application_id=row.application_id,
            start_name=row.start_name,
            window=timedelta(minutes=row.window_minutes),
            index_prefix=row.index_prefix,
        )
        for row in read_dataset(spark, data_dir, "app_settings").toLocalIterator()
    )
    indexes = Target(spark, target).table("indexes", ["application_id", "index_name"])
    for batch in batched(deployments, _DEPLOYMENTS_PER_PASS):
        documents = build_deployment_documents(events, batch)
        indexes.overwrite(
            documents.hint("rebalance", "application_id", "index_name"),
            partitions={deployment.application_id for deployment in batch},
        )
    if not indexes.exists():
        indexes.declare(build_deployment_documents(events.limit(0), [settings]).schema)
    documents = indexes.read()
    return documents.select(
        "application_id", *DOCUMENT_KEY, "latest_update_timestamp", *RECORD_KEY
    )


def build_deployment_documents(
    envelopes: DataFrame, deployments: Sequence[Settings]
) -> DataFrame:
    """Build the final documents per ``application_id`` for deployments that share a time zone.

    Events are shuffled once for all deployments. Only start events are replicated per deployment.
    """
    common_settings = replace(deployments[0], index_prefix="")
    group_cols = ["application_id", "index_prefix"]
    events = with_position_and_content(envelopes, typed=True).withColumn(
        "starts_for", array_compact(array(*map(_deployment_if_start, deployments)))
    )
    starts = events.select(*START_COLUMNS, inline("starts_for"))
    pairs = pair_with_few_starts(
        events.select(
            *NON_START_COLUMNS, col("starts_for.application_id").alias("starts_for")
        ),
        get_last_daily_starts(starts, common_settings.time_zone, group_cols),
        max(0, *(deployment.window_ms for deployment in deployments)),
    )
    is_write = """
        other.position = start.position
        OR NOT array_contains(other.starts_for, start.application_id)
           AND abs(other.event_ms - start.event_ms) <= start.window_ms
    """
    documents = route_writes(
        build_pair_writes(pairs.where(is_write), group_cols), common_settings
    )
    prefixed_documents = documents.withColumn(
        "index_name", concat("index_prefix", "index_name")
    )
    return get_latest_writes(
        prefixed_documents.drop("index_prefix"), ["application_id"]
    )


def _deployment_if_start(deployment: Settings) -> Column:
    return when(
        is_start_event(col("event_name"), col("bpi_id"), deployment.start_name),
        struct(
            lit(deployment.application_id).alias("application_id"),
            lit(deployment.index_prefix).alias("index_prefix"),
            lit(deployment.window_ms).cast("long").alias("window_ms"),
        ),
    )
