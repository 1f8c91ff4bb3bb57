"""End-to-end streaming correlation pipeline, from a topic to daily indexes."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date, unix_millis
from pyspark.sql.streaming import StreamingQuery

from eventloom.catalog import job
from eventloom.functions.times import to_local_date
from eventloom.operators.envelopes import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    accepted,
    build_audit_trail,
    flat_envelopes,
    payload_envelopes,
)
from eventloom.operators.pairs import event_time_bucket
from eventloom.operators.writes import (
    DOCUMENT_KEY,
    START_COLUMNS,
    route_writes,
    build_pair_writes,
    with_position_and_content,
    start_writes,
    get_latest_writes,
)
from eventloom.plans.correlation import index_content
from eventloom.plans.topic import read_stored_topic
from eventloom.settings import Settings
from eventloom.sinks.search import BulkWriter, save_documents
from eventloom.sinks.table import BatchId
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset, stream_dataset
from eventloom.sources.frames import (
    SchemaLookup,
    decode_envelopes,
    intake,
    get_quarantined_frames,
)
from eventloom.sources.replay import replay
from eventloom.streaming.arrival import bound_watermark_by_arrival
from eventloom.streaming.lanes import SaltBuckets
from eventloom.streaming.pairing import build_pair_stream
from eventloom.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    add_batch,
    run_replay,
    read_folder_stream,
    for_each_batch,
    read_folder,
    write_stream_to_folder,
)

_SORT_DIRECTIONS = ("ascending", "descending")


def start_indexing(
    envelopes: DataFrame,
    target: Target,
    settings: Settings,
    lanes: SaltBuckets = SaltBuckets(),
    search: BulkWriter | None = None,
    trigger: timedelta | None = None,
    clock: str = "received_at",
) -> StreamingQuery:
    """Write a document for each start event immediately, and for each pair as it is matched.

    The ``clock`` column determines write order and index date. Each micro-batch is deduplicated to
    the latest document per index and id. Documents are written to the target's daily indexes, or
    to a ``search`` cluster if given, in which case rejected documents go to the ``refused`` table.
    """
    checkpoint = target.checkpoint(settings, "indexing")
    events = with_position_and_content(envelopes, clock, typed=True)
    # Writes are idempotent, so the join needs no deduplication state.
    pairs = build_pair_stream(
        events,
        settings,
        lanes.pinned(target.spark, checkpoint),
        other_columns=("position", "payload_timestamp", "content"),
        start_columns=("position",),
        distinct=False,
        thin_starts=partial(deciding_starts, settings=settings),
        paced=False,
    )
    writes = bound_watermark_by_arrival(
        build_pair_writes(pairs), events, settings, from_starts=start_writes
    )
    documents = route_writes(writes, settings)
    if search is None:
        table = target.index().declare(get_latest_writes(documents).schema)
    else:
        table = target.table("refused")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_applied(batch_id):
            # The join only commits its state when its output is consumed.
            batch_df.count()
            return
        latest_writes = get_latest_writes(batch_df)
        add_batch(
            table,
            latest_writes if search is None else save_documents(latest_writes, search),
            batch_id,
        )

    return for_each_batch(documents, write_batch, checkpoint, trigger, cached=False)


def deciding_starts(starts: DataFrame, settings: Settings) -> DataFrame:
    """Prune positioned start events whose pairs cannot produce a day's latest write.

    That write is triggered by the day's last start, or by a later event with a start in its
    window. A window covers the beginning or the end of a time bucket, so if it contains any of the
    bucket's starts, it contains the earliest or the latest. Three starts per id, bucket and day
    are therefore sufficient.

    Each task prunes its whole partition, without state or a shuffle. This prevents a join
    explosion (events times starts) for ids that restart frequently.
    """
    group_keys = ["bpi_id", "slot", "day"]
    clock_asc, clock_desc = (
        [(name, direction) for name in ("clock_ms", *RECORD_KEY)]
        for direction in _SORT_DIRECTIONS
    )
    sort_orders = [
        clock_desc,
        *([("event_ms", direction), *clock_asc] for direction in _SORT_DIRECTIONS),
    ]
    bucketed_starts = starts.select(
        *START_COLUMNS,
        *RECORD_KEY,
        "event_time",
        event_time_bucket(settings.window_ms).alias("slot"),
        unix_date(to_local_date("position.time", settings.time_zone)).alias("day"),
        unix_millis("position.time").alias("clock_ms"),
    )

    def select_candidates(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        numbered = table.append_column("row", pa.array(np.arange(len(table))))
        groupings = (
            numbered.sort_by(order).group_by(group_keys, use_threads=False)
            for order in sort_orders
        )
        row_indices = [
            grouped.aggregate([("row", "first")])["row_first"].to_numpy()
            for grouped in groupings
        ]
        return table.take(np.unique(row_indices)).to_batches()

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if candidates := [
            pruned for batch in batches for pruned in select_candidates([batch])
        ]:
            yield from select_candidates(candidates)

    return bucketed_starts.mapInArrow(prune_partition, bucketed_starts.schema)


def start_correlation(
    frames: DataFrame,
    registry: DataFrame,
    target: Target,
    settings: Settings,
    lanes: SaltBuckets = SaltBuckets(),
    search: BulkWriter | None = None,
    trigger: timedelta = timedelta(seconds=10),
    new_schemas: SchemaLookup | None = None,
) -> list[StreamingQuery]:
    """Start the full pipeline on ``received_at`` time and return its queries from source to sink.

    The first query decodes each frame once and writes it to the ``intake`` folder. Three downstream
    queries read that folder and write ``audit``, ``quarantine`` and the documents. The first
    query's progress reports include the observed metric ``stages``, which counts read, rejected
    and start records.

    ``registry`` is read once. Schemas registered later are looked up through ``new_schemas``.
    """
    get_checkpoint = partial(target.checkpoint, settings)
    decoded = intake(frames, registry, settings, new_schemas).observe(
        "stages",
        expr("count(*) AS read_count"),
        expr("count(reject_reason) AS rejected_count"),
        expr("count_if(is_start) AS start_count"),
    )
    queries = [
        write_stream_to_folder(
            decoded, target.path("intake"), get_checkpoint("intake"), trigger
        )
    ]
    try:
        envelopes = read_folder_stream(decoded, target.path("intake"), in_order=False)
        audit = build_audit_trail(envelopes)
        quarantined = get_quarantined_frames(envelopes, frames)
        for name, df in (("audit", audit), ("quarantine", quarantined)):
            queries.append(
                write_stream_to_folder(
                    df, target.path(name), get_checkpoint(name), trigger
                )
            )
        events = accepted(read_folder_stream(decoded, target.path("intake")))
        queries.append(start_indexing(events, target, settings, lanes, search, trigger))
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries


@job
def correlate_and_index_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Replay the stored topic through the streaming pipeline in arrival order.

    Writes are ordered and dated by arrival time. A late start event still produces a document, but
    late records are never paired. Returns the contents of the indexes.
    """
    output = Target(spark, target)
    frames, registry = read_stored_topic(spark, data_dir)
    add_ids = partial(
        decode_envelopes, registry=registry, settings=settings, with_json=False
    )
    salt_buckets = SaltBuckets.measure(frames, settings, add_ids)
    replay_source = replay(frames, ARRIVAL_ORDER, output.path("replay"))
    queries = start_correlation(
        replay_source.stream,
        registry,
        output,
        settings,
        salt_buckets,
        trigger=IMMEDIATE_TRIGGER,
    )
    run_replay(replay_source, *queries)
    return index_content(output.index().read())


@job
def correlate_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    stop_at: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Stream the archive with a restart at ``stop_at``, matching an uninterrupted run's output.

    Writes are ordered and dated by event time. The second query recovers from the checkpoint alone.
    It reads only new files, and uses the restored state to match pairs that span the restart.
    """
    output = Target(spark, target)
    records = read_dataset(spark, data_dir, "flat_events")
    salt_buckets = SaltBuckets.measure(records, settings)
    before_stop = col("received_at") < stop_at
    for phase, condition in (
        ("before-stop", before_stop),
        ("after-stop", ~before_stop),
    ):
        replay_source = replay(
            records.where(condition), ARRIVAL_ORDER, output.path("replay"), phase
        )
        events = flat_envelopes(replay_source.stream, settings)
        query = start_indexing(
            events,
            output,
            settings,
            salt_buckets,
            trigger=IMMEDIATE_TRIGGER,
            clock="event_time",
        )
        run_replay(replay_source, query)
    return (
        output.index()
        .read()
        .select(*DOCUMENT_KEY, "latest_update_timestamp", *RECORD_KEY)
    )


def build_start_documents(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Build one document per start event, emitted in the micro-batch where it first appears."""
    starts = envelopes.where("is_start").selectExpr(
        *RECORD_KEY, "bpi_id AS doc_id", "event_json"
    )
    return starts.dropDuplicates(list(RECORD_KEY)).selectExpr(
        *RECORD_KEY,
        "doc_id",
        "string(NULL) AS latest_update_timestamp",
        f"{settings.flag_starts} AS start_event_added",
        "1L AS event_count",
        "event_json",
    )


@job
def start_documents_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    archive: str = "nested_events",
) -> DataFrame:
    """Emit a document as soon as a process's start event arrives, regardless of lateness."""
    output = Target(spark, target)
    events = payload_envelopes(stream_dataset(spark, data_dir, archive), settings)
    documents = build_start_documents(events, settings)
    write_stream_to_folder(
        documents, output.path("documents"), output.checkpoint(settings)
    ).awaitTermination()
    return read_folder(documents, output.path("documents"))
