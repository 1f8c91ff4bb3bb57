"""Stream-stream joins of events to starts, and timeout alerts for starts with no follow-up event."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from eventloom.catalog import job
from eventloom.functions.times import floor_div
from eventloom.operators.envelopes import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    RECORD_KEY,
    arrived_on_time,
    branch_name,
    branches,
    flat_envelopes,
    keyed,
)
from eventloom.operators.pairs import (
    delay_ms,
    pair_key,
    event_time_bucket,
    start_time_buckets,
)
from eventloom.operators.sequences import following
from eventloom.operators.timelines import (
    NON_START_CONDITION,
    START_CONDITION,
    TimelineMarker,
    at,
    timeline,
)
from eventloom.settings import Settings
from eventloom.sinks.table import Table
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset
from eventloom.sources.replay import replay_as_single_batch, replay
from eventloom.streaming.arrival import bound_watermark_by_arrival, with_event_watermark
from eventloom.streaming.lanes import SaltBuckets
from eventloom.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    run_replay,
    read_folder,
    write_stream_to_folder,
    start_expiring_state_query,
)
from eventloom.workspace import materialize


def build_pair_stream(
    envelopes: DataFrame,
    settings: Settings,
    lanes: SaltBuckets,
    other_columns: tuple[str, ...] = EVENT_ORDER,
    start_columns: tuple[str, ...] = EVENT_ORDER,
    distinct: bool = True,
    only: Column | None = None,
    thin_starts: Callable[[DataFrame], DataFrame] | None = None,
    paced: bool = True,
) -> DataFrame:
    """Interval-join on-time events to starts, emitting each pair once both records have arrived.

    The result has ``bpi_id`` and the structs ``other`` and ``start`` with the given columns. A
    record is evicted from state once no match can arrive on time. ``distinct`` deduplicates the
    input, ``only`` is an extra join condition, and ``thin_starts`` can filter out starts whose
    pairs the caller does not need. If ``paced`` is false, the caller must pass its own result to
    :func:`bound_watermark_by_arrival`.
    """
    # Both branches share one watermark, so it keeps advancing even when no starts arrive.
    eligible_records = envelopes.where(
        arrived_on_time(settings) & col("bpi_id").isNotNull()
    )
    starts, others = branches(with_event_watermark(eligible_records, settings))
    if thin_starts:
        starts = thin_starts(starts)

    def prepare_join_side(
        events: DataFrame,
        side: str,
        columns: tuple[str, ...],
        time_bucket: Column,
        salt: Column,
    ) -> DataFrame:
        projected = events.select(
            "bpi_id", *EVENT_ORDER, "event_time", struct(*columns).alias(side)
        )
        if distinct:
            projected = projected.dropDuplicates([*RECORD_KEY, "event_time"])
        salted = projected.withColumn("slot", time_bucket).withColumn("lane", salt)
        return salted.drop(*EVENT_ORDER).alias(f"{side}s")

    window_ms = settings.window_ms
    event_salt = lanes.of_event(has_copies=not distinct)
    others = prepare_join_side(
        others, "other", other_columns, event_time_bucket(window_ms), event_salt
    )
    start_buckets = explode(start_time_buckets(window_ms))
    starts = prepare_join_side(
        starts, "start", start_columns, start_buckets, lanes.of_start()
    )
    join_condition = expr(f"""
        others.bpi_id = starts.bpi_id AND others.slot = starts.slot AND others.lane = starts.lane
        AND others.event_time >= starts.event_time - INTERVAL {window_ms} MILLISECONDS
        AND others.event_time <= starts.event_time + INTERVAL {window_ms} MILLISECONDS
    """)
    pairs = others.join(
        starts, join_condition if only is None else join_condition & only
    )
    pairs = pairs.select("others.bpi_id", "other", "start")
    return bound_watermark_by_arrival(pairs, envelopes, settings) if paced else pairs


@job
def interval_join_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append pairs to the ``pairs`` folder as they are matched, dropping late records.

    ``paired_at`` is the arrival time of a pair's second record.
    """
    output = Target(spark, target)
    checkpoint = output.checkpoint(settings)
    source_df = read_dataset(spark, data_dir, "flat_events")
    replay_source = replay(source_df, ARRIVAL_ORDER, output.path("replay"))
    events = flat_envelopes(replay_source.stream, settings)
    salt_buckets = SaltBuckets.measure(source_df, settings).pinned(spark, checkpoint)

    columns = (*EVENT_ORDER, "received_at")
    pairs = build_pair_stream(events, settings, salt_buckets, columns, columns).select(
        *pair_key(),
        delay_ms().alias("delay_ms"),
        greatest("other.received_at", "start.received_at").alias("paired_at"),
    )
    run_replay(
        replay_source,
        write_stream_to_folder(
            pairs, output.path("pairs"), checkpoint, IMMEDIATE_TRIGGER
        ),
    )
    return read_folder(pairs, output.path("pairs"))


@job
def stream_cutover_from_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    cutover: datetime = datetime(2025, 3, 31, 23, 50, tzinfo=UTC),
) -> DataFrame:
    """Switch from an archive to a stream at ``cutover`` without losing pairs that span it.

    Pairs entirely within the archive are not emitted again. The few archived records that could
    still match a streamed one seed the join state in the first micro-batch and expire like any
    other record. The archive is not read again.
    """
    output = Target(spark, target)
    checkpoint = output.checkpoint(settings)
    source_df = read_dataset(spark, data_dir, "flat_events")
    is_archived = col("received_at") < cutover
    in_join_range = col("event_time") >= cutover - settings.lateness - settings.window
    # Archived records count even if they were late, so cap received_at to treat them as on time.
    archive_tail = source_df.where(is_archived & in_join_range).withColumn(
        "received_at", least("received_at", "event_time")
    )
    seed_stream = replay_as_single_batch(
        archive_tail, RECORD_KEY, output.path("archive_tail")
    )
    replay_source = replay(
        source_df.where(~is_archived), ARRIVAL_ORDER, output.path("replay")
    )
    records = replay_source.stream.unionByName(seed_stream)
    events = flat_envelopes(records, settings).withColumn("archived", is_archived)
    salt_buckets = SaltBuckets.measure(source_df, settings).pinned(spark, checkpoint)

    columns = (*EVENT_ORDER, "archived")
    is_new = expr("NOT (other.archived AND start.archived)")
    archived_side = branch_name(
        "none", start=col("start.archived"), other=col("other.archived")
    )
    pairs = build_pair_stream(
        events, settings, salt_buckets, columns, columns, only=is_new
    ).select(*pair_key(), archived_side.alias("archived_member"))
    run_replay(
        replay_source,
        write_stream_to_folder(
            pairs, output.path("pairs"), checkpoint, IMMEDIATE_TRIGGER
        ),
    )
    return read_folder(pairs, output.path("pairs"))


def start_timeout_alerts(
    envelopes: DataFrame,
    alerts: Table,
    checkpoint: str,
    settings: Settings,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Append an alert for each unmatched start as soon as no follow-up event can arrive on time.

    The state holds the starts that were unmatched on arrival, and the follow-up events. Only the
    first and last follow-up in each window-sized time bucket are needed: a start is matched by the
    last event in its own bucket, by the first in the next, or not at all. An alert is also stored
    as a follow-up, so that it is raised only once.
    """
    window_ms = settings.window_ms
    expires_ms = col("event_ms") + window_ms + settings.lateness_ms

    def detect_timeouts(
        batch_df: DataFrame, state_records: DataFrame, clock_ms: int
    ) -> tuple[DataFrame, DataFrame]:
        starts, others = branches(keyed(batch_df.where(arrived_on_time(settings))))
        followups = (
            others.groupBy("bpi_id", floor_div(col("event_ms"), window_ms + 1))
            .agg(
                array_distinct(array(F.min("event_ms"), F.max("event_ms"))).alias(
                    "ends"
                )
            )
            .selectExpr("bpi_id", "explode(ends) AS event_ms", "false AS is_start")
        )
        new_records = starts.unionByName(followups, allowMissingColumns=True)
        combined = new_records.unionByName(state_records, allowMissingColumns=True)
        unmatched_starts = materialize(
            timeline(
                combined,
                {
                    "start": TimelineMarker(START_CONDITION),
                    "answer": TimelineMarker(NON_START_CONDITION),
                },
            )
            .running(answer_ms=following(at("answer", "event_ms")))
            .rows.where(
                f"is_start AND (answer_ms - event_ms <= {window_ms}) IS NOT TRUE"
            )
            .select(*new_records.columns, isnull("expires_ms").alias("is_new"))
        )
        is_timed_out = expires_ms < clock_ms
        changed_starts = unmatched_starts.where(
            is_timed_out | col("is_new")
        ).withColumn("is_start", ~is_timed_out)
        state_updates = changed_starts.drop("is_new").unionByName(
            followups, allowMissingColumns=True
        )
        return _build_alerts(
            unmatched_starts.where(is_timed_out), settings
        ), state_updates.withColumn("expires_ms", expires_ms)

    projected = envelopes.select(
        "bpi_id", "event_ms", "event_time", "is_start", *ARRIVAL_ORDER
    )
    alerts.declare(_build_alerts(projected, settings).schema)
    state_template = keyed(projected, expires_ms.alias("expires_ms"))
    return start_expiring_state_query(
        projected, detect_timeouts, state_template, alerts, checkpoint, trigger
    )


@job
def start_timeouts_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    input_ended: bool = True,
) -> DataFrame:
    """Alert on stalled processes: starts with no follow-up event by the ``deadline``.

    Late records are ignored. If ``input_ended`` is true, pending starts time out and the target
    accepts no more rows. Otherwise they stay in state for the next run.
    """
    output = Target(spark, target)
    alerts = output.table("alerts")
    source_df = read_dataset(spark, data_dir, "flat_events")
    replay_source = replay(
        source_df, ARRIVAL_ORDER, output.path("replay"), ends=input_ended
    )
    events = flat_envelopes(replay_source.stream, settings)
    query = start_timeout_alerts(
        events, alerts, output.checkpoint(settings), settings, IMMEDIATE_TRIGGER
    )
    run_replay(replay_source, query)
    return alerts.read()


def _build_alerts(starts: DataFrame, settings: Settings) -> DataFrame:
    return starts.selectExpr(
        "partition_no AS start_partition",
        "msg_offset AS start_offset",
        "bpi_id",
        f"timestamp_millis(event_ms + {settings.window_ms}) AS deadline",
    )
