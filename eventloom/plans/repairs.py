"""Jobs that reconcile, backfill and repair the daily indexes."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, timestamp_millis

from eventloom.catalog import job
from eventloom.functions.times import to_local_date, to_millis
from eventloom.operators.envelopes import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    accepted,
    branches,
    keyed,
)
from eventloom.operators.pairs import pair_events, pair_key
from eventloom.operators.sequences import Sequences, before
from eventloom.operators.skew import lookup_join
from eventloom.operators.writes import (
    DOCUMENT_KEY,
    build_final_documents,
    live_documents,
    without_content,
)
from eventloom.plans.correlation import build_frame_documents, replay_topic
from eventloom.plans.topic import read_stored_topic
from eventloom.settings import Settings
from eventloom.sinks.daily_index import DailyIndex, collect_index_names
from eventloom.sinks.search import BulkWriter, with_bulk_lines, write_request_files
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset, read_events
from eventloom.sources.frames import decode_envelopes, get_quarantined_frames
from eventloom.workspace import materialize


@job
def replay_quarantined_frames(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    first_run_at: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Reprocess frames that were quarantined only because their schema was not yet registered.

    If the target has no indexes, they are first built with the schemas registered before
    ``first_run_at``. The repaired indexes match a full replay. Returns the documents that the
    repair added or replaced.
    """
    output = Target(spark, target)
    registry = read_dataset(spark, data_dir, "schema_registry")
    if not output.index().exists():
        registry_snapshot = registry.where(col("registered_at") < first_run_at)
        replay_topic(
            read_dataset(spark, data_dir, "topic_frames"),
            registry_snapshot,
            output,
            settings,
        )
    return retry_quarantine(registry, output, settings).selectExpr(
        *DOCUMENT_KEY,
        "if(old_offset IS NULL, 'added', 'replaced') AS change_kind",
        *RECORD_KEY,
        "latest_update_timestamp",
        "old_partition",
        "old_offset",
    )


def retry_quarantine(
    registry: DataFrame, target: Target, settings: Settings
) -> DataFrame:
    """Decode and index the frames that ``replay_topic`` quarantined for an unknown schema.

    Only processes with recovered records are correlated again. The quarantine is updated last, so a
    failed run is safe to retry. Returns the changed documents.
    """
    quarantine = target.table("quarantine")
    intake = target.table("intake")
    index = target.index()
    quarantined = quarantine.read()
    frames = quarantined.where("reject_reason = 'unknown_schema'").drop(
        "schema_id", "reject_reason"
    )
    retried = materialize(decode_envelopes(frames, registry, settings, with_json=False))
    recovered = retried.where("reject_reason IS NULL")

    intake.append(recovered)
    affected_events = lookup_join(
        accepted(intake.read()),
        recovered.select("bpi_id").distinct(),
        ["bpi_id"],
        "left_semi",
    )
    expected_docs = build_frame_documents(
        materialize(affected_events), registry, settings
    )
    changes = materialize(_diff_documents(expected_docs, index.read(), "left"))
    index.save(changes.select(*expected_docs.columns))

    non_retryable = quarantined.where("reject_reason != 'unknown_schema'")
    quarantine.overwrite(
        non_retryable.unionByName(get_quarantined_frames(retried, frames))
    )
    return changes


@job
def rebuild_index_day(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    day: date = date(2025, 3, 31),
) -> DataFrame:
    """Rebuild a single day's index, processing only the events needed for that day.

    A target without indexes is initialized from ``index_documents``. Those documents have no source
    record key, so only the rebuilt day has offsets in the result.
    """
    stored_docs = read_dataset(spark, data_dir, "index_documents")
    index = Target(spark, target).index().create_if_missing(stored_docs)
    rebuild_day(read_events(spark, data_dir, settings), index, day, settings)
    return index.read().select(*DOCUMENT_KEY, "latest_update_timestamp", *RECORD_KEY)


def rebuild_day(
    envelopes: DataFrame, index: DailyIndex, day: date, settings: Settings
) -> None:
    """Overwrite one day's index, reading only that day's events plus a one-window lookback."""
    midnight = datetime.combine(day, time(), ZoneInfo(settings.time_zone))
    day_start = midnight.astimezone(UTC)
    day_end = (midnight + timedelta(days=1)).astimezone(UTC)
    events = envelopes.where(
        (col("event_time") >= day_start - settings.window)
        & (col("event_time") < day_end)
    )
    index_name = f"{settings.index_prefix}{day.isoformat()}"
    index.overwrite(
        build_final_documents(events, settings).where(col("index_name") == index_name),
        {index_name},
    )


@job
def backfill_search_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    search: BulkWriter | None = None,
) -> DataFrame:
    """Sync a search cluster's indexes with a topic replay, for the days that the replay covers.

    ``index_documents`` is a snapshot of the cluster. Each rebuilt document is upserted, and all
    other documents in the rebuilt indexes are deleted. Without a ``search`` cluster, the actions
    are written as request files. Returns the actions, which are idempotent and order-independent.
    """
    output = Target(spark, target)
    rebuilt_docs = replay_topic(*read_stored_topic(spark, data_dir), output, settings)
    stored_docs = (
        read_dataset(spark, data_dir, "index_documents")
        .where(col("index_name").isin(sorted(output.index().partitions())))
        .selectExpr(*DOCUMENT_KEY, "true AS is_stored")
    )
    joined_docs = rebuilt_docs.join(stored_docs, list(DOCUMENT_KEY), "full")
    changes = output.publish(
        "actions", joined_docs.withColumn("deleted", isnull("msg_offset"))
    )
    output.send(changes, search)
    if search is None:
        write_request_files(
            with_bulk_lines(changes), output.export_path("request_files")
        )
    repair_expr = "CASE WHEN deleted THEN 'delete' WHEN is_stored THEN 'replace' ELSE 'insert' END"
    return with_bulk_lines(changes.withColumn("repair", expr(repair_expr))).select(
        *DOCUMENT_KEY,
        "repair",
        "latest_update_timestamp",
        *RECORD_KEY,
        "action_line",
        "source_line",
    )


@job
def repair_live_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    search: BulkWriter | None = None,
) -> DataFrame:
    """Repair a live run's indexes to match a replay, changing only the documents that differ.

    A live run dates writes by arrival time and leaves late records unmatched. If the target has no
    indexes, the live indexes are built first. Returns the applied corrections: ``insert``,
    ``replace`` or ``delete``. They are also sent to the ``search`` cluster, if one is given.
    """
    events = read_events(spark, data_dir, settings)
    output = Target(spark, target)
    index = output.index()
    if not index.exists():
        index.overwrite(live_documents(events, settings))
    expected_docs = build_final_documents(events, settings)
    corrections = materialize(_diff_documents(expected_docs, index.read(), "full"))
    changes = corrections.selectExpr(
        *expected_docs.columns, "msg_offset IS NULL AS deleted"
    )
    output.send(changes, search)
    index.amend(changes)

    repair_expr = """
        CASE WHEN old_offset IS NULL THEN 'insert'
             WHEN msg_offset IS NULL THEN 'delete'
             ELSE 'replace' END AS repair
    """
    live_record_key = ["old_partition AS live_partition", "old_offset AS live_offset"]
    return corrections.selectExpr(
        *DOCUMENT_KEY, repair_expr, *live_record_key, *RECORD_KEY
    )


@job
def index_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Reconcile the indexes against the source events to determine whether a repair is needed."""
    stored_docs = read_dataset(spark, data_dir, "index_documents")
    return reconcile(read_events(spark, data_dir, settings), stored_docs, settings)


def reconcile(
    envelopes: DataFrame, documents: DataFrame, settings: Settings
) -> DataFrame:
    """Return a ``finding`` for each stored or expected ID in the indexes present in ``documents``.

    The finding is ``missing`` if only expected, ``unexplained`` if only stored, ``stale`` if saved
    before its last expected write, and ``current`` otherwise.
    """
    stored_docs = documents.select(*DOCUMENT_KEY, "written_at")
    expected_docs = (
        build_final_documents(without_content(envelopes), settings)
        .where(col("index_name").isin(sorted(collect_index_names(stored_docs))))
        .selectExpr(*DOCUMENT_KEY, "written_at AS due_at")
    )
    finding_expr = """
        CASE WHEN written_at IS NULL THEN 'missing'
             WHEN due_at IS NULL THEN 'unexplained'
             WHEN written_at < due_at THEN 'stale'
             ELSE 'current' END AS finding
    """
    joined_docs = expected_docs.join(stored_docs, list(DOCUMENT_KEY), "full")
    return joined_docs.selectExpr(*DOCUMENT_KEY, finding_expr, "due_at", "written_at")


@job
def pairs_lost_to_expired_state(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    memory: timedelta = timedelta(minutes=80),
) -> DataFrame:
    """List the pairs a consumer would miss with a state TTL of ``memory`` in stream time."""
    return find_expired_pairs(read_events(spark, data_dir, settings), settings, memory)


def find_expired_pairs(
    events: DataFrame, settings: Settings, memory: timedelta
) -> DataFrame:
    """Return pairs whose first-arriving record is evicted from state by the time the second arrives.

    Stream time is the maximum event time seen so far. A record is evicted once it lags stream time
    by more than ``memory``. Its matching record must then lag by at least ``memory`` minus one
    window, so only the few records that arrive that late are joined.
    """
    is_late = expr("stream_ms - event_ms") > to_millis(memory) - settings.window_ms
    arrivals = events.select(*ARRIVAL_ORDER, "bpi_id", "event_ms", "is_start")
    late_events = materialize(_with_stream_time(arrivals).where(is_late))
    starts, non_starts = branches(keyed(events, "received_at"))
    late_starts, late_non_starts = branches(late_events)

    def build_arrival_key(role: str) -> Column:
        return struct(*(f"{role}.{name}" for name in ARRIVAL_ORDER))

    def filter_expired(
        pairs: DataFrame, first_role: str, second_role: str
    ) -> DataFrame:
        return (
            pairs.where(build_arrival_key(first_role) < build_arrival_key(second_role))
            .where(
                f"{second_role}.stream_ms - {first_role}.event_ms > {to_millis(memory)}"
            )
            .select(
                *pair_key(),
                timestamp_millis(f"{second_role}.stream_ms").alias("stream_time"),
                lit(first_role).alias("expired_member"),
            )
        )

    late_non_start_pairs = pair_events(late_non_starts, starts, settings.window_ms)
    late_start_pairs = pair_events(non_starts, late_starts, settings.window_ms)
    return filter_expired(late_non_start_pairs, "start", "other").union(
        filter_expired(late_start_pairs, "other", "start")
    )


def _with_stream_time(arrivals: DataFrame) -> DataFrame:
    """Add ``stream_ms``, the running maximum of event time in arrival order."""
    dated_arrivals = arrivals.withColumn("day", to_local_date("received_at"))
    # An unpartitioned window is safe here because there is only one row per day.
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        dated_arrivals.groupBy("day")
        .agg(F.max("event_ms").alias("event_ms"))
        .select("day", F.max("event_ms").over(prior_days_window).alias("event_ms"))
    )
    # Seed rows have a null arrival time, so each sorts first within its day.
    seeded_arrivals = dated_arrivals.unionByName(
        materialize(seed_rows), allowMissingColumns=True
    )
    return (
        Sequences.of(seeded_arrivals, ["day"], ARRIVAL_ORDER, distinct=True)
        .running(seen_ms=before("max", "event_ms"))
        .rows.where("received_at IS NOT NULL")
        .selectExpr(*arrivals.columns, "greatest(seen_ms, event_ms) AS stream_ms")
    )


def _diff_documents(
    expected_docs: DataFrame, stored_docs: DataFrame, how: str
) -> DataFrame:
    """Join expected and stored documents, keeping rows whose source record keys differ."""
    old_record_key = ["partition_no AS old_partition", "msg_offset AS old_offset"]
    joined_docs = expected_docs.join(
        stored_docs.selectExpr(*DOCUMENT_KEY, *old_record_key), list(DOCUMENT_KEY), how
    )
    return joined_docs.where(
        "NOT (partition_no <=> old_partition AND msg_offset <=> old_offset)"
    )
