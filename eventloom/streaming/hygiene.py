"""Streaming data quality jobs: audit trail, late record reporting and retry deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, unix_millis
from pyspark.sql.streaming import StreamingQuery

from eventloom.catalog import job
from eventloom.functions.times import to_millis, ms_between
from eventloom.operators.envelopes import ARRIVAL_ORDER, RECORD_KEY, build_audit_trail
from eventloom.operators.sequences import Sequences, previous
from eventloom.settings import Settings
from eventloom.sinks.table import Table
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset, stream_dataset
from eventloom.sources.replay import replay
from eventloom.streaming.progress import (
    OFFSET_ORDER,
    PROGRESS_SCHEMA,
    advance_progress,
    filter_unread,
)
from eventloom.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    run_replay,
    read_folder,
    write_stream_to_folder,
    start_stateful_query,
    start_expiring_state_query,
)


@job
def topic_audit_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Archive each consumed record and write an audit row with its key and size.

    Nothing is decoded, so corrupt frames are included. Output goes to the ``records`` and ``audit``
    folders.
    """
    output = Target(spark, target)
    frames = stream_dataset(spark, data_dir, "topic_frames")
    audit = build_audit_trail(
        frames, length("msg_value").cast("long").alias("value_bytes")
    )
    queries = [
        write_stream_to_folder(df, output.path(name), output.checkpoint(settings, name))
        for name, df in (("records", frames), ("audit", audit))
    ]
    for query in queries:
        query.awaitTermination()
    return read_folder(audit, output.path("audit"))


def start_late_record_report(
    records: DataFrame,
    output_table: Table,
    checkpoint: str,
    allowed_lateness: timedelta,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Append records that lag their partition's stream time by more than ``allowed_lateness``.

    Stream time is the maximum event time at lower offsets. Each partition must arrive in offset
    order. The state is one row per partition, whose last offset is also used to detect redeliveries.
    """

    def process_batch(
        batch_df: DataFrame, progress: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        late_records = filter_unread(batch_df, progress).where(
            col("behind_ms") > to_millis(allowed_lateness)
        )
        return late_records, advance_progress(batch_df, progress)

    output_table.declare(records.schema).declare(
        "stream_time TIMESTAMP, behind_ms BIGINT"
    )
    return start_stateful_query(
        records, process_batch, PROGRESS_SCHEMA, output_table, checkpoint, trigger
    )


@job
def late_records_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write late records in full to the ``late_records`` table so they can be replayed."""
    output = Target(spark, target)
    late_table = output.table("late_records")
    records = read_dataset(spark, data_dir, "flat_events")
    checkpoint = output.checkpoint(settings)
    replay_source = replay(records, OFFSET_ORDER, output.path("replay"))
    query = start_late_record_report(
        replay_source.stream,
        late_table,
        checkpoint,
        settings.lateness,
        IMMEDIATE_TRIGGER,
    )
    run_replay(replay_source, query)
    return late_table.read().select(*RECORD_KEY, "bpi_id", "stream_time", "behind_ms")


def start_retry_deduplication(
    records: DataFrame,
    output_table: Table,
    checkpoint: str,
    memory: timedelta,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Append each record immediately, unless its ``event_id`` was last received within ``memory``.

    ``memory`` is the state TTL. Unlike with ``dropDuplicatesWithinWatermark``, each retry resets the
    TTL for its id. Records without an ``event_id`` are deduplicated by partition and offset.
    """
    dedup_key = expr(
        "if(event_id IS NULL, array(partition_no, msg_offset), array(event_id))"
    )

    def build_last_seen_state(df: DataFrame) -> DataFrame:
        last_seen = df.groupBy(dedup_key.alias("identity")).agg(
            expr("max(received_at) received_at")
        )
        return last_seen.withColumn(
            "expires_ms", unix_millis("received_at") + to_millis(memory)
        )

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame, clock_ms: int
    ) -> tuple[DataFrame, DataFrame]:
        # State rows have null offsets, so they sort before records with the same arrival time.
        combined = batch_df.withColumn("identity", dedup_key).unionByName(
            state_df, allowMissingColumns=True
        )
        is_retry = ms_between("last_seen", "received_at") <= to_millis(memory)
        deduplicated = (
            Sequences.of(combined, ["identity"], ARRIVAL_ORDER, distinct=True)
            .running(last_seen=previous("received_at"))
            .rows.where(col("msg_offset").isNotNull() & ~is_retry.eqNullSafe(True))
            .select(*batch_df.columns)
        )
        is_within_ttl = unix_millis("received_at") >= clock_ms - to_millis(memory)
        return deduplicated, build_last_seen_state(batch_df.where(is_within_ttl))

    output_table.declare(records.schema)
    return start_expiring_state_query(
        records,
        process_batch,
        build_last_seen_state(records),
        output_table,
        checkpoint,
        trigger,
    )


@job
def drop_producer_retries_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    memory: timedelta = timedelta(minutes=80),
) -> DataFrame:
    """Deduplicate producer retries, since each duplicate would trigger another write.

    Full records are written to the ``kept_records`` table.
    """
    output = Target(spark, target)
    deduplicated_table = output.table("kept_records")
    records = read_dataset(spark, data_dir, "flat_events")
    replay_source = replay(records, ARRIVAL_ORDER, output.path("replay"))
    query = start_retry_deduplication(
        replay_source.stream,
        deduplicated_table,
        output.checkpoint(settings),
        memory,
        IMMEDIATE_TRIGGER,
    )
    run_replay(replay_source, query)
    return deduplicated_table.read().select(
        *RECORD_KEY, "event_id", "bpi_id", "event_time"
    )
