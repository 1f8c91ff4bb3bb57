"""Jobs that report the full write history of the indexes, including overwritten writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    struct,
    timestamp_millis,
    when,
)

from eventloom.catalog import job
from eventloom.functions.times import to_local_date
from eventloom.operators.envelopes import EVENT_ORDER, RECORD_KEY, keyed
from eventloom.operators.sequences import Sequences, before, following, previous
from eventloom.operators.timelines import (
    NON_START_CONDITION,
    START_CONDITION,
    TimelineMarker,
    at,
    timeline,
    with_open_starts,
)
from eventloom.operators.writes import build_all_writes, without_content
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_events
from eventloom.workspace import materialize


@job
def write_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish an audit log of all writes, partitioned by index, for tracing document history."""
    log_df = build_write_log(read_events(spark, data_dir, settings), settings)
    rebalanced = log_df.hint("rebalance", "index_name")
    return Target(spark, target).publish(
        "write_log", rebalanced, partition_by=["index_name"]
    )


def build_write_log(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Return every write with its record, its start event and a 1-based ``write_no`` per id."""
    detail_columns = [
        "write_kind",
        "index_name",
        "trigger_time",
        *RECORD_KEY,
        "start_partition",
        "start_offset",
        "latest_update_timestamp",
    ]
    writes = materialize(
        build_all_writes(without_content(envelopes), settings)
        .withColumnRenamed("written_at", "trigger_time")
        .select("doc_id", "write_order", *detail_columns)
    )
    return (
        Sequences.of(writes, ["doc_id"], ["write_order"])
        .running(earlier_writes=before("sum", lit(1)))
        .rows.selectExpr("doc_id", "earlier_writes + 1 AS write_no", *detail_columns)
    )


@job
def overwritten_events(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return written events that are missing from every index due to full-document overwrites."""
    return find_overwritten_records(read_events(spark, data_dir, settings), settings)


def find_overwritten_records(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Return written records that no daily index retains, with the time of their final overwrite.

    Individual writes are never enumerated. A record is written by its own trigger, if it has one,
    and again by each later start event within the window. Such a start writes the preceding events
    in order, so only the immediately preceding event can be that trigger's last write.
    """
    written_records = materialize(_get_written_records(keyed(envelopes), settings))
    record = struct(*EVENT_ORDER)
    trigger = struct(record.alias("record"), "leaves", "next_trigger_ms")
    last_trigger = greatest("last_start", trigger)
    is_last_write_of_trigger = last_trigger["leaves"] == record
    replaced_ms = when(
        is_last_write_of_trigger, last_trigger["next_trigger_ms"]
    ).otherwise(last_trigger["record"]["event_ms"])
    retained_keys = written_records.where("ends_day").select(
        "leaves.partition_no", "leaves.msg_offset"
    )
    return (
        timeline(
            written_records,
            {
                "start": TimelineMarker(START_CONDITION),
                "other": TimelineMarker(NON_START_CONDITION, settings.window_ms),
            },
        )
        .running(last_start=previous(at("start", trigger)))
        .rows.withColumn("replaced_at", timestamp_millis(replaced_ms))
        .select(*RECORD_KEY, "bpi_id", "is_start", "write_count", "replaced_at")
        .join(retained_keys, list(RECORD_KEY), "left_anti")
    )


def _get_written_records(events: DataFrame, settings: Settings) -> DataFrame:
    """Return start events and paired events with their ``write_count`` and trigger metadata.

    ``leaves`` is the last record written by a trigger, ``next_trigger_ms`` is the time of the next
    trigger, and ``ends_day`` flags the last trigger of the day.
    """
    window_ms = settings.window_ms
    record = struct(*EVENT_ORDER)
    is_trigger = expr(f"is_start OR (event_ms - last_start_ms <= {window_ms}) IS TRUE")
    writes_earlier_event = expr(
        f"is_start AND event_ms - last_other.event_ms <= {window_ms}"
    )
    event_day, next_trigger_day = (
        to_local_date(timestamp_millis(ms_column), settings.time_zone)
        for ms_column in ("event_ms", "next_trigger_ms")
    )
    event_timeline = with_open_starts(
        events,
        window_ms,
        last_start_ms=previous(at("event", expr("if(is_start, event_ms, NULL)"))),
        last_other=previous(when(~col("is_start"), record)),
    ).running(next_trigger_ms=following(when(is_trigger, col("event_ms"))))
    return keyed(
        event_timeline.rows.where("open_starts > 0"),
        expr("if(is_start, 1, open_starts) AS write_count"),
        "next_trigger_ms",
        when(writes_earlier_event, col("last_other")).otherwise(record).alias("leaves"),
        (is_trigger & ~event_day.eqNullSafe(next_trigger_day)).alias("ends_day"),
    )
