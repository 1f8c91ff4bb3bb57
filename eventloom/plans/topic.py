"""Jobs that decode, validate, re-key and count the frames of the raw topic."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from eventloom.catalog import job
from eventloom.functions.nested import is_non_text, get_match_text
from eventloom.functions.text import utf8_text
from eventloom.functions.times import to_local_date, floor_time
from eventloom.operators.envelopes import RECORD_KEY, accepted, keyed
from eventloom.operators.timelines import with_pair_counts
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset
from eventloom.sources.frames import (
    AS_JSON,
    as_field,
    as_matches,
    decode,
    decode_envelopes,
    get_quarantined_frames,
    clear_accepted_raw_values,
    with_schema_id,
)
from eventloom.workspace import materialize

# Target schema for all versions of the "step" subject: column name -> (source field, SQL type).
STEP_COLUMNS = {
    "event_name": ("name", "STRING"),
    "bpi_id": ("bpiId", "STRING"),
    "payload_timestamp": ("timestamp", "STRING"),
    "event_id": ("eventId", "BIGINT"),
    "attempt": ("attempt", "BIGINT"),
    "amount": ("amount", "DOUBLE"),
    "channel": ("channel", "STRING"),
    "note": ("note", "STRING"),
}


def read_stored_topic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored topic frames and their schema registry."""
    frames = read_dataset(spark, data_dir, "topic_frames")
    return frames, read_dataset(spark, data_dir, "schema_registry")


@job
def decode_frames(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode the topic to JSON, partitioned by subject, so readers do not need the schema registry.

    Each frame is decoded with the schema that it references. Frames that cannot be decoded are
    quarantined.
    """
    output = Target(spark, target)
    frames, registry = read_stored_topic(spark, data_dir)
    decoded = (
        clear_accepted_raw_values(decode(frames, registry, event_json=AS_JSON))
        .join(
            registry.select("schema_id", "subject", "version_no"), "schema_id", "left"
        )
        .fillna({"subject": ""})
    )
    records, rejects = output.publish_checked(
        "records", decoded, partition_by=["subject"]
    )
    output.quarantine(get_quarantined_frames(rejects, frames))
    return records.select(
        *RECORD_KEY, "schema_id", "subject", "version_no", "event_json"
    )


@job
def decode_subject_to_typed_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode all schema versions of the ``step`` subject into one typed table for analysts."""
    typed_records = decode_typed_records(
        *read_stored_topic(spark, data_dir), "step", STEP_COLUMNS
    )
    return Target(spark, target).publish("step", typed_records)


def decode_typed_records(
    frames: DataFrame,
    registry: DataFrame,
    subject: str,
    columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Decode one subject's records into ``columns``, a map of name to (top-level field, SQL type).

    Fields are matched by name, and those missing from a schema version are null. Frames of other
    subjects are filtered out by header before decoding. A nested field read as STRING yields JSON.
    """
    subject_schemas = registry.where(col("subject") == subject)
    schema_versions = subject_schemas.select("schema_id", "version_no")
    subject_frames = with_schema_id(frames).join(schema_versions, "schema_id")
    projections = {
        name: as_field(field, sql_type) for name, (field, sql_type) in columns.items()
    }
    return accepted(decode(subject_frames, subject_schemas, **projections)).select(
        *RECORD_KEY, "version_no", *columns
    )


@job
def quarantine_bad_frames(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Quarantine frames that are invalid for correlation, so that they can be retried.

    In addition to the reject reasons from ``decode``, a frame can fail with ``id_not_text`` or
    ``timestamp_not_text``.
    """
    frames, registry = read_stored_topic(spark, data_dir)
    rejects = get_quarantined_frames(
        decode_envelopes(frames, registry, settings, with_json=False), frames
    )
    quarantined = Target(spark, target).quarantine(rejects)
    return quarantined.selectExpr(*RECORD_KEY, "reject_reason AS reason", "schema_id")


@job
def frame_envelopes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write valid frames as envelopes partitioned by event day, so downstream jobs skip decoding.

    Together with ``quarantine_bad_frames``, this accounts for every frame exactly once.
    """
    columns = [
        *RECORD_KEY,
        "event_time",
        "event_name",
        "bpi_id",
        "payload_timestamp",
        "is_start",
    ]
    envelopes = accepted(
        decode_envelopes(*read_stored_topic(spark, data_dir), settings)
    ).select(*columns, "event_json", to_local_date("event_time").alias("event_day"))
    return (
        Target(spark, target)
        .publish("envelopes", envelopes, ["event_day"])
        .select(*columns)
    )


@job
def rekey_by_process_id(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Copy the topic with the process id as its key, for consumers that partition by process.

    Message values are preserved byte for byte. Frames without an id get a null key. Frames that
    cannot be decoded, or whose id is not a string, are quarantined.
    """
    output = Target(spark, target)
    frames, registry = read_stored_topic(spark, data_dir)
    process_id = col("matches")[0]
    reject_reason = coalesce(
        "reject_reason", when(is_non_text(process_id), "id_not_text")
    )
    validated = (
        decode(frames, registry, matches=as_matches([settings.id_field]))
        .withColumns(
            {"new_key": get_match_text(process_id), "reject_reason": reject_reason}
        )
        .drop("matches")
    )
    rekeyed, rejects = output.publish_checked("rekeyed_topic", validated)
    output.quarantine(get_quarantined_frames(rejects, frames))
    old_key = utf8_text(col("msg_key")).alias("old_key")
    return rekeyed.select(*RECORD_KEY, "new_key", old_key, "event_time", "msg_value")


@job
def stage_counts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count records per pipeline stage and event-time hour, to show where they are dropped.

    Each input frame counts as rejected, a start event or a non-start event. A pair is counted in
    the hour of its non-start event.
    """
    envelopes = materialize(
        decode_envelopes(
            *read_stored_topic(spark, data_dir), settings, with_json=False
        ).select(
            *RECORD_KEY,
            "event_ms",
            "bpi_id",
            "is_start",
            "reject_reason",
            floor_time("event_time", timedelta(hours=1)).alias("hour_start"),
        )
    )
    record_counts = envelopes.groupBy("hour_start").agg(
        expr("count(*) AS read_count"),
        expr("count(reject_reason) AS rejected_count"),
        expr("count_if(reject_reason IS NULL AND is_start) AS start_count"),
        expr("count_if(reject_reason IS NULL AND NOT is_start) AS other_count"),
        expr("count_if(reject_reason IS NULL AND bpi_id IS NULL) AS no_id_count"),
    )
    pair_counts = (
        with_pair_counts(keyed(accepted(envelopes), "hour_start"), settings.window_ms)
        .groupBy("hour_start")
        .agg(
            expr("count_if(pair_count > 0) AS matched_count"),
            expr("sum(pair_count) AS pair_count"),
        )
    )
    return record_counts.join(pair_counts, "hour_start", "left").fillna(0)
