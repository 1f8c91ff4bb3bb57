"""Jobs for nested event archives: field extraction, value normalization and event routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from eventloom.catalog import job
from eventloom.functions.json_text import on_one_line
from eventloom.functions.nested import (
    bytes_values,
    count_nulls,
    find_field,
    json_form,
    normalize,
    get_match_text,
)
from eventloom.functions.text import utf8_text
from eventloom.operators.envelopes import RECORD_KEY, branch_name, payload_envelopes
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.avro_files import read_avro_archive
from eventloom.sources.datasets import (
    PAYLOAD_ARCHIVES,
    union_sources,
    read_dataset,
    read_events,
)

_LOOKUP_COLUMNS = ("event_name", "bpi_id", "payload_timestamp")


@job
def nested_field_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    archive: str = "nested_events",
) -> DataFrame:
    """Extract the event name, ID and timestamp from payloads at any nesting depth.

    See ``find_field`` for the precedence among fields with the same name.
    """
    return (
        read_events(spark, data_dir, settings, archive)
        .select(*RECORD_KEY, *_LOOKUP_COLUMNS)
        .distinct()
    )


@job
def union_field_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    archive: str = "gateway_events",
) -> DataFrame:
    """Return lookup results for union-typed fields that can hold a string or a number.

    The output has one row per record and field. An earlier numeric match takes precedence over a
    later string match, which is why such records fail to correlate.
    """
    archive_df = read_dataset(spark, data_dir, archive)
    payload = col("payload")
    schema = archive_df.schema["payload"].dataType
    lookups = [
        struct(
            lit(name).alias("field_name"),
            find_field(payload, schema, name).alias("found"),
        )
        for name in settings.fields
    ]
    return (
        archive_df.select(*RECORD_KEY, array(*lookups).alias("lookups"))
        .distinct()
        .select(*RECORD_KEY, inline("lookups"))
        .select(
            *RECORD_KEY,
            "field_name",
            expr("coalesce(found.kind, 'none') AS value_kind"),
            get_match_text(col("found")).alias("text_value"),
            expr("bigint(if(found.kind = 'integer', found.value, NULL)) AS long_value"),
        )
    )


@job
def normalize_nested_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the archives with binary fields decoded to strings, and report each decoded value.

    The output tables preserve the nested structure. A conversion is ``lossy`` if the bytes were not
    valid UTF-8.
    """
    output = Target(spark, target)

    def normalize_archive(archive: str) -> DataFrame:
        archive_df = read_dataset(spark, data_dir, archive)
        payload = col("payload")
        schema = archive_df.schema["payload"].dataType
        deduplicated_df = archive_df.dropDuplicates(list(RECORD_KEY))
        output.publish(
            archive, deduplicated_df.withColumn("payload", normalize(payload, schema))
        )
        return (
            archive_df.select(*RECORD_KEY, inline(bytes_values(payload, schema)))
            .distinct()
            .select(
                *RECORD_KEY,
                col("path").alias("field_path"),
                utf8_text(col("bytes")).alias("text_value"),
                expr("NOT is_valid_utf8(string(bytes)) AS lossy"),
            )
        )

    return union_sources(PAYLOAD_ARCHIVES, normalize_archive)


@job
def records_to_json_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the archives as JSON Lines, serializing events exactly as in index documents.

    ``null_count`` is the number of nulls in an event. All nulls are included in the JSON.
    """

    def serialize_archive(archive: str) -> DataFrame:
        archive_df = read_dataset(spark, data_dir, archive)
        payload = col("payload")
        schema = archive_df.schema["payload"].dataType
        return archive_df.select(
            *RECORD_KEY,
            json_form(payload, schema).alias("event_json"),
            when(payload.isNull(), 0)
            .otherwise(count_nulls(payload, schema))
            .alias("null_count"),
        )

    output = Target(spark, target)
    events = output.publish(
        "events", union_sources(PAYLOAD_ARCHIVES, serialize_archive).distinct()
    )
    json_lines = events.where("event_json IS NOT NULL").select(
        "source_table", on_one_line(col("event_json"))
    )
    json_lines.write.partitionBy("source_table").text(output.export_path("json_lines"))
    return events


@job
def split_branches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    archive: str = "gateway_events",
) -> DataFrame:
    """Split an archive into ``start`` and ``other`` output partitions.

    Each event is written unchanged to exactly one partition. Records with null payloads are
    quarantined.
    """
    output = Target(spark, target)
    archive_df = read_dataset(spark, data_dir, archive)
    envelopes = payload_envelopes(archive_df, settings)
    null_payloads = envelopes.where("payload IS NULL").select(
        *archive_df.columns, "reject_reason"
    )
    output.quarantine(null_payloads.dropDuplicates(list(RECORD_KEY)))

    branch = branch_name("other", start=col("is_start")).alias("branch")
    labeled_events = (
        envelopes.where("payload IS NOT NULL")
        .select(*archive_df.columns, branch, "event_name", "bpi_id")
        .dropDuplicates(list(RECORD_KEY))
    )
    published_events = output.publish(
        "branches", labeled_events, partition_by=["branch"]
    )
    return published_events.select(*RECORD_KEY, "branch", "event_name", "bpi_id")


@job
def ingest_avro_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Ingest events from archived Avro files using only their embedded schemas.

    ``data_dir`` contains one directory per schema, and the directory name becomes ``source_table``.
    Records with null payloads are quarantined.
    """
    envelopes = read_avro_archive(spark, data_dir, settings)
    record_columns = ["source_table", *RECORD_KEY, "event_time"]
    is_null_payload = col("reject_reason").eqNullSafe("null_payload")
    null_payloads = envelopes.where(is_null_payload).select(
        *record_columns, "reject_reason"
    )
    Target(spark, target).quarantine(null_payloads.distinct())
    return (
        envelopes.where(~is_null_payload)
        .select(*record_columns, *_LOOKUP_COLUMNS)
        .distinct()
    )
