"""Input tables for the jobs, each stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventloom.operators.envelopes import flat_envelopes, payload_envelopes
from eventloom.settings import Settings

PAYLOAD_ARCHIVES = ("nested_events", "gateway_events")
ARCHIVES = ("flat_events", *PAYLOAD_ARCHIVES)

_TRANSPORT_SCHEMA = "msg_offset BIGINT, partition_no BIGINT, event_time TIMESTAMP, received_at TIMESTAMP"
_DOCUMENT_SCHEMA = "latest_update_timestamp STRING, start_event_added BOOLEAN, related_events ARRAY<STRING>"

# Payload archives are omitted because their schemas are inferred from the files.
SCHEMAS = {
    "topic_frames": f"{_TRANSPORT_SCHEMA}, msg_key BINARY, topic STRING, time_type INT, msg_value BINARY",
    "flat_events": (
        f"{_TRANSPORT_SCHEMA}, msg_key STRING, event_name STRING, bpi_id STRING, payload_timestamp STRING,"
        " event_id BIGINT, producer STRING, channel STRING, amount DOUBLE, note STRING"
    ),
    "schema_registry": (
        "schema_id STRING, subject STRING, version_no INT, registered_at TIMESTAMP,"
        " schema_json STRING"
    ),
    "app_settings": (
        "application_id STRING, start_name STRING, window_minutes INT, index_prefix STRING,"
        " started_at TIMESTAMP"
    ),
    "consumer_commits": (
        "application_id STRING, partition_no BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
    ),
    "index_documents": f"index_name STRING, doc_id STRING, written_at TIMESTAMP, {_DOCUMENT_SCHEMA}",
    "pending_documents": f"write_id BIGINT, doc_id STRING, written_at TIMESTAMP, {_DOCUMENT_SCHEMA}",
    "stored_sessions": f"doc_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, {_DOCUMENT_SCHEMA}",
    "processed_keys": "doc_id STRING, processed BOOLEAN",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, in_steps: bool = True
) -> DataFrame:
    """Stream a table's files in any order. ``in_steps`` caps each trigger at one file per core."""
    reader = spark.readStream.schema(read_dataset(spark, data_dir, name).schema)
    if in_steps:
        reader = reader.option(
            "maxFilesPerTrigger", spark.sparkContext.defaultParallelism
        )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_events(
    spark: SparkSession, data_dir: str, settings: Settings, archive: str = "flat_events"
) -> DataFrame:
    """Read an archive of decoded events as envelopes."""
    df = read_dataset(spark, data_dir, archive)
    to_envelopes = payload_envelopes if "payload" in df.columns else flat_envelopes
    return to_envelopes(df, settings)


def union_sources(
    names: Iterable[str], read_source: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the named sources, tagging each row with its source name in ``source_table``."""
    dfs = (
        read_source(name).select(lit(name).alias("source_table"), "*") for name in names
    )
    return reduce(DataFrame.unionByName, dfs)
