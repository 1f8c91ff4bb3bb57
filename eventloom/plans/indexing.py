"""Jobs that write queued documents to the daily indexes and query those indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    max_by,
    size,
    struct,
)

from eventloom.catalog import job
from eventloom.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    variant_string,
)
from eventloom.operators.documents import (
    DOCUMENT_FIELDS,
    events_or_empty,
    merge_into_pages,
    assemble_documents,
)
from eventloom.operators.latest import last_per_key
from eventloom.operators.sequences import Sequences
from eventloom.operators.skew import lookup_join
from eventloom.operators.writes import DOCUMENT_KEY, routed
from eventloom.settings import Settings
from eventloom.sinks.daily_index import DailyIndex, collect_index_names
from eventloom.sinks.search import (
    unindexable_reason,
    with_bulk_lines,
    write_request_files,
)
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset

SAVED_COLUMNS = (*DOCUMENT_KEY, "write_id", "written_at", *DOCUMENT_FIELDS)


def get_documents_missing_id(documents: DataFrame) -> DataFrame:
    """Return documents with a null id, tagged with a reject reason for quarantine."""
    return documents.where("doc_id IS NULL").withColumn("reject_reason", lit("no_id"))


def route_valid_documents(documents: DataFrame, settings: Settings) -> DataFrame:
    """Drop documents with a null id and assign the rest to their target index."""
    return routed(documents.where("doc_id IS NOT NULL"), settings)


@job
def daily_index_routing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(time_zone="Europe/Berlin"),
) -> DataFrame:
    """Partition queued documents by daily index for a writer in a non-UTC time zone.

    The ``routed`` table has one partition of full documents per index. Exact duplicates are
    dropped, but documents are not otherwise merged or filtered.
    """
    queue = routed(
        read_dataset(spark, data_dir, "pending_documents").distinct(), settings
    )
    published = Target(spark, target).publish(
        "routed", queue.hint("rebalance", "index_name"), partition_by=["index_name"]
    )
    return published.select("write_id", "doc_id", "index_name")


@job
def index_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert queued documents into the indexes, as if written sequentially in queue order.

    The last write wins, even if it is older or less complete than the document it replaces.
    Documents without an id are quarantined. Returns the index contents, with a null ``write_id``
    for documents that were not updated.
    """
    queue, index = _prepare_queue_and_index(
        spark, data_dir, Target(spark, target), settings
    )
    index.save(
        last_per_key(queue, DOCUMENT_KEY, ["write_id"]), collect_index_names(queue)
    )
    return index.read().select(*SAVED_COLUMNS)


@job
def accumulate_into_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge queued documents into the indexes, preserving existing events.

    Documents are stored as pages, so their length is unbounded. They are assembled into one row
    per document only in the returned DataFrame.
    """
    queue, index = _prepare_queue_and_index(
        spark, data_dir, Target(spark, target), settings
    )
    append_to_index(queue, index)
    merged_count = expr("coalesce(sum(merged_count), 0) AS merged_count")
    documents = assemble_documents(index.read(), DOCUMENT_KEY, merged_count)
    return documents.select(*DOCUMENT_KEY, *DOCUMENT_FIELDS, "merged_count")


def append_to_index(queue: DataFrame, index: DailyIndex) -> None:
    """Append routed documents to the existing documents in ``write_id`` order.

    Each page stores its last ``write_id`` as a high-water mark, so reprocessing a growing queue is
    idempotent and appends only the new writes.
    """
    affected_indexes = collect_index_names(queue)
    existing = (
        index.declare(queue.schema)
        .declare("merged_count BIGINT")
        .read(affected_indexes)
    )
    high_water_marks = existing.groupBy(*DOCUMENT_KEY).agg(
        F.max("write_id").alias("applied")
    )
    updates = (
        lookup_join(queue, high_water_marks, DOCUMENT_KEY, "left")
        .where("applied IS NULL OR write_id > applied")
        .selectExpr(*SAVED_COLUMNS, "1L AS merged_count")
        .distinct()
    )
    merged = merge_into_pages(
        Sequences.of(
            existing.select(*updates.columns).union(updates), DOCUMENT_KEY, ["write_id"]
        ),
        F.max("written_at").alias("written_at"),
        F.max("write_id").alias("write_id"),
        F.sum("merged_count").alias("merged_count"),
    )
    index.overwrite(merged, affected_indexes)


@job
def bulk_index_requests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Export the queue as ready-to-post request files for a search cluster's bulk API.

    Only the last write per index and id is exported, since it would overwrite the earlier ones.
    Documents that the cluster would reject are quarantined.
    """
    output = Target(spark, target)
    queue = read_dataset(spark, data_dir, "pending_documents")
    validated = queue.withColumn("reject_reason", unindexable_reason())
    output.quarantine(validated.where("reject_reason IS NOT NULL").distinct())

    valid_documents = routed(queue.where(unindexable_reason().isNull()), settings)
    requests = with_bulk_lines(
        last_per_key(valid_documents, DOCUMENT_KEY, ["write_id"])
    ).select(
        *DOCUMENT_KEY,
        "write_id",
        size(events_or_empty()).cast("long").alias("event_count"),
        "action_line",
        "source_line",
    )
    published = output.publish("requests", requests)
    write_request_files(published, output.export_path("request_files"))
    return published


@job
def latest_document_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each process across all daily indexes."""
    return get_latest_documents(read_dataset(spark, data_dir, "index_documents"))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return each id's document from its latest index, plus its index count and first index."""
    return (
        documents.groupBy("doc_id")
        .agg(
            max_by(struct("index_name", *DOCUMENT_FIELDS), "index_name").alias(
                "current"
            ),
            count("*").alias("index_count"),
            F.min("index_name").alias("first_index"),
        )
        .select("doc_id", "current.*", "index_count", "first_index")
    )


@job
def indexed_events_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each daily index by event name."""
    return count_events_by_name(read_dataset(spark, data_dir, "index_documents"))


def count_events_by_name(documents: DataFrame) -> DataFrame:
    """Count events and documents per index and event name.

    The event name is the first of ``name`` and ``header.name`` that is a string. Entries that are
    not JSON objects are skipped.
    """
    event_schema = "name VARIANT, header STRUCT<name: VARIANT>"
    event_name = coalesce(
        variant_string("event.name"), variant_string("event.header.name")
    )
    return (
        documents.select(*DOCUMENT_KEY, explode("related_events").alias("entry"))
        .where(is_json_object(col("entry")))
        .withColumn("event", from_json("entry", event_schema, STRICT_JSON_OPTIONS))
        .groupBy("index_name", event_name.alias("event_name"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("doc_id").alias("document_count"),
        )
    )


def _prepare_queue_and_index(
    spark: SparkSession, data_dir: str, target: Target, settings: Settings
) -> tuple[DataFrame, DailyIndex]:
    """Quarantine documents without an id and return the routed queue and the target index."""
    queue = read_dataset(spark, data_dir, "pending_documents")
    target.quarantine(get_documents_missing_id(queue).distinct())
    index = target.index().create_if_missing(
        read_dataset(spark, data_dir, "index_documents")
    )
    return route_valid_documents(queue, settings), index
