"""Schema profiling for the topic: field values, resolved lookup paths and type conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
)

from eventloom.catalog import job
from eventloom.functions.nested import is_non_text
from eventloom.operators.envelopes import RECORD_KEY, accepted
from eventloom.operators.skew import lookup_join
from eventloom.operators.writes import index_name
from eventloom.plans.topic import read_stored_topic
from eventloom.settings import Settings
from eventloom.sources.frames import AS_NODES, as_matches, decode, with_schema_id


@job
def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schemas that can be retired, were registered late, or were never registered."""
    return summarize_schema_usage(*read_stored_topic(spark, data_dir))


def summarize_schema_usage(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per schema id found in the registry or in a frame. Only headers are read.

    ``status`` is ``used``, ``unused`` or ``unregistered``. ``early_count`` counts the frames that
    arrived before their schema was registered, which a live run could not have decoded.
    """
    status = """
        CASE WHEN subject IS NULL THEN 'unregistered'
             WHEN frame_count = 0 THEN 'unused'
             ELSE 'used' END
    """
    headers = with_schema_id(frames).select("schema_id", "received_at").dropna()
    usage_stats = (
        lookup_join(
            headers,
            registry.select("schema_id", "registered_at"),
            ["schema_id"],
            "left",
        )
        .groupBy("schema_id")
        .agg(
            count("*").alias("frame_count"),
            expr("count_if(received_at < registered_at) AS early_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    registered_schemas = registry.select("schema_id", "subject", "version_no")
    joined = registered_schemas.join(usage_stats, "schema_id", "full").fillna(
        0, ["frame_count", "early_count"]
    )
    return joined.withColumn("status", expr(status))


@job
def flatten_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten events to one row per value, so fields of any schema can be queried with SQL."""
    return extract_field_values(*read_stored_topic(spark, data_dir))


def extract_field_values(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each scalar or null in each decodable frame with its path, e.g. ``refs[1].bpiId``.

    ``value_kind`` indicates which of the four value columns is populated.
    """
    return (
        decode(frames, registry, nodes=AS_NODES)
        .selectExpr(*RECORD_KEY, "inline(nodes)")
        .where("kind != 'object'")
        .selectExpr(
            *RECORD_KEY,
            "path AS field_path",
            "if(kind = 'label', 'text', kind) AS value_kind",
            "if(kind IN ('text', 'label'), value, NULL) AS text_value",
            "bigint(if(kind = 'integer', value, NULL)) AS long_value",
            "double(if(kind = 'float', value, NULL)) AS double_value",
            "boolean(if(kind = 'boolean', value, NULL)) AS bool_value",
        )
    )


@job
def lookup_path_usage(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Check that the name, id and timestamp resolve to the fields that producers intended.

    A lookup returns the first match at any depth, so a customer's ``holder.name`` can silently
    shadow the event's own ``name``.
    """
    return count_path_usage(*read_stored_topic(spark, data_dir), settings)


def count_path_usage(
    frames: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Count frames per schema, field and resolved path. A null path means no match."""
    return (
        accepted(decode(frames, registry, matches=as_matches(settings.fields)))
        .select("schema_id", posexplode("matches").alias("place", "found"))
        .groupBy(
            "schema_id",
            lit(list(settings.fields))[col("place")].alias("field_name"),
            col("found.path").alias("found_path"),
        )
        .agg(
            count("*").alias("record_count"),
            count_if(is_non_text(col("found"))).alias("non_text_count"),
        )
    )


@job
def index_mapping_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report type conflicts between schemas that would make a search cluster reject documents.

    A search index maps each field to a single type, inferred from the day's first document.
    """
    return find_mapping_conflicts(*read_stored_topic(spark, data_dir), settings)


def find_mapping_conflicts(
    frames: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Find paths with multiple JSON types on the same arrival date, and count frames per type.

    As in a search index, array elements are counted under the path of the array.
    """
    json_type = """
        CASE WHEN node.kind = 'label' OR node.value IN ('NaN', 'Infinity', '-Infinity') THEN 'text'
             WHEN node.kind IN ('integer', 'float') THEN 'number'
             ELSE node.kind END
    """
    distinct_field_types = f"""
        array_distinct(transform(
            filter(nodes, node -> node.kind != 'null'),
            node -> struct(node.plain_path AS field_path, {json_type} AS value_kind)))
    """
    return (
        decode(frames, registry, nodes=AS_NODES)
        .select(
            index_name("received_at", settings).alias("index_name"),
            "schema_id",
            inline(expr(distinct_field_types)),
        )
        .groupBy("index_name", "field_path", "value_kind")
        .agg(
            count("*").alias("record_count"),
            count_distinct("schema_id").alias("schema_count"),
        )
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY index_name, field_path) AS kind_count"
        )
        .where("kind_count > 1")
        .drop("kind_count")
    )
