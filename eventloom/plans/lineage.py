"""Jobs that derive process lineage from the ids referenced in each event's ``refs``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_min,
    col,
    count,
    explode,
    expr,
    get,
    size,
    struct,
)

from eventloom.catalog import job
from eventloom.operators.envelopes import RECORD_KEY
from eventloom.operators.graphs import connected_components, find_roots
from eventloom.operators.skew import lookup_join
from eventloom.sources.datasets import read_dataset
from eventloom.workspace import materialize


@job
def ambiguous_process_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that reference multiple processes and may be assigned to the wrong one."""
    return find_ambiguous_events(read_dataset(spark, data_dir, "nested_events"))


def find_ambiguous_events(records: DataFrame) -> DataFrame:
    """Return records with multiple distinct process ids.

    An id lookup takes the first one. A record is ``misrouted`` if that differs from its ``self`` id.
    """
    candidate_ids = array_compact(array_append(_referenced_ids(), col("payload.bpiId")))
    return (
        records.select(
            *RECORD_KEY,
            get(candidate_ids, 0).alias("chosen_id"),
            size(array_distinct(candidate_ids)).cast("long").alias("id_count"),
            _first_id_of_kind("self").alias("self_id"),
        )
        .where("id_count > 1")
        .distinct()
        .withColumn("misrouted", expr("(self_id != chosen_id) IS TRUE"))
    )


@job
def linked_process_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group processes that are linked by event references, directly or transitively."""
    return find_process_groups(read_dataset(spark, data_dir, "nested_events"))


def find_process_groups(records: DataFrame) -> DataFrame:
    """Return each id in ``refs`` with the minimum id and the size of its connected component.

    Each id in an event gets an edge to that event's minimum id, which connects them all without
    generating every pair.
    """
    edges = materialize(
        records.select(
            array_min(_referenced_ids()).alias("neighbour"),
            _referenced_ids().alias("ids"),
        )
        .select(explode("ids").alias("node"), "neighbour")
        .distinct()
    )
    members = materialize(
        edges.selectExpr("node", "node AS leader")
        .unionByName(connected_components(edges))
        .groupBy(col("node").alias("bpi_id"))
        .agg(F.min("leader").alias("group_id"))
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, sizes, ["group_id"]).select(
        "bpi_id", "group_id", "group_size"
    )


@job
def process_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the parent, root and depth of each process in the process hierarchy."""
    return resolve_ancestry(read_dataset(spark, data_dir, "nested_events"))


def resolve_ancestry(records: DataFrame) -> DataFrame:
    """Return one ancestry row per id that is a record's ``self`` id or the parent of one.

    A process's parent is the first one it references, in event order. Root and depth are null if
    the parent chain contains a cycle.
    """
    nodes = materialize(
        records.select(
            _first_id_of_kind("self").alias("node"),
            _first_id_of_kind("parent").alias("parent"),
            struct("event_time", *RECORD_KEY).alias("position"),
        )
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("min_by(parent, if(parent IS NULL, NULL, position)) AS parent"))
    )
    parent_nodes = nodes.where("parent IS NOT NULL").selectExpr(
        "parent AS node", "NULL AS parent"
    )
    hierarchy = (
        nodes.unionByName(parent_nodes)
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    return hierarchy.join(find_roots(hierarchy), "node", "left").selectExpr(
        "node AS bpi_id", "parent AS parent_id", "root AS root_id", "depth"
    )


def _referenced_ids() -> Column:
    return expr("array_compact(coalesce(payload.refs.bpiId, array()))")


def _first_id_of_kind(kind: str) -> Column:
    matches = F.filter(
        "payload.refs", lambda ref: (ref["kind"] == kind) & ref["bpiId"].isNotNull()
    )
    return get(matches, 0)["bpiId"]
