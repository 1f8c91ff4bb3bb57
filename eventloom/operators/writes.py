"""Build document writes from events and define their ordering.

Each start event writes a document containing that event. Each pair writes a document containing its
non-start event. The *trigger* of a write is the start event, or the later record of the pair.
Writes are ordered by trigger. For the same trigger, the start write comes first, followed by pair
writes ordered by their earlier record. As a result, an event that precedes its start overwrites the
start's document.

Records are ordered by ``event_time`` in a replay, or by ``received_at`` to match a live consumer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, struct
from pyspark.sql.types import StructType

from eventloom.functions.nested import json_form
from eventloom.functions.times import to_local_date
from eventloom.operators.envelopes import RECORD_KEY, arrived_on_time, branches, keyed
from eventloom.operators.latest import last_per_key
from eventloom.operators.pairs import to_role_struct, pair_events, pair_with_few_starts
from eventloom.operators.sieve import fetch_few
from eventloom.operators.timelines import with_min_paired_start
from eventloom.settings import Settings

DOCUMENT_KEY = ("index_name", "doc_id")

# Columns required on each side of the join. A follow-up document only takes the id from its start.
START_COLUMNS = ("bpi_id", "event_ms", "position")
NON_START_COLUMNS = (*START_COLUMNS, "payload_timestamp", "content")


def index_name(timestamp: Column | str, settings: Settings) -> Column:
    """Return the daily index name for ``timestamp``: the prefix and date, with no separator."""
    day = to_local_date(timestamp, settings.time_zone).cast("string")
    return concat(lit(settings.index_prefix), day)


def routed(documents: DataFrame, settings: Settings) -> DataFrame:
    """Add an ``index_name`` column derived from each document's ``written_at``."""
    return documents.withColumn("index_name", index_name("written_at", settings))


def with_position_and_content(
    envelopes: DataFrame, time_col: str = "event_time", typed: bool = False
) -> DataFrame:
    """Add ``position``, a unique record sort key based on ``time_col``, and ``content``.

    The content is the event JSON, falling back to the raw frame. With ``typed``, the payload is
    used if that column exists and :func:`get_latest_writes` serializes it later. This avoids
    serializing events that get overwritten.
    """
    source = col("source_table") if "source_table" in envelopes.columns else lit("")
    position = struct(
        col(time_col).alias("time"), source.alias("source_table"), *RECORD_KEY
    )
    candidate_cols = ["payload"] * typed + ["event_json", "msg_value"]
    content_col = next(name for name in candidate_cols if name in envelopes.columns)
    return envelopes.withColumns({"position": position, "content": col(content_col)})


def without_content(envelopes: DataFrame) -> DataFrame:
    """Strip event content so that jobs needing only write times and routing avoid reading it."""
    return envelopes.drop("payload").withColumn("event_json", lit(None).cast("string"))


def with_content(documents: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Join events and timestamps back onto documents built using :func:`without_content`."""
    events = envelopes.selectExpr(
        "bpi_id AS doc_id", *RECORD_KEY, "payload_timestamp", "event_json"
    )
    content_cols = {
        "latest_update_timestamp": expr(
            "if(write_kind = 'start', NULL, payload_timestamp)"
        ),
        "related_events": array("event_json"),
    }
    enriched = fetch_few(documents, events, ["doc_id", *RECORD_KEY]).withColumns(
        content_cols
    )
    return enriched.select(*documents.columns)


def build_pair_writes(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one document write per pair, taking ``group_cols`` from the start event.

    A start paired with itself represents the write for the start event.
    """
    is_self_pair = "other.position = start.position"
    trigger = "greatest(other.position, start.position)"
    earlier = f"if({is_self_pair}, NULL, least(other.position, start.position))"
    return pairs.selectExpr(
        *(f"start.{name}" for name in group_cols),
        "bpi_id AS doc_id",
        f"{trigger}.time AS written_at",
        f"if({is_self_pair}, NULL, other.payload_timestamp) AS latest_update_timestamp",
        "false AS start_event_added",
        "array(other.content) AS related_events",
        f"if({is_self_pair}, 'start', 'followup') AS write_kind",
        "other.position.source_table",
        "other.position.partition_no",
        "other.position.msg_offset",
        "start.position.partition_no AS start_partition",
        "start.position.msg_offset AS start_offset",
        f"named_struct('trigger', {trigger}, 'earlier', {earlier}) AS write_order",
    )


def start_writes(starts: DataFrame) -> DataFrame:
    """Build one write per start event, without waiting for a match. Requires ``position``."""
    other_struct = to_role_struct(starts.select(*NON_START_COLUMNS), "other")
    return build_pair_writes(
        starts.select("bpi_id", other_struct, struct("position").alias("start"))
    )


def route_writes(writes: DataFrame, settings: Settings) -> DataFrame:
    """Assign each write to its index, and flag start writes if ``settings.flag_starts`` is set."""
    if settings.flag_starts:
        writes = writes.withColumn("start_event_added", expr("write_kind = 'start'"))
    return routed(writes, settings)


def build_all_writes(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Return all writes based on event time, unsorted. Duplicate input rows count once."""
    starts, non_starts = branches(with_position_and_content(envelopes))
    pairs = pair_events(
        non_starts.select(*NON_START_COLUMNS),
        starts.select(*START_COLUMNS),
        settings.window_ms,
    )
    return route_writes(
        start_writes(starts).distinct().union(build_pair_writes(pairs)), settings
    )


def get_latest_writes(writes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate routed ``writes``, keeping the latest document per index and id."""
    documents = last_per_key(writes, [*group_cols, *DOCUMENT_KEY], ["write_order"])
    content_type = writes.schema["related_events"].dataType.elementType
    if not isinstance(content_type, StructType):
        return documents
    event_json = json_form(col("related_events")[0], content_type)
    return documents.withColumn("related_events", array(event_json))


def get_last_daily_starts(
    starts: DataFrame, time_zone: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the last start event per id and day, ordered by ``position``."""
    starts_with_day = starts.withColumn(
        "day", to_local_date("position.time", time_zone)
    )
    return last_per_key(
        starts_with_day, [*group_cols, "bpi_id", "day"], ["position"]
    ).drop("day")


def build_final_documents(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Return the final state of the daily indexes, with writes applied in event-time order.

    An event that pairs with an earlier start also pairs with every start between the two. A day's
    last write therefore always involves the last start of some day, so only those are joined.
    Each event then matches one or two starts, however often its process restarts.
    """
    events = with_position_and_content(envelopes, typed=True)
    last_starts = get_last_daily_starts(
        events.where("is_start").select(*START_COLUMNS), settings.time_zone
    )
    # Keep starts on both sides of the join so they match themselves and content is read only once.
    all_events = events.select(*NON_START_COLUMNS, "is_start")
    pairs = pair_with_few_starts(all_events, last_starts, settings.window_ms)
    writes = build_pair_writes(
        pairs.where("NOT other.is_start OR other.position = start.position")
    )
    return get_latest_writes(route_writes(writes, settings))


def live_documents(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Return the final index state of a live run, in arrival order and with late records unpaired.

    A day's last write is triggered either by its last start, or by an event that arrived after one
    of its starts. In the second case, each event only needs its earliest-arriving matching start.
    """
    events = keyed(
        with_position_and_content(envelopes, "received_at"),
        "position",
        "payload_timestamp",
        "content",
        arrived_on_time(settings).alias("on_time"),
    )
    starts = events.where("is_start")
    last_starts = get_last_daily_starts(
        starts.select(*START_COLUMNS, "on_time"), settings.time_zone
    )
    on_time_events = events.where("on_time")
    last_start_pairs = pair_with_few_starts(
        on_time_events.where("NOT is_start").select(*NON_START_COLUMNS),
        last_starts.where("on_time").select(*START_COLUMNS),
        settings.window_ms,
    )
    first_start_pairs = (
        with_min_paired_start(on_time_events, "position", settings.window_ms)
        .where("least_start < position")
        .select(
            "bpi_id",
            to_role_struct(on_time_events, "other"),
            struct(col("least_start").alias("position")).alias("start"),
        )
    )
    writes = (
        start_writes(starts)
        .union(build_pair_writes(last_start_pairs))
        .union(build_pair_writes(first_start_pairs))
    )
    return get_latest_writes(route_writes(writes, settings))
