"""Jobs that join events to their process's start events and report unmatched events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from eventloom.catalog import job
from eventloom.functions.text import lower_ascii, strip_whitespace
from eventloom.operators.envelopes import (
    RECORD_KEY,
    accepted,
    branches,
    keyed,
    is_start_event,
)
from eventloom.operators.pairs import delay_ms, pair_events, pair_key
from eventloom.operators.sequences import before, following, previous
from eventloom.operators.timelines import (
    NON_START_CONDITION,
    START_CONDITION,
    TimelineMarker,
    at,
    merge_event_windows,
    open_count,
    timeline,
    with_start_distance,
)
from eventloom.operators.writes import (
    NON_START_COLUMNS,
    START_COLUMNS,
    build_pair_writes,
    with_position_and_content,
)
from eventloom.settings import Settings
from eventloom.sources.datasets import read_events
from eventloom.workspace import materialize


@job
def interval_join_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Interval-join each non-start event to every start whose window contains it.

    The window is symmetric and inclusive, so ``delay_ms`` can be negative. IDs must match exactly,
    and arrival times are ignored.
    """
    starts, non_starts = branches(keyed(read_events(spark, data_dir, settings)))
    pairs = pair_events(non_starts, starts, settings.window_ms)
    return pairs.select(*pair_key(), delay_ms().alias("delay_ms"))


@job
def followup_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    archive: str = "nested_events",
) -> DataFrame:
    """Return the document written for each pair, including those that are later overwritten.

    Each document contains the non-start event and its raw timestamp string. The start contributes
    only the ID, so an event that matches two starts produces two identical documents.
    """
    starts, non_starts = branches(
        with_position_and_content(
            accepted(read_events(spark, data_dir, settings, archive))
        )
    )
    pairs = pair_events(
        non_starts.select(*NON_START_COLUMNS),
        starts.select(*START_COLUMNS),
        settings.window_ms,
    )
    return build_pair_writes(pairs).selectExpr(
        *RECORD_KEY,
        "start_partition",
        "start_offset",
        "doc_id",
        "latest_update_timestamp",
        "start_event_added",
        "related_events[0] AS event_json",
    )


@job
def nearest_start_per_event(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Assign each matched event to its nearest start, so restarts do not double-count it."""
    return find_nearest_starts(
        read_events(spark, data_dir, settings), settings.window_ms
    )


def find_nearest_starts(envelopes: DataFrame, window_ms: int) -> DataFrame:
    """Return each matched event with its nearest start and the number of candidate starts.

    Ties go to the first start in event order.
    """
    markers = {
        "opens": TimelineMarker(START_CONDITION, -window_ms),
        "start": TimelineMarker(START_CONDITION),
        "other": TimelineMarker(NON_START_CONDITION),
        "closes": TimelineMarker(START_CONDITION, window_ms),
    }
    # Negate the time so min() picks the latest preceding start, breaking ties by lowest record key.
    lookback_sort_key = struct((-col("event_ms")).alias("negated_ms"), *RECORD_KEY)
    nearest_start_expr = """
        if(ahead IS NULL OR event_ms + behind.negated_ms <= ahead.event_ms - event_ms,
           struct(-behind.negated_ms AS event_ms, behind.partition_no, behind.msg_offset),
           ahead) AS nearest
    """
    return (
        timeline(keyed(envelopes), markers)
        .running(
            candidate_count=open_count("opens", "closes"),
            behind=before("min", at("start", lookback_sort_key)),
            ahead=following(at("start", struct("event_ms", *RECORD_KEY))),
        )
        .rows.where("mark = 'other' AND candidate_count > 0")
        .selectExpr("*", nearest_start_expr)
        .selectExpr(
            *RECORD_KEY,
            "bpi_id",
            "nearest.partition_no AS start_partition",
            "nearest.msg_offset AS start_offset",
            "event_ms - nearest.event_ms AS delay_ms",
            "candidate_count",
        )
    )


@job
def orphan_events(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report events that were never indexed because no start matched, with the reason for each."""
    return find_orphans(read_events(spark, data_dir, settings), settings.window_ms)


def find_orphans(envelopes: DataFrame, window_ms: int) -> DataFrame:
    """Return unmatched events with a ``reason`` and the distance to the nearest start for their ID.

    The reason is ``no_id``, ``no_start``, or the event's position relative to its ID's starts:
    ``too_early``, ``too_late`` or ``between_starts``.
    """
    reason_expr = """
        CASE WHEN distance_ms IS NULL THEN 'no_start'
             WHEN previous_start_ms IS NULL THEN 'too_early'
             WHEN next_start_ms IS NULL THEN 'too_late'
             ELSE 'between_starts' END AS reason
    """
    unmatched_events = (
        with_start_distance(keyed(envelopes))
        .where(f"distance_ms IS NULL OR distance_ms > {window_ms}")
        .selectExpr(*RECORD_KEY, "bpi_id", reason_expr, "distance_ms")
    )
    null_id_events = envelopes.where("bpi_id IS NULL").selectExpr(
        *RECORD_KEY, "'no_id' AS reason"
    )
    return unmatched_events.unionByName(
        null_id_events.distinct(), allowMissingColumns=True
    )


@job
def start_window_summary(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarize each start's window to help find processes with unusually low or high activity."""
    return summarize_windows(read_events(spark, data_dir, settings), settings.window_ms)


def summarize_windows(envelopes: DataFrame, window_ms: int) -> DataFrame:
    """Return each start's before and after event counts, distinct name count and last event.

    Event counts are differences of a running count sampled at window open, at the start, and at
    window close. A name counts toward a start if the start falls within one of that name's merged
    event windows.
    """
    events = keyed(envelopes, "event_name")
    named_events = events.where("NOT is_start AND event_name IS NOT NULL")
    span_bounds = merge_event_windows(
        named_events, ["bpi_id", "event_name"], window_ms
    ).selectExpr(
        "bpi_id",
        "event_name",
        "stack(2, true, from_ms, false, to_ms) AS (span_opens, event_ms)",
    )
    markers = {
        "name_opens": TimelineMarker("span_opens"),
        "opens": TimelineMarker(START_CONDITION, -window_ms),
        "start": TimelineMarker(START_CONDITION),
        "other": TimelineMarker(NON_START_CONDITION),
        "closes": TimelineMarker(START_CONDITION, window_ms),
        "name_closes": TimelineMarker("NOT span_opens"),
    }
    events_and_bounds = events.unionByName(span_bounds, allowMissingColumns=True)
    return (
        timeline(events_and_bounds, markers, identity=[*RECORD_KEY, "event_name"])
        .running(
            others_so_far=before("sum", at("other", lit(1))),
            open_names=open_count("name_opens", "name_closes"),
            last_other=previous(at("other", struct("event_ms", "event_name"))),
        )
        .rows.where("is_start")
        .groupBy(*RECORD_KEY, "bpi_id", "event_ms")
        .agg(
            *(
                F.max(at(m, "others_so_far")).alias(f"at_{m}")
                for m in ("opens", "start", "closes")
            ),
            F.max(at("start", "open_names")).alias("name_count"),
            F.max(at("closes", "last_other")).alias("last_other"),
        )
        .withColumn("last_other", expr("if(at_closes > at_opens, last_other, NULL)"))
        .selectExpr(
            "partition_no AS start_partition",
            "msg_offset AS start_offset",
            "bpi_id",
            "timestamp_millis(event_ms) AS start_time",
            "at_start - at_opens AS before_count",
            "at_closes - at_start AS after_count",
            "name_count",
            "last_other.event_name AS last_event_name",
            "timestamp_millis(last_other.event_ms) AS last_event_time",
        )
    )


@job
def near_miss_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Identify producers whose inconsistently formatted names or IDs cause missed correlations."""
    return count_near_misses(read_events(spark, data_dir, settings), settings)


def count_near_misses(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Count records per producer that would be starts, or match one, only after normalization.

    Normalization trims whitespace from names and IDs, and lowercases ASCII letters in IDs.
    """
    normalized_id = lower_ascii(strip_whitespace("bpi_id"))
    is_normalized_start = is_start_event(
        strip_whitespace("event_name"), col("bpi_id"), settings.start_name
    )
    events = envelopes.withColumn("loose_start", is_normalized_start)
    base_counts = (
        events.select(
            *RECORD_KEY, "producer", expr("loose_start AND NOT is_start AS missed")
        )
        .distinct()
        .selectExpr(
            "producer", "1 AS records", "int(missed) AS starts", "0 AS followups"
        )
    )
    unmatched_events = materialize(
        with_start_distance(keyed(events, "producer", "loose_start"))
        .where(
            f"NOT loose_start AND (distance_ms IS NULL OR distance_ms > {settings.window_ms})"
        )
        .transform(keyed, "producer")
    )
    normalized_starts = keyed(
        events.withColumn("is_start", is_normalized_start), "producer"
    ).where("is_start")
    missed_followups = (
        with_start_distance(
            unmatched_events.unionByName(normalized_starts).withColumn(
                "bpi_id", normalized_id
            )
        )
        .where(f"distance_ms <= {settings.window_ms}")
        .selectExpr("producer", "0 AS records", "0 AS starts", "1 AS followups")
    )
    return (
        base_counts.unionByName(missed_followups)
        .groupBy("producer")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("starts").alias("missed_starts"),
            F.sum("followups").alias("missed_followups"),
        )
    )
