"""Sweep-line algorithms that compute statistics on event pairs without joining the events.

Joining many starts and many events of one id within a window produces their Cartesian product.
Counts, nearest neighbours, minima and maxima do not need that join. Instead, each event emits
markers on its id's timeline, such as the bounds of a start's window, and the results are computed
in one ordered pass.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from eventloom.functions.times import DAY_MS, MINUTE_MS, floor_div
from eventloom.operators.envelopes import RECORD_KEY
from eventloom.operators.pairs import event_time_bucket
from eventloom.operators.sequences import (
    RunningAggregate,
    Sequences,
    after,
    before,
    following,
    previous,
)

START_CONDITION = "is_start"
NON_START_CONDITION = "NOT is_start"


class TimelineMarker(NamedTuple):
    """A marker emitted at ``event_ms + shift_ms`` for each event matching the SQL ``condition``."""

    condition: str
    shift_ms: int = 0


def timeline(
    events: DataFrame,
    markers: Mapping[str, TimelineMarker],
    keys: Sequence[str] = ("bpi_id",),
    identity: Sequence[str] = RECORD_KEY,
) -> Sequences:
    """Build each key's time-ordered markers, deduplicating events on time and ``identity``.

    Each row holds the source event, with the marker name in the ``mark`` column. Ties in time are
    broken by the order of ``markers``, which determines whether bounds are inclusive.
    """
    rank_exprs = ", ".join(
        f"if({marker.condition}, {rank}, NULL)"
        for rank, marker in enumerate(markers.values())
    )
    names = ", ".join(f"'{name}'" for name in markers)
    offsets = ", ".join(f"{marker.shift_ms}L" for marker in markers.values())
    markers_df = (
        events.selectExpr("*", f"explode(array({rank_exprs})) AS mark_rank")
        .where("mark_rank IS NOT NULL")
        .selectExpr(
            "*",
            f"array({names})[mark_rank] AS mark",
            f"event_ms + array({offsets})[mark_rank] AS mark_ms",
        )
    )
    return Sequences.of(
        markers_df, keys, ["mark_ms", "mark_rank", *identity], distinct=True
    )


def at(marker_name: str, value: Column | str) -> Column:
    """Return ``value`` for rows of the given marker, and null otherwise."""
    return when(
        col("mark") == marker_name, col(value) if isinstance(value, str) else value
    )


def open_count(
    open_marker: str, close_marker: str, condition: str = "true"
) -> RunningAggregate:
    """Define a running count of the intervals that have opened but not yet closed.

    Only intervals of events matching the SQL ``condition`` are counted.
    """
    delta_expr = (
        f"CASE mark WHEN '{open_marker}' THEN 1 WHEN '{close_marker}' THEN -1 END"
    )
    return before("sum", expr(f"if({condition}, {delta_expr}, NULL)"))


def with_open_starts(
    events: DataFrame, window_ms: int, **aggregates: RunningAggregate
) -> Sequences:
    """Order each id's events and add ``open_starts``, the number of starts within ``window_ms``.

    Additional running ``aggregates`` are computed in the same pass. They can refer to the events
    through the ``event`` marker.
    """
    markers = {
        "opens": TimelineMarker(START_CONDITION, -window_ms),
        "event": TimelineMarker("true"),
        "closes": TimelineMarker(START_CONDITION, window_ms),
    }
    sequences = timeline(events, markers).running(
        open_starts=open_count("opens", "closes"), **aggregates
    )
    return sequences.where("mark = 'event'")


def with_pair_counts(events: DataFrame, window_ms: int) -> DataFrame:
    """Add ``pair_count``: the number of starts that an event pairs with, or 0 for a start event."""
    counts_df = with_open_starts(events, window_ms).rows
    return counts_df.selectExpr(
        *events.columns, "if(is_start, 0, open_starts) AS pair_count"
    )


def with_start_distance(events: DataFrame) -> DataFrame:
    """Return non-start events with the previous and next start of the same id, at any distance.

    Adds ``previous_start_ms``, ``next_start_ms`` and ``distance_ms``, the time to the nearer one.
    """
    start_ms = at("start", "event_ms")
    sequences = timeline(
        events,
        {
            "start": TimelineMarker(START_CONDITION),
            "other": TimelineMarker(NON_START_CONDITION),
        },
    ).running(previous_start_ms=previous(start_ms), next_start_ms=following(start_ms))
    return sequences.rows.where("mark = 'other'").select(
        *events.columns,
        "previous_start_ms",
        "next_start_ms",
        expr(
            "least(event_ms - previous_start_ms, next_start_ms - event_ms) AS distance_ms"
        ),
    )


def with_min_paired_start(events: DataFrame, value: str, window_ms: int) -> DataFrame:
    """Return non-start events with the minimum ``value`` among the starts they pair with.

    Time is divided into buckets as wide as the full window, so each window covers a suffix of one
    bucket and a prefix of the next. Sorting both buckets together by offset within the bucket
    reduces this to a running minimum in each direction. The result is added as ``least_start``,
    which is null for unmatched events.
    """
    bucket_ms = 2 * window_ms + 1
    anchor_ms = expr(f"if(is_start, event_ms, event_ms - {window_ms})")
    bucketed_df = (
        events.selectExpr(
            "*", "explode(if(is_start, array(0, 1), array(0))) AS slots_ahead"
        )
        .withColumn("slot", floor_div(anchor_ms, bucket_ms) - col("slots_ahead"))
        .withColumn("phase", pmod(anchor_ms, bucket_ms))
    )
    sequences = Sequences.of(
        bucketed_df,
        ["bpi_id", "slot"],
        ["phase", "is_start", *RECORD_KEY],
        distinct=True,
    ).running(
        in_own_slot=after(
            "min", expr(f"if(is_start AND slots_ahead = 0, {value}, NULL)")
        ),
        in_next_slot=before("min", expr(f"if(slots_ahead = 1, {value}, NULL)")),
    )
    min_value = least("in_own_slot", "in_next_slot").alias("least_start")
    return sequences.rows.where(NON_START_CONDITION).select(*events.columns, min_value)


def merge_event_windows(
    events: DataFrame, keys: Sequence[str], window_ms: int
) -> DataFrame:
    """Return non-overlapping intervals covering all times within ``window_ms`` of a key's events.

    The result has ``keys`` and the inclusive bounds ``from_ms`` and ``to_ms``. Events in the same
    time bucket form one contiguous interval, so each key is aggregated to one row per bucket before
    sorting.
    """
    buckets_df = events.groupBy(*keys, event_time_bucket(window_ms).alias("slot")).agg(
        (F.min("event_ms") - window_ms).alias("from_ms"),
        (F.max("event_ms") + window_ms).alias("to_ms"),
    )
    first_uncovered_ms = (
        lag("to_ms").over(Window.partitionBy(*keys).orderBy("slot")) + 1
    )
    return buckets_df.select(
        *keys, greatest("from_ms", first_uncovered_ms).alias("from_ms"), "to_ms"
    )


def count_spans_per_minute(**spans: DataFrame) -> DataFrame:
    """Count the active spans of each kind at every minute boundary ``at_time`` covered by a span.

    Each argument has the inclusive bounds ``from_ms`` and ``to_ms``, and its keyword names a count
    column. A span contributes +1 at its first minute and -1 after its last. Spans are split at
    midnight, so each day's running total can be computed independently.
    """
    minutes_per_day = DAY_MS // MINUTE_MS
    first_minute = floor_div(col("from_ms") + (MINUTE_MS - 1), MINUTE_MS).alias("first")
    last_minute = floor_div(col("to_ms"), MINUTE_MS).alias("last")
    span_dfs = (
        rows.select(lit(kind).alias("kind"), first_minute, last_minute)
        for kind, rows in spans.items()
    )
    days = sequence(
        floor_div(col("first"), minutes_per_day),
        floor_div(col("last"), minutes_per_day),
    )
    deltas_expr = f"""
        stack(2, greatest(first, day * {minutes_per_day}), 1,
                 least(last + 1, (day + 1) * {minutes_per_day}), -1) AS (minute, change)
    """
    daily_window = "OVER (PARTITION BY day ORDER BY minute)"
    return (
        reduce(DataFrame.union, span_dfs)
        .where("first <= last")
        .withColumn("day", explode(days))
        .selectExpr("day", "kind", deltas_expr)
        .groupBy("day", "minute")
        .agg(
            *(expr(f"sum(if(kind = '{kind}', change, 0)) AS {kind}") for kind in spans)
        )
        .selectExpr(
            f"sequence(minute, lead(minute) {daily_window} - 1) AS steady_minutes",
            *(f"sum({kind}) {daily_window} AS {kind}" for kind in spans),
        )
        .where(" OR ".join(f"{kind} > 0" for kind in spans))
        .selectExpr("explode(steady_minutes) AS minute", *spans)
        .selectExpr(f"timestamp_millis(minute * {MINUTE_MS}) AS at_time", *spans)
    )
