"""Watermarks for streams that measure lateness against consumer arrival time, ``received_at``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from eventloom.functions.times import format_duration
from eventloom.settings import Settings
from eventloom.streaming.runtime import WATERMARK_MARGIN


def with_event_watermark(events: DataFrame, settings: Settings) -> DataFrame:
    """Watermark ``event_time``. Pass the query's result to :func:`bound_watermark_by_arrival`."""
    return events.withWatermark(
        "event_time", format_duration(settings.lateness + WATERMARK_MARGIN)
    )


def with_arrival_watermark(events: DataFrame) -> DataFrame:
    """Watermark ``received_at``, which never decreases."""
    return events.withWatermark("received_at", format_duration(WATERMARK_MARGIN))


def bound_watermark_by_arrival(
    result_df: DataFrame,
    events: DataFrame,
    settings: Settings,
    from_starts: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Keep the watermark behind arrival time so that on-time records are never dropped.

    A watermark tracks the maximum event time, so one producer with a fast clock would make all
    other producers' events late. A query with multiple watermarks uses the minimum, so this adds a
    branch that is watermarked on arrival time and emits no rows.

    Each branch scans the input. To reuse that scan, pass ``from_starts``: it receives the start
    events with their arrival time as ``event_time``, and its output is unioned with the result.
    """
    arrivals = events.withColumn("event_time", col("received_at"))
    # Always false but not constant-foldable, so every row still reaches the watermark operator.
    always_false = spark_partition_id() < 0
    if from_starts:
        start_events = with_event_watermark(arrivals, settings).where(
            col("is_start") | always_false
        )
        return result_df.union(from_starts(start_events))
    empty_df = with_event_watermark(arrivals.select("event_time"), settings).where(
        always_false
    )
    return result_df.union(
        empty_df.select(*(lit(None).cast(c.dataType) for c in result_df.schema))
    )
