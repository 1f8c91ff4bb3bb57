"""Interval join between a process's events and its start events."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, struct

from eventloom.functions.times import floor_div
from eventloom.operators.skew import lookup_join, many_to_many_join


def pair_events(events: DataFrame, starts: DataFrame, window_ms: int) -> DataFrame:
    """Join each event to every start with the same id at most ``window_ms`` before or after it.

    Both inputs need ``bpi_id`` and ``event_ms``. The result has ``bpi_id`` and the structs
    ``other`` and ``start``, which hold the remaining columns. Input rows are deduplicated.

    The join key includes a time bucket as wide as the full window. Each event falls in one bucket,
    and each start is replicated to the buckets its window overlaps (at most two). The cost thus
    scales with the number of pairs rather than the product of an id's events and starts. Skewed
    buckets are split further by salting.
    """
    return _join_within_window(
        events, starts, window_ms, partial(many_to_many_join, distinct=True)
    )


def pair_with_few_starts(
    events: DataFrame, starts: DataFrame, window_ms: int
) -> DataFrame:
    """Join like :func:`pair_events`, for starts already reduced to a few per id and day.

    Only the events need to be checked for hot keys. Duplicate rows produce duplicate pairs.
    """
    return _join_within_window(events, starts, window_ms, lookup_join)


def event_time_bucket(window_ms: int, offset_ms: int = 0) -> Column:
    """Return the bucket index of ``event_ms + offset_ms``. A bucket is one full window wide."""
    return floor_div(col("event_ms") + offset_ms, 2 * window_ms + 1)


def start_time_buckets(window_ms: int) -> Column:
    """Return the one or two buckets that overlap the window around ``event_ms``."""
    buckets = (
        event_time_bucket(window_ms, offset_ms) for offset_ms in (-window_ms, window_ms)
    )
    return array_distinct(array(*buckets))


def delay_ms() -> Column:
    """Return the delay from a pair's start to its other event; negative if the start is later."""
    return expr("other.event_ms - start.event_ms")


def pair_key() -> list[Column]:
    """Return the columns that identify both records of a pair and their process."""
    return [
        col("other.partition_no"),
        col("other.msg_offset"),
        col("start.partition_no").alias("start_partition"),
        col("start.msg_offset").alias("start_offset"),
        col("bpi_id"),
    ]


def to_role_struct(events: DataFrame, role: str) -> Column:
    """Pack all columns except the process id into a struct named after its ``role`` in a pair."""
    return struct(*(name for name in events.columns if name != "bpi_id")).alias(role)


def _join_within_window(
    events: DataFrame,
    starts: DataFrame,
    window_ms: int,
    join_func: Callable[..., DataFrame],
) -> DataFrame:
    candidates = join_func(
        _prepare_join_side(events, "other", event_time_bucket(window_ms)),
        _prepare_join_side(starts, "start", explode(start_time_buckets(window_ms))),
        ["bpi_id", "slot"],
    )
    return candidates.where(F.abs(delay_ms()) <= window_ms).drop("slot")


def _prepare_join_side(events: DataFrame, role: str, bucket: Column) -> DataFrame:
    keyed_df = events.where("bpi_id IS NOT NULL")
    return keyed_df.select("bpi_id", bucket.alias("slot"), to_role_struct(events, role))
