"""Streaming traffic metrics and process statuses, upserted into keyed tables."""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventloom.catalog import job
from eventloom.functions.times import to_local_date, format_duration, ms_between
from eventloom.operators.envelopes import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    RECORD_KEY,
    arrived_on_time,
    flat_envelopes,
    keyed,
    is_start_event,
)
from eventloom.operators.latest import last_per_key
from eventloom.plans.processes import TERMINAL_EVENT_STATUSES
from eventloom.settings import Settings
from eventloom.sinks.table import BatchId, Table
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset, stream_dataset
from eventloom.sources.replay import replay
from eventloom.streaming.arrival import with_arrival_watermark
from eventloom.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    add_batch,
    run_replay,
    for_each_batch,
    upsert_stream_to_table,
)

# This many counters per top-k id keep the count error below a tenth of the requested share.
_COUNTERS_PER_ID = 31


def compute_branch_rates(
    records: DataFrame, settings: Settings, length: timedelta, slide: timedelta
) -> DataFrame:
    """Count rows by branch per producer and sliding arrival window. Duplicates count as load."""
    window = F.window("received_at", format_duration(length), format_duration(slide))
    is_start = is_start_event(col("event_name"), col("bpi_id"), settings.start_name)
    return (
        with_arrival_watermark(records.withColumn("is_start", is_start))
        .groupBy(window, "producer")
        .agg(
            expr("count_if(is_start) AS start_count"),
            expr("count_if(NOT is_start) AS other_count"),
            expr("count_if(bpi_id IS NULL) AS no_id_count"),
            count_if(~arrived_on_time(settings)).alias("late_count"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def arrival_delays(records: DataFrame) -> DataFrame:
    """Estimate event-to-arrival delay percentiles per producer and day, using a quantile sketch."""
    delay = ms_between("event_time", "received_at")
    return (
        with_arrival_watermark(records)
        .groupBy(F.window("received_at", "1 day"), "producer")
        .agg(
            count("*").alias("row_count"),
            F.max(delay).alias("max_ms"),
            percentile_approx(delay, [0.5, 0.95, 0.99], accuracy=10_000).alias("ms"),
        )
        .select(
            "producer",
            to_local_date("window.start").alias("arrival_day"),
            "row_count",
            "max_ms",
            *(
                col("ms")[i].alias(name)
                for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ),
        )
    )


def frequent_ids(records: DataFrame, share: float) -> DataFrame:
    """Estimate each day's top-k ids, with k 1.5x the number that could have ``share`` of its rows."""
    top_k = math.ceil(1.5 / share)
    return (
        with_arrival_watermark(records.where("bpi_id IS NOT NULL"))
        .groupBy(F.window("received_at", "1 day"))
        .agg(
            count("*").alias("day_rows"),
            expr(
                f"approx_top_k(bpi_id, {top_k}, {top_k * _COUNTERS_PER_ID}) AS frequent"
            ),
        )
        .select(
            to_local_date("window.start").alias("arrival_day"), "day_rows", "frequent"
        )
    )


@job
def branch_rates_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    length: timedelta = timedelta(minutes=40),
    slide: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count start, non-start, null-id and late rows per producer and window for a load dashboard."""
    traffic_df = _read_traffic(
        spark, data_dir, "event_time", "producer", "event_name", "bpi_id"
    )
    return _replay_aggregation(
        traffic_df,
        lambda records: compute_branch_rates(records, settings, length, slide),
        ["window_start", "producer"],
        Target(spark, target),
        settings,
    )


@job
def approx_arrival_delay_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Monitor each producer's daily delivery delay, which the ``lateness`` setting must cover."""
    traffic_df = _read_traffic(spark, data_dir, "event_time", "producer")
    key_columns = ["producer", "arrival_day"]
    return _replay_aggregation(
        traffic_df, arrival_delays, key_columns, Target(spark, target), settings
    )


@job
def approx_heavy_ids_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    share: float = 0.015,
) -> DataFrame:
    """Find hot ids with at least ``share`` of a day's rows, as candidates for more salt buckets.

    The sketch size depends only on ``share``, not on the number of distinct ids.
    """
    traffic_df = _read_traffic(spark, data_dir, "bpi_id")
    aggregate = partial(frequent_ids, share=share)
    return (
        _replay_aggregation(
            traffic_df, aggregate, ["arrival_day"], Target(spark, target), settings
        )
        .selectExpr(
            "arrival_day", "day_rows", "inline(frequent) AS (bpi_id, estimated_rows)"
        )
        .where(col("estimated_rows") >= share * col("day_rows"))
        .select("arrival_day", "bpi_id", "day_rows", "estimated_rows")
    )


def get_status_table(spark: SparkSession, path: str) -> Table:
    """Return the process status table, which merges per-batch summaries in any order."""
    return Table(spark, path, merge=_combine_statuses)


def start_status_updates(
    envelopes: DataFrame,
    status_table: Table,
    checkpoint: str,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed processes into a table from :func:`get_status_table`."""
    state = when(col("is_start"), "running")
    for event_name, terminal_status in TERMINAL_EVENT_STATUSES.items():
        state = state.when(col("event_name") == event_name, terminal_status)
    state_change = struct(*EVENT_ORDER, state.alias("state"))
    records = keyed(envelopes, "event_name").dropDuplicates(list(RECORD_KEY))
    status_updates = records.select(
        "bpi_id",
        lit(1).cast("long").alias("event_count"),
        expr("if(is_start, event_ms, NULL) AS first_start_ms"),
        struct(*EVENT_ORDER, "event_name").alias("last_event"),
        when(state.isNotNull(), state_change).alias("last_change"),
    )
    status_table.declare(status_updates.schema)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        add_batch(status_table, _combine_statuses(batch_df), batch_id)

    return for_each_batch(status_updates, process_batch, checkpoint, trigger)


@job
def process_status_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Track each process's current status: running, completed, failed, cancelled or unknown.

    The latest start or terminal event by event time sets the status, so late data cannot revert it.
    """
    output = Target(spark, target)
    status_table = get_status_table(spark, output.path("statuses"))
    events = flat_envelopes(stream_dataset(spark, data_dir, "flat_events"), settings)
    start_status_updates(
        events, status_table, output.checkpoint(settings)
    ).awaitTermination()
    return status_table.read().selectExpr(
        "bpi_id",
        "coalesce(last_change.state, 'unknown') AS process_state",
        "event_count",
        "timestamp_millis(first_start_ms) AS first_start_time",
        "timestamp_millis(last_event.event_ms) AS last_event_time",
        "last_event.event_name AS last_event_name",
    )


def _combine_statuses(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("bpi_id").agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_start_ms").alias("first_start_ms"),
        F.max("last_event").alias("last_event"),
        F.max("last_change").alias("last_change"),
    )


def _read_traffic(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_dataset(spark, data_dir, "flat_events").select(*ARRIVAL_ORDER, *columns)


def _replay_aggregation(
    source_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    key_columns: Sequence[str],
    target: Target,
    settings: Settings,
) -> DataFrame:
    """Replay rows through a streaming aggregation into the ``metrics`` table and read it back."""
    metrics_table = Table(
        target.spark,
        target.path("metrics"),
        merge=lambda df: last_per_key(df, key_columns, ["commit"]),
    )
    replay_source = replay(source_df, ARRIVAL_ORDER, target.path("replay"))
    updates = aggregate(replay_source.stream)
    run_replay(
        replay_source,
        upsert_stream_to_table(
            updates, metrics_table, target.checkpoint(settings), IMMEDIATE_TRIGGER
        ),
    )
    return metrics_table.read()
