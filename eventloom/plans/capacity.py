"""Capacity planning metrics: window lengths, hot keys, open windows and process cardinality."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from eventloom.catalog import job
from eventloom.functions.times import MINUTE_MS, to_local_date, ms_between
from eventloom.operators.envelopes import RECORD_KEY, arrived_on_time, branches, keyed
from eventloom.operators.pairs import delay_ms, pair_events
from eventloom.operators.sequences import following, previous
from eventloom.operators.timelines import (
    START_CONDITION,
    TimelineMarker,
    merge_event_windows,
    open_count,
    count_spans_per_minute,
    timeline,
    with_open_starts,
    with_pair_counts,
)
from eventloom.settings import Settings
from eventloom.sinks.target import Target
from eventloom.sources.datasets import (
    ARCHIVES,
    union_sources,
    read_dataset,
    read_events,
)
from eventloom.workspace import materialize

# Log2 of the sketch size. Gives a standard error of about 0.4%.
_SKETCH_BITS = 16


@job
def join_window_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    window_minutes: Sequence[int] = (1, 5, 10, 20, 40, 80, 160),
) -> DataFrame:
    """Compare match counts and write volume across join window lengths.

    Run this before changing a deployment's window.
    """
    return compare_windows(read_events(spark, data_dir, settings), window_minutes)


def compare_windows(envelopes: DataFrame, window_minutes: Sequence[int]) -> DataFrame:
    """Count pairs, matched, multi-matched and unmatched events, and unmatched starts per window.

    Events without an id are excluded. All window lengths are evaluated in a single pass, without
    materializing pairs.
    """
    markers = {
        **{
            f"opens_{m}": TimelineMarker(START_CONDITION, -m * MINUTE_MS)
            for m in window_minutes
        },
        "event": TimelineMarker("true"),
        **{
            f"closes_{m}": TimelineMarker(START_CONDITION, m * MINUTE_MS)
            for m in window_minutes
        },
    }
    non_start_ms = expr("if(is_start, NULL, event_ms)")
    metrics = [expr(f"""struct(
            {m} AS window_minutes,
            coalesce(sum(if(is_start, 0, starts_{m})), 0) AS pair_count,
            count_if(NOT is_start AND starts_{m} >= 1) AS matched_others,
            count_if(NOT is_start AND starts_{m} >= 2) AS multi_matched_others,
            count_if(NOT is_start AND starts_{m} = 0) AS unmatched_others,
            count_if(is_start AND (distance_ms <= {m * MINUTE_MS}) IS NOT TRUE) AS lone_starts)
        """) for m in window_minutes]
    return (
        timeline(keyed(envelopes), markers)
        .running(
            previous_ms=previous(non_start_ms),
            next_ms=following(non_start_ms),
            **{
                f"starts_{m}": open_count(f"opens_{m}", f"closes_{m}")
                for m in window_minutes
            },
        )
        .rows.where("mark = 'event'")
        .withColumn(
            "distance_ms", expr("least(event_ms - previous_ms, next_ms - event_ms)")
        )
        .agg(array(*metrics).alias("figures"))
        .select(inline("figures"))
    )


@job
def lateness_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    lateness_minutes: Sequence[int] = (1, 10, 40, 160, 1440),
) -> DataFrame:
    """Compare how many pairs a live run would drop at different ``lateness`` thresholds."""
    events = read_events(spark, data_dir, settings)
    return compare_lateness(events, settings.window_ms, lateness_minutes)


def compare_lateness(
    envelopes: DataFrame, window_ms: int, lateness_minutes: Sequence[int]
) -> DataFrame:
    """Count late records with an id, retained pairs and dropped pairs per lateness threshold.

    All thresholds are evaluated in a single pass, without materializing pairs.
    """
    events = keyed(envelopes, ms_between("event_time", "received_at").alias("delay_ms"))
    is_on_time = {m: f"delay_ms <= {m * MINUTE_MS}" for m in lateness_minutes}
    retained_pairs = {
        m: f"if(NOT is_start AND {is_on_time[m]}, starts_{m}, 0)"
        for m in lateness_minutes
    }
    metrics = [expr(f"""struct(
            {m} AS lateness_minutes,
            count_if(NOT {is_on_time[m]}) AS late_records,
            coalesce(sum({retained_pairs[m]}), 0) AS kept_pairs,
            coalesce(sum(if(is_start, 0, open_starts) - {retained_pairs[m]}), 0) AS lost_pairs)
        """) for m in lateness_minutes]
    on_time_start_counts = {
        f"starts_{m}": open_count("opens", "closes", is_on_time[m])
        for m in lateness_minutes
    }
    events_with_counts = with_open_starts(
        events, window_ms, **on_time_start_counts
    ).rows
    return events_with_counts.agg(array(*metrics).alias("figures")).select(
        inline("figures")
    )


@job
def hot_process_ids(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), top: int = 100
) -> DataFrame:
    """List the ids with the most index writes, to investigate them or raise their parallelism."""
    return find_hottest_ids(
        read_events(spark, data_dir, settings), settings.window_ms, top
    )


def find_hottest_ids(envelopes: DataFrame, window_ms: int, top: int) -> DataFrame:
    """Return the ``top`` ids by write count (starts plus pairs).

    Ties are broken by record count descending, then by id ascending.
    """
    count_cols = ["record_count", "start_count", "pair_count", "write_count"]
    rank_order = "write_count DESC, record_count DESC, bpi_id"
    return (
        with_pair_counts(keyed(envelopes), window_ms)
        .groupBy("bpi_id")
        .agg(
            count("*").alias("record_count"),
            count_if("is_start").alias("start_count"),
            F.sum("pair_count").alias("pair_count"),
        )
        .withColumn("write_count", expr("start_count + pair_count"))
        .orderBy(desc("write_count"), desc("record_count"), "bpi_id")
        .limit(top)
        .selectExpr(
            "bpi_id",
            f"row_number() OVER (ORDER BY {rank_order}) AS rank_no",
            *count_cols,
        )
    )


@job
def open_windows_per_minute(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count in-flight processes per minute to identify peak hours."""
    return count_open_windows(
        read_events(spark, data_dir, settings), settings.window_ms
    )


def count_open_windows(envelopes: DataFrame, window_ms: int) -> DataFrame:
    """Count open start windows and their distinct ids at each minute boundary inside a window."""
    starts = keyed(envelopes).where("is_start").distinct()
    window_bounds = [
        f"event_ms - {window_ms} AS from_ms",
        f"event_ms + {window_ms} AS to_ms",
    ]
    return count_spans_per_minute(
        open_starts=starts.selectExpr(*window_bounds),
        open_processes=merge_event_windows(starts, ["bpi_id"], window_ms),
    )


@job
def join_state_per_minute(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate the records in streaming join state under the given settings, for disk sizing."""
    return count_buffered_records(read_events(spark, data_dir, settings), settings)


def count_buffered_records(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Count the start and non-start events buffered in join state at each minute boundary.

    A record is buffered from its arrival until the end of its window plus the allowed lateness.
    """
    spans = (
        keyed(envelopes.where(arrived_on_time(settings)), "received_at")
        .distinct()
        .selectExpr(
            "is_start",
            "unix_millis(received_at) AS from_ms",
            f"event_ms + {settings.window_ms + settings.lateness_ms} AS to_ms",
        )
    )
    starts, non_starts = branches(spans)
    return count_spans_per_minute(held_starts=starts, held_others=non_starts)


@job
def approx_distinct_processes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct process ids per day and per week, for index sizing.

    The ``daily_sketches`` table stores one small sketch per day. Use ``hll_union_agg`` on it to
    estimate any date range without rescanning the events.
    """
    sketches = daily_sketches(read_dataset(spark, data_dir, "flat_events"))
    return estimate_weekly_ids(
        Target(spark, target).publish("daily_sketches", sketches)
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of process ids per UTC ``day`` of event time."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("bpi_id"), _SKETCH_BITS).alias("sketch")
    day = to_local_date("event_time").alias("day")
    return events.where("bpi_id IS NOT NULL").groupBy(day).agg(sketch)


def estimate_weekly_ids(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct ids for each day that has a sketch."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(date_add("day", "age").alias("event_day"))
        .agg(
            expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_ids"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_ids"),
        )
        .where("day_ids IS NOT NULL")
    )


@job
def approx_process_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate how many process ids the archives have in common.

    Combining two archives in ``correlate_mixed_archives`` is only useful if the overlap is large.
    """
    return estimate_overlaps(
        {
            archive: read_events(spark, data_dir, settings, archive)
            for archive in ARCHIVES
        }
    )


def estimate_overlaps(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate id union and intersection sizes per archive pair, from one theta sketch each."""
    ids = union_sources(archives, lambda name: archives[name].select("bpi_id").dropna())
    sketches = [
        theta_sketch_agg(
            when(col("source_table") == name, xxhash64("bpi_id")), _SKETCH_BITS
        ).alias(name)
        for name in archives
    ]
    overlaps = [
        struct(
            lit(left).alias("left_table"),
            lit(right).alias("right_table"),
            theta_sketch_estimate(theta_union(left, right, _SKETCH_BITS)).alias(
                "union_ids"
            ),
            theta_sketch_estimate(theta_intersection(left, right)).alias("shared_ids"),
        )
        for left, right in combinations(sorted(archives), 2)
    ]
    return ids.agg(*sketches).select(inline(array(*overlaps)))


@job
def approx_followup_delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the distribution of delays relative to the start event, per event name."""
    return delay_quantiles(read_events(spark, data_dir, settings), settings.window_ms)


def delay_quantiles(envelopes: DataFrame, window_ms: int) -> DataFrame:
    """Compute the pair count and the p50, p90 and p99 delay per event name.

    Records with the same id, name and time are pre-aggregated before the join, so a burst yields
    a single weighted pair. Pairs are aggregated directly into a histogram, whose size per event
    name is bounded by the window length.
    """
    event_name = expr("if(is_start, NULL, event_name) AS event_name")
    records = keyed(envelopes, "event_name").distinct()
    event_counts = materialize(
        records.groupBy("bpi_id", "event_ms", "is_start", event_name).count()
    )
    starts, non_starts = branches(event_counts)
    pairs = pair_events(non_starts, starts.drop("event_name"), window_ms)
    histogram = pairs.groupBy("other.event_name", delay_ms().alias("ms")).agg(
        expr("sum(other.count * start.count) AS pairs")
    )
    event_name_window = Window.partitionBy("event_name")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("pairs").over(event_name_window.orderBy("ms")),
            "pair_count": F.sum("pairs").over(event_name_window),
        }
    )
    quantiles = (
        expr(
            f"min(ms) FILTER (WHERE so_far / pair_count >= {percentile / 100}) AS p{percentile}_ms"
        )
        for percentile in (50, 90, 99)
    )
    return cumulative_counts.groupBy("event_name", "pair_count").agg(*quantiles)


@job
def sample_whole_processes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample the archive by process id for testing, keeping all events of each sampled process.

    Row-level sampling would break pairs. Selection depends only on the id and the seed, so it is
    stable as the archive grows. The full records are written to the ``sample`` table.
    """
    normalized_hash = xxhash64(lit(seed).cast("long"), "bpi_id") / 2.0**64 + 0.5
    sample = (
        read_dataset(spark, data_dir, "flat_events")
        .where(col("bpi_id").isNotNull() & (normalized_hash < fraction))
        .distinct()
    )
    published_sample = Target(spark, target).publish("sample", sample)
    return published_sample.select(*RECORD_KEY, "bpi_id", "event_name", "event_time")
