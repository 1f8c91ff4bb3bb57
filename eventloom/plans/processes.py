"""Process analytics jobs: outcomes, transitions, routes, restarts and producer clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    timestamp_millis,
)

from eventloom.catalog import job
from eventloom.functions.text import lower_ascii
from eventloom.functions.times import to_local_date, floor_div, parse_instant_ms
from eventloom.operators.envelopes import EVENT_ORDER, RECORD_KEY, keyed
from eventloom.operators.graphs import find_reachable_nodes
from eventloom.operators.latest import first_per_key
from eventloom.operators.sequences import (
    Sequences,
    before,
    following,
    overall,
    previous,
)
from eventloom.operators.skew import lookup_join, many_to_many_join
from eventloom.operators.timelines import (
    NON_START_CONDITION,
    START_CONDITION,
    TimelineMarker,
    at,
    timeline,
)
from eventloom.settings import Settings
from eventloom.sources.datasets import read_events
from eventloom.workspace import materialize

# Maps each terminal event name to the resulting process status.
TERMINAL_EVENT_STATUSES = {
    "process_completed": "completed",
    "process_failed": "failed",
    "process_cancelled": "cancelled",
}


def get_first_starts(envelopes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first start event of each process, including ``extra_columns``."""
    return first_per_key(
        keyed(envelopes, *extra_columns).where("is_start"), ["bpi_id"], EVENT_ORDER
    )


def build_transitions(envelopes: DataFrame) -> DataFrame:
    """Return each named event as a transition from the previous named event in its process.

    Adds lowercase ``to_name`` and ``from_name``, the ``gap_ms`` between them, and ``first_ms``, the
    time of the process's first named event. ``from_name`` is null for that event.
    """
    named_events = keyed(envelopes, lower_ascii("event_name").alias("to_name")).dropna(
        subset="to_name"
    )
    return (
        Sequences.of(named_events, ["bpi_id"], EVENT_ORDER, distinct=True)
        .running(
            from_name=previous("to_name"),
            from_ms=previous("event_ms"),
            first_ms=overall("min", "event_ms"),
        )
        .rows.withColumn("gap_ms", expr("event_ms - from_ms"))
        .select("bpi_id", "from_name", "to_name", "gap_ms", "first_ms")
    )


@job
def process_outcomes_by_day(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Track completion, failure and cancellation by start day and channel."""
    return summarize_outcomes(read_events(spark, data_dir, settings), settings)


def summarize_outcomes(envelopes: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate process outcomes and mean completion time by UTC day and channel.

    A process is dated by its first start and ends at the first subsequent terminal event.
    ``beyond_window_count`` counts terminal events that occurred too late to match that start.
    """
    first_starts = get_first_starts(envelopes, "channel").select(
        "bpi_id",
        struct(*EVENT_ORDER).alias("start"),
        to_local_date(timestamp_millis("event_ms")).alias("start_day"),
        "channel",
    )
    terminal_events = keyed(envelopes, "event_name").where(
        col("event_name").isin(*TERMINAL_EVENT_STATUSES)
    )
    outcomes = (
        lookup_join(terminal_events, first_starts.select("bpi_id", "start"), ["bpi_id"])
        .where(struct(*EVENT_ORDER) > col("start"))
        .transform(first_per_key, ["bpi_id"], EVENT_ORDER)
        .selectExpr(
            "bpi_id", "event_name AS ending", "event_ms - start.event_ms AS duration_ms"
        )
    )
    completion_ms = expr("if(ending = 'process_completed', duration_ms, NULL)")
    return (
        first_starts.join(outcomes, "bpi_id", "left")
        .groupBy("start_day", "channel")
        .agg(
            count("*").alias("process_count"),
            *(
                count_if(col("ending") == event_name).alias(f"{status}_count")
                for event_name, status in TERMINAL_EVENT_STATUSES.items()
            ),
            expr("count_if(ending IS NULL) AS open_count"),
            expr(
                f"count_if(duration_ms > {settings.window_ms}) AS beyond_window_count"
            ),
            avg(completion_ms).alias("mean_completion_ms"),
        )
    )


@job
def step_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build the observed process graph from transitions between consecutive events."""
    return compute_transition_stats(read_events(spark, data_dir, settings))


def compute_transition_stats(envelopes: DataFrame) -> DataFrame:
    """Compute the frequency, distinct process count and time gaps for each transition.

    ``share`` is the transition's fraction of all transitions with the same ``from_name``.
    """
    transitions = materialize(
        build_transitions(envelopes)
        .where("from_name IS NOT NULL")
        .groupBy("from_name", "to_name")
        .agg(
            count("*").alias("transition_count"),
            count_distinct("bpi_id").alias("process_count"),
            avg("gap_ms").alias("mean_gap_ms"),
            F.max("gap_ms").alias("max_gap_ms"),
        )
    )
    totals = transitions.groupBy("from_name").agg(
        F.sum("transition_count").alias("total")
    )
    return lookup_join(transitions, totals, ["from_name"]).selectExpr(
        *transitions.columns, "transition_count / total AS share"
    )


@job
def process_variants(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Group starts by process route to distinguish common variants from outliers."""
    return count_routes(read_events(spark, data_dir, settings), settings.window_ms)


def count_routes(envelopes: DataFrame, window_ms: int) -> DataFrame:
    """Count starts and processes per route.

    A route lists the event names in the window after a start, ordered by first occurrence. To avoid
    joining a start to every later event, each start gets one probe row per nearby event name, which
    looks up the next occurrence on that name's timeline.
    """
    events = keyed(envelopes, lower_ascii("event_name").alias("step"))
    starts = events.where("is_start").drop("step")
    non_starts = events.where("NOT is_start AND step IS NOT NULL")

    time_bucket = floor_div(col("event_ms"), window_ms + 1)
    # A start can only match event names in its own time bucket or the next one.
    candidate_steps = materialize(
        non_starts.select(
            "bpi_id", "step", explode(array(time_bucket, time_bucket - 1)).alias("slot")
        ).distinct()
    )
    bucketed_starts = starts.withColumn("slot", time_bucket)
    probes = materialize(
        many_to_many_join(
            bucketed_starts, candidate_steps, ["bpi_id", "slot"], distinct=True
        ).drop("slot")
    )
    first_occurrences = (
        timeline(
            probes.unionByName(non_starts),
            {
                "question": TimelineMarker(START_CONDITION),
                "occurrence": TimelineMarker(NON_START_CONDITION),
            },
            keys=["bpi_id", "step"],
        )
        .running(first=following(at("occurrence", struct(*EVENT_ORDER, "step"))))
        .rows.where(f"is_start AND first.event_ms - event_ms <= {window_ms}")
        .select("bpi_id", *RECORD_KEY, "first")
    )
    return (
        first_occurrences.unionByName(
            starts.select("bpi_id", *RECORD_KEY), allowMissingColumns=True
        )
        .groupBy("bpi_id", *RECORD_KEY)
        .agg(array_join(sort_array(collect_list("first"))["step"], ">").alias("route"))
        .groupBy("route")
        .agg(
            count("*").alias("start_count"),
            count_distinct("bpi_id").alias("process_count"),
        )
    )


@job
def debounce_repeated_starts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Number the runs of each process, debouncing repeated start events."""
    return debounce_starts(read_events(spark, data_dir, settings), settings.window_ms)


def debounce_starts(envelopes: DataFrame, window_ms: int) -> DataFrame:
    """Assign each start event to a run.

    A start is ``kept``, and begins a new run, if the last kept start's window has closed. This rule
    is sequential, but a start with no other start in the preceding window is always kept. Each kept
    start links to the first start after its window, and these chains are traversed in parallel.
    """
    starts = keyed(envelopes).where("is_start")
    chains = materialize(_build_start_chains(starts, window_ms))
    reachable_starts = find_reachable_nodes(chains).withColumn("kept", lit(True))
    flagged_starts = chains.join(reachable_starts, "node", "left").selectExpr(
        "node.*", "kept IS TRUE AS kept"
    )
    run_start_ms = expr("if(kept, event_ms, NULL)")
    return (
        Sequences.of(flagged_starts, ["bpi_id"], EVENT_ORDER)
        .running(
            runs=before("sum", col("kept").cast("int")), run_ms=previous(run_start_ms)
        )
        .rows.select(
            col("partition_no").alias("start_partition"),
            col("msg_offset").alias("start_offset"),
            "bpi_id",
            "kept",
            expr("runs + int(kept) AS run_no"),
            timestamp_millis(coalesce(run_start_ms, "run_ms")).alias("run_start"),
        )
    )


@job
def payload_clock_skew(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure clock skew per producer, since payload timestamps are indexed without validation."""
    return compute_clock_skew(read_events(spark, data_dir, settings))


def compute_clock_skew(envelopes: DataFrame) -> DataFrame:
    """Count parseable timestamps and compute skew statistics per producer and UTC day.

    The median is exact, using the lower middle value for even counts. It is computed from a
    histogram to avoid sorting every row in a group.
    """
    group_keys = ["producer", "event_day"]
    skew_ms = parse_instant_ms(col("payload_timestamp")) - col("event_ms")
    histogram = materialize(
        envelopes.select(
            *RECORD_KEY,
            "producer",
            to_local_date("event_time").alias("event_day"),
            col("payload_timestamp").isNull().alias("is_null"),
            skew_ms.alias("skew_ms"),
        )
        .distinct()
        .groupBy(*group_keys, "skew_ms")
        .agg(
            count_if("is_null").alias("nulls"),
            count("skew_ms").alias("readable"),
            expr("count_if(skew_ms IS NULL AND NOT is_null) AS unreadable"),
        )
    )
    return (
        Sequences.of(histogram, group_keys, ["skew_ms"])
        .running(below=before("sum", "readable"), total=overall("sum", "readable"))
        .rows.groupBy(*group_keys)
        .agg(
            F.sum("nulls").alias("null_count"),
            F.sum("readable").alias("readable_count"),
            F.sum("unreadable").alias("unreadable_count"),
            F.min("skew_ms").alias("min_skew_ms"),
            expr(
                "min(if(2 * (below + readable) >= total, skew_ms, NULL)) AS median_skew_ms"
            ),
            F.max("skew_ms").alias("max_skew_ms"),
        )
    )


def _build_start_chains(starts: DataFrame, window_ms: int) -> DataFrame:
    """Build one ``node`` per start, flagged ``reached`` if the preceding window has no other start.

    Its ``successor`` is the first start after its window, unless that start is already ``reached``.
    """
    node = struct("bpi_id", *EVENT_ORDER)
    is_chain_head = expr(f"(event_ms - previous_ms > {window_ms}) IS NOT FALSE")
    successor = expr(f"if(ahead.event_ms - previous_ms <= {window_ms}, ahead, NULL)")
    return (
        timeline(
            starts,
            {
                "start": TimelineMarker(START_CONDITION),
                "closes": TimelineMarker(START_CONDITION, window_ms),
            },
        )
        .running(
            previous_ms=previous(at("start", "event_ms")),
            ahead=following(at("start", node)),
        )
        .rows.groupBy(node.alias("node"))
        .agg(
            bool_or(at("start", is_chain_head)).alias("reached"),
            F.max(at("closes", successor)).alias("successor"),
        )
    )
