"""The live job as a single streaming query that stores its join state in a table.

Spark's built-in stream-stream join drops rows using one global watermark. This module joins each
micro-batch with the batch operators instead, which lets partitions progress independently, handles
skewed ids as they appear, and makes it possible to collect metrics.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventloom.catalog import job
from eventloom.functions.times import to_local_date, floor_div, floor_time, to_millis
from eventloom.operators.envelopes import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    accepted,
    arrived_on_time,
    build_audit_trail,
    branches,
    flat_envelopes,
    keyed,
)
from eventloom.operators.pairs import pair_events, event_time_bucket, start_time_buckets
from eventloom.operators.sieve import BloomFilter, fetch_most
from eventloom.operators.timelines import open_count, with_open_starts
from eventloom.operators.writes import (
    DOCUMENT_KEY,
    START_COLUMNS,
    route_writes,
    build_final_documents,
    index_name,
    live_documents,
    with_position_and_content,
    start_writes,
    get_latest_writes,
    with_content,
    without_content,
)
from eventloom.plans.topic import read_stored_topic
from eventloom.settings import Settings
from eventloom.sinks.daily_index import collect_index_names
from eventloom.sinks.search import BulkWriter, save_documents
from eventloom.sinks.table import BatchId, Table
from eventloom.sinks.target import Target
from eventloom.sources.datasets import read_dataset
from eventloom.sources.frames import SchemaLookup, intake, get_quarantined_frames
from eventloom.sources.replay import replay
from eventloom.streaming.progress import (
    OFFSET_ORDER,
    PROGRESS_SCHEMA,
    advance_progress,
    filter_unread,
)
from eventloom.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    ExpiringState,
    add_batch,
    run_replay,
    for_each_batch,
)
from eventloom.workspace import materialize

BATCH_METRICS = ("read_count", "late_count", "start_count", "pair_count", "saved_count")
MINUTE_METRICS = (
    "read_count",
    "late_count",
    "start_count",
    "pair_count",
    "created_count",
)

_PAIRING_COLUMNS = ("bpi_id", "event_ms", *RECORD_KEY, "is_start")
_CONTENT_COLUMNS = ("event_time", "payload_timestamp", "event_json")
# Use wide buckets: a backlog's partitions can be days apart, and each state bucket is a directory.
_BACKLOG_BUCKET_DURATION = timedelta(hours=6)


class StreamTimeIndexer:
    """Joins and indexes micro-batches by event time, regardless of how old the records are.

    Each partition must arrive in offset order. A record is late if it lags its partition's stream
    time by more than the allowed lateness. Records stay in state until the slowest partition has
    passed them, so an idle partition grows the state but adds no delay and loses no pairs. Writes
    are ordered by event time, and go to the target's indexes or to a ``search`` cluster.

    The join shuffles only ids, timestamps and offsets. Payloads are fetched for saved documents.

    The ``figures`` table holds the ``BATCH_METRICS`` of each micro-batch, and ``pair_counts`` holds
    the number of pairs for each written id.
    """

    def __init__(
        self, target: Target, settings: Settings, search: BulkWriter | None = None
    ):
        spark = target.spark
        self.checkpoint = target.checkpoint(settings, "live")
        self.figures = target.table("figures")
        self.pair_counts = _get_totals_table(
            target, "pair_counts", "doc_id STRING", ["pair_count"]
        )
        self._settings, self._search = settings, search
        self._saved = target.index() if search is None else target.table("refused")
        self._progress = Table(spark, f"{self.checkpoint}/partitions").declare(
            PROGRESS_SCHEMA
        )
        self._memory = ExpiringState(spark, self.checkpoint, _BACKLOG_BUCKET_DURATION)

    def expect(self, partitions: DataFrame) -> None:
        """Register partitions so that no state expires until each ``partition_no`` has sent data."""
        self._progress.overwrite(
            advance_progress(partitions.select("partition_no"), self._progress.read())
        )

    def index(self, envelopes: DataFrame, clock: Column, batch_id: BatchId) -> None:
        """Process one micro-batch, writing its documents to the daily index for ``clock``.

        State is updated last, so a batch that fails at any point can be retried safely.
        """
        if self._progress.has_applied(batch_id):
            return
        settings = self._settings
        progress = self._progress.read()
        projected = envelopes.select(*_PAIRING_COLUMNS, "event_time")
        is_late = expr(f"(behind_ms > {settings.lateness_ms}) IS TRUE AS is_late")
        records = materialize(
            filter_unread(projected, progress).select(*projected.columns, is_late)
        )
        summary = materialize(_summarize_partitions(records, settings))
        progress = materialize(advance_progress(summary, progress))
        min_stream_time_ms = progress.selectExpr(
            "min(struct(unix_millis(event_time) AS ms)).ms"
        ).first()[0]

        events = keyed(envelopes, *_CONTENT_COLUMNS)
        new_records = keyed(records.where("NOT is_late"), "event_time")
        state_updates = self._to_remember(new_records, events, min_stream_time_ms)
        state_records = self._memory.declare_rows(state_updates).near(
            summary.where("can_pair"), settings.window
        )
        join_candidates = materialize(
            _find_join_candidates(
                records, state_records.select(*new_records.columns), settings.window_ms
            )
        )
        eligible_records = keyed(
            records.where("is_start OR NOT is_late"), "event_time", "is_late"
        )
        join_input = _union_with_new_flag(
            eligible_records, join_candidates.withColumn("is_late", lit(False))
        )

        write_summary = materialize(
            _summarize_writes_per_id(join_input, settings.window_ms)
        )
        late_start_writes = start_writes(
            with_position_and_content(
                _clear_content(_explode_records(write_summary, "last_late_start"))
            )
        )
        write_candidates = _explode_records(write_summary, "last_start", "last_paired")
        on_time_writes = build_final_documents(
            _clear_content(write_candidates), settings
        )
        writes = on_time_writes.unionByName(route_writes(late_start_writes, settings))
        documents = get_latest_writes(
            writes.withColumn("index_name", index_name(clock, settings))
        )
        full_documents = with_content(
            materialize(documents), events.union(state_records.select(*events.columns))
        )
        result = (
            full_documents
            if self._search is None
            else save_documents(full_documents, self._search)
        )
        add_batch(self._saved, result, batch_id)
        add_batch(
            self.pair_counts,
            write_summary.selectExpr("bpi_id AS doc_id", "pair_count"),
            batch_id,
        )
        counts = _union_by_name(
            summary, write_summary.selectExpr("pair_count", "1 AS saved_count")
        )
        totals = counts.agg(
            lit(batch_id.number).alias("batch_no"), *_sum_columns(BATCH_METRICS)
        )
        add_batch(self.figures, totals, batch_id)

        self._memory.advance(state_updates, min_stream_time_ms, batch_id)
        self._progress.overwrite(progress, batch=batch_id).prune(keep=1)

    def _to_remember(
        self, new_records: DataFrame, events: DataFrame, clock_ms: int | None
    ) -> DataFrame:
        """Return the full ``events`` for the ``new_records`` that would not be evicted immediately."""
        settings = self._settings
        if clock_ms is not None:
            min_expires_ms = self._memory.kept_from_ms(clock_ms)
            min_event_ms = min_expires_ms - settings.window_ms - settings.lateness_ms
            new_records, events = (
                df.where(col("event_ms") >= min_event_ms)
                for df in (new_records, events)
            )
        return _with_expiry(fetch_most(new_records, events, RECORD_KEY), settings)


def start_live_correlation(
    frames: DataFrame,
    registry: DataFrame,
    target: Target,
    settings: Settings,
    search: BulkWriter | None = None,
    trigger: timedelta | None = timedelta(seconds=10),
    new_schemas: SchemaLookup | None = None,
) -> StreamingQuery:
    """Start the end-to-end job on a topic. No pairs are lost to consumer lag or outages.

    ``received_at`` is only used to choose the daily index. In addition to the tables written by
    :class:`StreamTimeIndexer`, the target gets the ``audit`` and ``quarantine`` tables.
    """
    indexer = StreamTimeIndexer(target, settings, search)
    audit = target.table("audit")
    quarantine = target.table("quarantine")

    def process_batch(envelopes: DataFrame, batch_id: BatchId) -> None:
        add_batch(audit, build_audit_trail(envelopes), batch_id)
        add_batch(quarantine, get_quarantined_frames(envelopes, frames), batch_id)
        indexer.index(
            accepted(envelopes),
            timestamp_millis(lit(_get_max_arrival_ms(envelopes))),
            batch_id,
        )

    decoded = intake(frames, registry, settings, new_schemas)
    return for_each_batch(decoded, process_batch, indexer.checkpoint, trigger)


@job
def correlate_backlog_after_outage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
    clock: datetime = datetime(2025, 4, 7, tzinfo=UTC),
) -> DataFrame:
    """Process a backlog of any age into the daily index for ``clock``.

    Partitions progress independently. The ``figures`` table reports how many records were late.
    Returns the indexed documents with the pair count for each id.
    """
    output = Target(spark, target)
    source_df = read_dataset(spark, data_dir, "flat_events")
    replay_source = replay(source_df, OFFSET_ORDER, output.path("replay"))
    events = flat_envelopes(replay_source.stream, settings)
    index = output.index().declare(
        route_writes(start_writes(with_position_and_content(events)), settings).schema
    )
    indexer = StreamTimeIndexer(output, settings)
    indexer.expect(source_df)

    def process_batch(envelopes: DataFrame, batch_id: BatchId) -> None:
        indexer.index(envelopes, lit(clock), batch_id)

    projected = events.select(*_PAIRING_COLUMNS, *_CONTENT_COLUMNS)
    run_replay(
        replay_source,
        for_each_batch(projected, process_batch, indexer.checkpoint, IMMEDIATE_TRIGGER),
    )
    documents = index.read().join(indexer.pair_counts.read(), "doc_id")
    return documents.select(
        *DOCUMENT_KEY, "latest_update_timestamp", *RECORD_KEY, "pair_count"
    )


def start_metered_indexing(
    envelopes: DataFrame,
    target: Target,
    settings: Settings,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Join and index by arrival time, recording ``MINUTE_METRICS`` per minute of ``received_at``.

    A write is counted in the minute its triggering record arrived. It creates a document if its
    index does not contain that id yet. Metrics depend on the index, so they are written first.
    """
    checkpoint = target.checkpoint(settings)
    metrics_table = get_minute_metrics_table(target)
    state = ExpiringState(target.spark, checkpoint)
    index = target.index().declare("index_name STRING, doc_id STRING")

    def floor_to_minute(time_column: str) -> Column:
        return floor_time(time_column, timedelta(minutes=1)).alias("minute_start")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if state.has_applied(batch_id):
            return
        new_records = keyed(accepted(batch_df), "received_at", *_CONTENT_COLUMNS)
        join_input = _with_join_candidates(new_records, state, settings)
        writes = _get_triggered_writes(join_input, settings).select(
            "*", floor_to_minute("at")
        )
        per_minute, per_start = _summarize_writes(writes, settings)

        written_docs = per_start.groupBy(*DOCUMENT_KEY).agg(
            F.min("first_at").alias("first_at")
        )
        created_docs = written_docs.join(
            index.read(collect_index_names(per_start)), list(DOCUMENT_KEY), "left_anti"
        )
        flags = {"is_late": ~arrived_on_time(settings), "is_start": col("is_start")}
        accepted_flags = {
            name: isnull("reject_reason") & flag for name, flag in flags.items()
        }
        counts = _union_by_name(
            _select_record_counts(
                batch_df.withColumns(accepted_flags), floor_to_minute("received_at")
            ),
            per_minute,
            created_docs.select(
                floor_to_minute("first_at"), lit(1).alias("created_count")
            ),
        )
        add_batch(
            metrics_table,
            counts.groupBy("minute_start").agg(*_sum_columns(MINUTE_METRICS)),
            batch_id,
        )

        write_candidates = _find_last_write_candidates(join_input, per_start).persist()
        try:
            # Records from state may repeat an old write, but it never overwrites a newer document.
            add_batch(index, live_documents(write_candidates, settings), batch_id)
        finally:
            write_candidates.unpersist()
        on_time_records = new_records.where(arrived_on_time(settings))
        state.advance(
            _with_expiry(on_time_records, settings),
            _get_max_arrival_ms(batch_df),
            batch_id,
        )

    projected = envelopes.select(
        *_PAIRING_COLUMNS, *_CONTENT_COLUMNS, "received_at", "reject_reason"
    )
    return for_each_batch(projected, process_batch, checkpoint, trigger)


def get_minute_metrics_table(target: Target) -> Table:
    """Return the per-minute metrics table maintained by :func:`start_metered_indexing`."""
    return _get_totals_table(
        target, "figures", "minute_start TIMESTAMP", MINUTE_METRICS
    )


@job
def live_join_figures_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Index the topic in arrival order and return per-minute read, late, pair and write counts."""
    output = Target(spark, target)
    frames, registry = read_stored_topic(spark, data_dir)
    replay_source = replay(frames, ARRIVAL_ORDER, output.path("replay"))
    envelopes = intake(replay_source.stream, registry, settings)
    run_replay(
        replay_source,
        start_metered_indexing(envelopes, output, settings, IMMEDIATE_TRIGGER),
    )
    replaced_count = expr("start_count + pair_count - created_count")
    return (
        get_minute_metrics_table(output)
        .read()
        .withColumn("replaced_count", replaced_count)
    )


def _with_expiry(records: DataFrame, settings: Settings) -> DataFrame:
    """Add ``expires_ms``, the time after which any matching record would be late."""
    retention_ms = settings.window_ms + settings.lateness_ms
    return records.withColumn("expires_ms", col("event_ms") + retention_ms)


def _summarize_partitions(records: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate counts and the maximum offset and timestamps per partition and state bucket.

    Progress tracking, metrics and state bucket pruning use this instead of rescanning the records.
    """
    max_columns = ("msg_offset", "event_time", "expires_ms")
    can_pair = expr("bpi_id IS NOT NULL AND NOT is_late AS can_pair")
    state_bucket = floor_div(
        col("expires_ms"), to_millis(_BACKLOG_BUCKET_DURATION)
    ).alias("slot")
    record_counts = _select_record_counts(_with_expiry(records, settings), col("*"))
    return record_counts.groupBy("partition_no", state_bucket, can_pair).agg(
        *(F.max(name).alias(name) for name in max_columns),
        *_sum_columns(["read_count", "late_count", "start_count"]),
    )


def _with_join_candidates(
    new_records: DataFrame, state: ExpiringState, settings: Settings
) -> DataFrame:
    """Union ``new_records`` with the state records close in time, adding an ``is_new`` flag."""
    records_with_expiry = _with_expiry(new_records, settings)
    state_records = (
        state.declare_rows(records_with_expiry)
        .near(records_with_expiry, settings.window)
        .select(*new_records.columns)
    )
    return _union_with_new_flag(new_records, state_records)


def _union_with_new_flag(new_records: DataFrame, state_records: DataFrame) -> DataFrame:
    return new_records.selectExpr("*", "true AS is_new").union(
        state_records.selectExpr("*", "false")
    )


def _find_join_candidates(
    records: DataFrame, state_records: DataFrame, window_ms: int
) -> DataFrame:
    """Return the ``state_records`` relevant to a batch's ``records``, plus a few false positives.

    These are the starts for the batch's ids, and the non-start events around either a new start
    (they form new pairs) or an id's latest start (it determines the document). Everything else is
    filtered out before any shuffle, no matter how many partitions revisit the same time range.
    """
    starts, others = branches(state_records)
    starts = materialize(BloomFilter.of(records, ["bpi_id"]).hits(starts))
    latest_starts = starts.groupBy("bpi_id").agg(F.max("event_ms").alias("event_ms"))
    relevant_starts = latest_starts.union(
        records.where("is_start AND NOT is_late").select(*latest_starts.columns)
    )
    bucketed_starts = relevant_starts.withColumn(
        "slot", explode(start_time_buckets(window_ms))
    )
    bucketed_others = others.withColumn("slot", event_time_bucket(window_ms))
    return starts.union(
        BloomFilter.of(bucketed_starts, ["bpi_id", "slot"])
        .hits(bucketed_others)
        .drop("slot")
    )


def _clear_content(records: DataFrame) -> DataFrame:
    return without_content(records).withColumn(
        "payload_timestamp", lit(None).cast("string")
    )


def _summarize_writes_per_id(join_input: DataFrame, window_ms: int) -> DataFrame:
    """Return the ids a batch writes and their new pair counts, without materializing the pairs.

    The same pass finds the only records that can contribute to an id's last write: ``last_start``
    (on time), ``last_paired`` and ``last_late_start``. Only starts may have ``is_late`` set.
    """
    # A late start does not open a join window.
    flagged = join_input.withColumn("is_start", expr("is_start AND NOT is_late"))
    event_timeline = with_open_starts(
        flagged, window_ms, new_starts=open_count("opens", "closes", "is_new")
    )
    is_other = "NOT (is_start OR is_late)"

    def latest_record_where(condition: str) -> Column:
        return F.max(
            when(expr(condition), struct("event_time", *RECORD_KEY, "is_start"))
        )

    def aggregate_per_id(df: DataFrame) -> DataFrame:
        return df.groupBy("bpi_id").agg(
            expr(
                f"sum(if({is_other}, if(is_new, open_starts, new_starts), 0)) AS pair_count"
            ),
            expr("bool_or(is_new AND (is_start OR is_late)) AS has_new_start"),
            latest_record_where("is_start").alias("last_start"),
            latest_record_where(f"{is_other} AND open_starts > 0").alias("last_paired"),
            latest_record_where("is_late").alias("last_late_start"),
        )

    return event_timeline.within_groups(aggregate_per_id).where(
        "has_new_start OR pair_count > 0"
    )


def _explode_records(write_summary: DataFrame, *columns: str) -> DataFrame:
    """Explode struct columns from :func:`_summarize_writes_per_id` into one row per record."""
    exploded = write_summary.select("bpi_id", explode(array(*columns)).alias("record"))
    records = exploded.where("record IS NOT NULL").select("bpi_id", "record.*")
    return records.withColumn("event_ms", unix_millis("event_time"))


def _get_triggered_writes(join_input: DataFrame, settings: Settings) -> DataFrame:
    """Return the id, time and pair count (0 or 1) of each write triggered by a new record.

    ``start_at`` and ``other_at`` are arrival times; ``start_ms`` is the start's event time.
    """
    events = with_position_and_content(join_input, "received_at").where(
        arrived_on_time(settings)
    )
    starts, others = (
        side.select(*START_COLUMNS, "is_new") for side in branches(events)
    )
    pairs = pair_events(others, starts, settings.window_ms).where(
        "other.is_new OR start.is_new"
    )
    new_start_writes = join_input.where("is_start AND is_new").selectExpr(
        "bpi_id", "received_at", "0", "event_ms", "received_at", "NULL"
    )
    return pairs.selectExpr(
        "bpi_id AS doc_id",
        "greatest(other.position.time, start.position.time) AS at",
        "1 AS pair_count",
        "start.event_ms AS start_ms",
        "start.position.time AS start_at",
        "other.position.time AS other_at",
    ).union(new_start_writes)


def _summarize_writes(
    writes: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Aggregate triggered ``writes`` in one pass: per ``minute_start``, and per start and index.

    Each per-start row has its first write time in that index and its paired events' latest arrival.
    """
    start_key = ["day", "doc_id", "start_ms", "start_at"]
    aggregated = materialize(
        writes.withColumn("day", to_local_date("at", settings.time_zone))
        .groupingSets([["minute_start"], start_key], "minute_start", *start_key)
        .agg(
            F.sum("pair_count").alias("pair_count"),
            F.min("at").alias("first_at"),
            F.max("other_at").alias("other_at"),
        )
        .drop("day", "start_ms")
    )
    return (
        aggregated.where("doc_id IS NULL").select("minute_start", "pair_count"),
        aggregated.where("doc_id IS NOT NULL").withColumn(
            "index_name", index_name("first_at", settings)
        ),
    )


def _find_last_write_candidates(
    join_input: DataFrame, per_start: DataFrame
) -> DataFrame:
    """Return the records that can contribute to a document's last write, plus a few false positives.

    For a given start and index, the last pair is the one whose event arrived last.
    """
    arrivals = per_start.selectExpr(
        "doc_id AS bpi_id",
        "stack(2, true, start_at, false, other_at) AS (is_start, received_at)",
    )
    return BloomFilter.of(arrivals, arrivals.columns).hits(join_input)


def _select_record_counts(records: DataFrame, *columns: Column) -> DataFrame:
    count_exprs = (
        "1 AS read_count",
        "int(is_late) AS late_count",
        "int(is_start) AS start_count",
    )
    return records.select(*columns, *map(expr, count_exprs))


def _get_max_arrival_ms(df: DataFrame) -> int:
    return df.agg(F.max(unix_millis("received_at"))).first()[0]


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def _get_totals_table(
    target: Target, name: str, key_ddl: str, count_columns: Sequence[str]
) -> Table:
    """Return a table that sums ``count_columns`` per key. ``key_ddl`` is the key's name and type."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key_ddl.split()[0]).agg(*_sum_columns(count_columns))

    schema = ", ".join([key_ddl, *(f"{column} BIGINT" for column in count_columns)])
    return Table(target.spark, target.path(name), merge=sum_by_key).declare(schema)
