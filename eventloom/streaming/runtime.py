"""Helpers for running streaming queries with exactly-once micro-batch semantics.

``trigger`` is the interval between micro-batches. If it is omitted, the query processes all
available input and then stops. In both cases, a query restarted with the same checkpoint directory
resumes where the previous run ended.
"""

from collections.abc import Callable
from datetime import timedelta
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from eventloom.functions.times import format_duration, floor_div, to_millis
from eventloom.sinks.table import BatchId, Table, create_empty_df
from eventloom.sources.replay import Replay
from eventloom.workspace import scratch_scope

# Extra watermark delay, because Spark treats a row exactly on the watermark as late.
WATERMARK_MARGIN = timedelta(seconds=1)
# Trigger for a long-running query that starts a micro-batch as soon as input is available.
IMMEDIATE_TRIGGER = timedelta(0)

_QUERY_START_LOCK = Lock()
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Number of folders compacted into one in a table that a stream appends to.
_FAN_IN = 16
# Retain superseded files for this many commits so that in-flight readers can finish.
_READER_GRACE = 360
# Maximum files per core in each micro-batch when streaming from a folder with a backlog.
_FILES_PER_CORE = 4
# Maximum number of ranges a replay's source query may run ahead of its downstream queries.
_RANGES_AHEAD = 2

Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
TimedStep = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, DataFrame]]


class ExpiringState(Table):
    """State table that retains rows until the stream's clock passes their ``expires_ms``.

    Rows are partitioned by expiry time into slots of ``slot_duration``. Each micro-batch writes
    only its new rows and evicts whole partitions, so a row may outlive its expiry by up to a slot.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        slot_duration: timedelta = timedelta(minutes=20),
    ):
        super().__init__(
            spark, f"{checkpoint_dir}/carried", partition_by=["expiry_slot"]
        )
        self._slot_ms = to_millis(slot_duration)

    def declare_rows(self, template_df: DataFrame) -> Self:
        return self.declare(self._slotted(template_df).schema)

    def near(self, df: DataFrame, tolerance: timedelta) -> DataFrame:
        """Read the partitions covering expiry times within ``tolerance`` of any row in ``df``."""
        slot_radius = -(-to_millis(tolerance) // self._slot_ms)
        slots = self._slotted(df).select("expiry_slot").distinct().collect()
        return self.read(
            {
                str(slot + n)
                for (slot,) in slots
                for n in range(-slot_radius, slot_radius + 1)
            }
        )

    def kept_from_ms(self, clock_ms: int) -> int:
        """Return the minimum ``expires_ms`` that :meth:`advance` retains at ``clock_ms``."""
        return clock_ms // self._slot_ms * self._slot_ms

    def advance(
        self, new_rows_df: DataFrame, clock_ms: int | None, batch_id: BatchId
    ) -> None:
        """Add new rows and evict expired partitions. Evicts nothing if ``clock_ms`` is None."""
        slotted_df = self._slotted(new_rows_df)
        expired_slots = set()
        if clock_ms is not None:
            current_slot = clock_ms // self._slot_ms
            slotted_df = slotted_df.where(col("expiry_slot") >= current_slot)
            expired_slots = {
                slot for slot in self.partitions() if int(slot) < current_slot
            }
        self.overwrite(slotted_df, expired_slots, batch_id).compact_recent(
            _FAN_IN
        ).prune(keep=1)

    def _slotted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("expiry_slot", floor_div(col("expires_ms"), self._slot_ms))


def write_stream_to_folder(
    stream_df: DataFrame,
    folder: str,
    checkpoint_dir: str,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder. Each micro-batch commits atomically and exactly once."""
    writer = stream_df.writeStream.format("parquet").option("path", folder)
    return _start(stream_df.sparkSession, writer, checkpoint_dir, trigger)


def read_folder(template_df: DataFrame, folder: str) -> DataFrame:
    """Read the output of :func:`write_stream_to_folder` using the schema of ``template_df``."""
    return template_df.sparkSession.read.schema(
        _strip_watermark_metadata(template_df.schema)
    ).parquet(folder)


def read_folder_stream(
    template_df: DataFrame, folder: str, in_order: bool = True
) -> DataFrame:
    """Stream the output of :func:`write_stream_to_folder` using the schema of ``template_df``.

    Files within an upstream micro-batch are unordered, so with ``in_order`` each trigger reads all
    pending batches in full. Otherwise, each trigger is limited to a few files per core.
    """
    spark = template_df.sparkSession
    reader = spark.readStream.schema(_strip_watermark_metadata(template_df.schema))
    if not in_order:
        max_files = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, BatchId], object],
    checkpoint_dir: str,
    trigger: timedelta | None = None,
    output_mode: str = "append",
    cached: bool = True,
) -> StreamingQuery:
    """Call ``handler`` on each non-empty micro-batch, cached so that it can be read repeatedly.

    If ``cached`` is False, the handler also receives empty batches. It must then fully consume each
    batch exactly once, even one it has already applied, or the query's state is not committed.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, BatchId(query_id or checkpoint_dir, batch_number))

    def process_cached_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_df.persist()
        try:
            # count() also commits the query's state, even if ``handler`` skips a replayed batch.
            if batch_df.count():
                process_batch(batch_df, batch_number)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_cached_batch if cached else process_batch
    )
    return _start(stream_df.sparkSession, writer, checkpoint_dir, trigger)


def add_batch(table: Table, batch_df: DataFrame, batch_id: BatchId) -> None:
    """Idempotently append a micro-batch, then compact and prune. Upserts if the table has keys."""
    table.append(batch_df, batch_id).compact_recent(_FAN_IN).prune(keep=_READER_GRACE)


def upsert_stream_to_table(
    updates_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a keyed table."""
    table.declare(updates_df.schema)
    return for_each_batch(
        updates_df,
        lambda batch_df, batch_id: add_batch(table, batch_df, batch_id),
        checkpoint_dir,
        trigger,
        "update",
    )


def get_state_table(spark: SparkSession, checkpoint_dir: str) -> Table:
    """Return the table where :func:`start_stateful_query` stores state between micro-batches."""
    return Table(spark, f"{checkpoint_dir}/carried")


def start_stateful_query(
    stream_df: DataFrame,
    step_fn: Step,
    state_schema: StructType | str,
    output_table: Table,
    checkpoint_dir: str,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Run ``step_fn(batch, state) -> (output, new_state)``, appending output to ``output_table``.

    Spark's per-key state sends all rows for a key to a single task. Storing state in a table lets
    ``step_fn`` use the batch operators, which split hot keys across tasks.
    """
    state_table = get_state_table(stream_df.sparkSession, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if state_table.has_applied(batch_id):
            return
        state_df = (
            state_table.read()
            if state_table.exists()
            else create_empty_df(batch_df.sparkSession, state_schema)
        )
        output_df, new_state_df = step_fn(batch_df, state_df)
        add_batch(output_table, output_df, batch_id)
        state_table.overwrite(new_state_df, batch=batch_id).prune(keep=1)

    return for_each_batch(stream_df, process_batch, checkpoint_dir, trigger)


def start_expiring_state_query(
    stream_df: DataFrame,
    step_fn: TimedStep,
    state_template_df: DataFrame,
    output_table: Table,
    checkpoint_dir: str,
    trigger: timedelta | None = None,
) -> StreamingQuery:
    """Run ``step_fn(batch, state, clock_ms) -> (output, new_rows)`` over an :class:`ExpiringState`.

    The state has the columns of ``state_template_df``. The clock is the maximum ``received_at`` in
    the batch.
    """
    state_table = ExpiringState(stream_df.sparkSession, checkpoint_dir).declare_rows(
        state_template_df
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if state_table.has_applied(batch_id):
            return
        clock_ms = batch_df.agg(F.max(unix_millis("received_at"))).first()[0]
        output_df, new_rows_df = step_fn(
            batch_df, state_table.read().select(*state_template_df.columns), clock_ms
        )
        add_batch(output_table, output_df, batch_id)
        state_table.advance(new_rows_df, clock_ms, batch_id)

    return for_each_batch(stream_df, process_batch, checkpoint_dir, trigger)


def run_replay(
    replay: Replay, source_query: StreamingQuery, *downstream_queries: StreamingQuery
) -> None:
    """Run a replay through queries started with a trigger, then stop them.

    Each range is released once ``source_query`` has processed the previous one.
    ``downstream_queries`` consume its output concurrently and apply backpressure, which keeps their
    micro-batches bounded too.
    """
    try:
        for range_number, _ in enumerate(replay.releases(), start=1):
            _process_all_available(source_query)
            if range_number % _RANGES_AHEAD == 0:
                _process_all_available(*downstream_queries)
        _process_all_available(source_query, *downstream_queries)
    finally:
        for query in (source_query, *downstream_queries):
            query.stop()


def drain(*queries: StreamingQuery) -> None:
    """Process all available input, then stop the queries. Pass them in source-to-sink order."""
    try:
        _process_all_available(*queries)
    finally:
        for query in queries:
            query.stop()


def _process_all_available(*queries: StreamingQuery) -> None:
    for query in queries:
        # The first call can return early if a source poll started before the new input arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        if not query.isActive:
            raise query.exception() or RuntimeError(
                f"{query.name} stopped before its input ended"
            )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger: timedelta | None,
) -> StreamingQuery:
    writer = writer.queryName(checkpoint_dir).option(
        "checkpointLocation", f"{checkpoint_dir}/progress"
    )
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_duration(trigger))
    with _QUERY_START_LOCK:
        defaults = _get_stream_defaults(spark)
        try:
            for key, value in defaults.items():
                spark.conf.set(key, value)
            # The query copies the session config on start.
            return writer.start()
        finally:
            for key in defaults:
                spark.conf.unset(key)


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming config for keys that are not already set on the session."""
    defaults = {
        # Streams cannot coalesce shuffle partitions, and each one commits its state in every batch.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Merge a hot key's events into sessions before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if (
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        == _ROCKSDB_PROVIDER
    ):
        # Keep state on disk rather than on the heap, in one store per join. Checkpoint only changes.
        defaults[_STATE_STORE_PROVIDER_KEY] = _ROCKSDB_PROVIDER
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
        defaults[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _strip_watermark_metadata(schema: StructType) -> StructType:
    """Return the schema without column metadata, which may include a watermark."""
    return StructType([StructField(field.name, field.dataType) for field in schema])
