"""Replay stored rows as a stream in their original arrival order.

Rows are staged in the stream's source directory in increments called *deliveries*. Each run stages
only rows that no earlier run has staged, so a job restarted on a table that has grown resumes where
it stopped. New rows must have arrived after the existing ones, as they would in a topic.

A delivery has one partition per arrival *range*, which is visible to the stream once released.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, spark_partition_id
from pyspark.sql.types import StringType, TimestampType

from eventloom.filesystem import SharedPath
from eventloom.workspace import materialize

MIN_REPLAY_BATCHES = "spark.eventloom.minReplayBatches"
DEFAULT_MIN_REPLAY_BATCHES = 2

_RANGE_COLUMN = "arrival_range"
# Identifies a staged row's source file. A rewritten file gets a new fingerprint.
_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class InputClosedError(RuntimeError):
    """Raised when new rows arrive after a stream's input has been marked as ended."""


@dataclass(frozen=True)
class Replay:
    """A ``stream`` of stored rows, driven by :func:`eventloom.streaming.runtime.run_replay`."""

    stream: DataFrame
    root: SharedPath

    def releases(self) -> Iterator[str]:
        """Release each pending range in order with a single rename, and yield its path."""
        pending = (
            path.split(f"/{_RANGE_COLUMN}=")
            for path in self.root.glob(f"delivery-*/{_RANGE_COLUMN}=*")
        )
        for delivery, range_id in sorted(
            (delivery, int(range_id)) for delivery, range_id in pending
        ):
            released_dir = self.root / delivery / f"released-{range_id}"
            (self.root / delivery / f"{_RANGE_COLUMN}={range_id}").publish_as(
                released_dir
            )
            yield released_dir.location


def replay(
    df: DataFrame,
    order_by: Sequence[str],
    replay_dir: str,
    subset: str = "all",
    ends: bool = False,
) -> Replay:
    """Stage the new rows of ``df`` in ``replay_dir`` and return a replay of all rows staged there.

    Rows are assigned to micro-batches in ``order_by`` order, and those columns must also uniquely
    identify a record. Each range has one file per core, so a larger table produces more batches
    rather than larger ones, and state expires as the replay runs. Each selection from the same
    table needs its own ``subset`` name.

    If ``ends`` is set, a blank sentinel row with a far-future timestamp is appended. It advances
    the watermark past every open window, and its own window never closes. Adding rows after that
    raises :class:`InputClosedError`.
    """
    spark = df.sparkSession
    root = SharedPath(spark, replay_dir)
    files_per_range = spark.sparkContext.defaultParallelism
    last_delivery = root.last("delivery-*") or "delivery-0"
    new_df = _find_undelivered_rows(df, order_by, root, subset)
    is_closed = last_delivery.endswith("-end")
    if is_closed and new_df is not None:
        raise InputClosedError(
            f"the input of {replay_dir} has ended; new rows need a new target"
        )
    if ends and not is_closed:
        new_df = _append_end_marker(
            _with_file_fingerprint(df).limit(0) if new_df is None else new_df
        )
    if new_df is not None:
        min_batches = int(
            spark.conf.get(MIN_REPLAY_BATCHES, str(DEFAULT_MIN_REPLAY_BATCHES))
        )
        num_files = max(min_batches * files_per_range, new_df.rdd.getNumPartitions())
        # The partition id is a tiebreaker, so even large groups with equal sort keys can be split.
        partitioned_df = new_df.repartitionByRange(
            num_files, *order_by, spark_partition_id()
        ).withColumn(_RANGE_COLUMN, floor(spark_partition_id() / files_per_range))
        temp_dir = root / f"draft-{uuid4().hex}"
        delivery_id = int(last_delivery.split("-")[1]) + 1
        partitioned_df.write.partitionBy(_RANGE_COLUMN).parquet(temp_dir.location)
        temp_dir.publish_as(
            root / f"delivery-{delivery_id:015d}-{subset}-{'end' if ends else 'more'}"
        )
    reader = spark.readStream.schema(df.schema)
    return Replay(reader.parquet(f"{replay_dir}/delivery-*/released-*"), root)


def replay_as_single_batch(
    df: DataFrame, key_cols: Sequence[str], replay_dir: str
) -> DataFrame:
    """Return a stream that emits all new rows of ``df`` in the run's first micro-batch."""
    spark = df.sparkSession
    root = SharedPath(spark, replay_dir)
    if (new_df := _find_undelivered_rows(df, key_cols, root, "all")) is not None:
        delivery_id = uuid4().hex
        new_df.write.parquet(f"{replay_dir}/draft-{delivery_id}")
        (root / f"draft-{delivery_id}").publish_as(
            root / f"delivery-{delivery_id}-all-more"
        )
    return spark.readStream.schema(df.schema).parquet(f"{replay_dir}/delivery-*")


def _find_undelivered_rows(
    df: DataFrame, key_cols: Sequence[str], root: SharedPath, subset: str
) -> DataFrame | None:
    """Return the rows not yet staged, or None if deliveries exist and contain every row.

    Only new or modified files are read in full.
    """
    df = _with_file_fingerprint(df)
    delivery_glob = f"delivery-*-{subset}-*"
    if not root.last(delivery_glob):
        return df
    reader = df.sparkSession.read.schema(df.schema)
    delivered_df = reader.parquet(
        f"{root.location}/{delivery_glob}", recursiveFileLookup=True
    )
    known_fingerprints = delivered_df.select("_origin").where("_origin != 0").distinct()
    new_fingerprints = (
        df.select("_origin").distinct().subtract(known_fingerprints).collect()
    )
    if not new_fingerprints:
        return None
    changed_df = df.where(
        f"_origin IN ({', '.join(str(value) for (value,) in new_fingerprints)})"
    )
    overlap_df = delivered_df.where(
        col(key_cols[0]) >= changed_df.agg(F.min(key_cols[0])).scalar()
    )
    new_df = materialize(changed_df.join(overlap_df, list(key_cols), "left_anti"))
    return None if new_df.isEmpty() else new_df


def _with_file_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_origin", expr(_FILE_FINGERPRINT_EXPR if df.inputFiles() else "0L")
    )


def _append_end_marker(df: DataFrame) -> DataFrame:
    sentinels = {
        TimestampType(): expr("TIMESTAMP '9999-01-01 00:00:00Z'"),
        StringType(): lit(""),
    }
    marker_cols = [
        sentinels.get(c.dataType, lit(None).cast(c.dataType)).alias(c.name)
        for c in df.schema
    ]
    return df.union(df.sparkSession.range(0, 1, numPartitions=1).select(*marker_cols))
