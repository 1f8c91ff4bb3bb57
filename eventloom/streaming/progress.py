"""Per-partition read progress for a topic: the last consumed offset and the *stream time*.

Stream time is the maximum event time seen so far. Each partition must arrive in offset order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventloom.functions.times import ms_between
from eventloom.operators.sequences import Sequences, before, overall

PROGRESS_SCHEMA = "partition_no BIGINT, msg_offset BIGINT, event_time TIMESTAMP"
OFFSET_ORDER = ("msg_offset", "partition_no")


def filter_unread(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the deduplicated records past the offsets in ``progress``.

    Adds the ``stream_time`` before each record, and ``behind_ms``, the record's lag behind it.
    """
    # Include each partition's progress as an extra row that carries its last consumed offset.
    progress_rows = progress.withColumn("last_offset", col("msg_offset"))
    combined = records.unionByName(progress_rows, allowMissingColumns=True)
    return (
        Sequences.of(
            combined, ["partition_no"], ["msg_offset", "last_offset"], distinct=True
        )
        .running(
            stream_time=before("max", "event_time"), read=overall("max", "last_offset")
        )
        .rows.where("msg_offset IS NOT NULL AND (read IS NULL OR msg_offset > read)")
        .select(*records.columns, "stream_time")
        .withColumn("behind_ms", ms_between("event_time", "stream_time"))
    )


def advance_progress(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each partition's last offset and stream time after consuming ``records``."""
    return (
        records.unionByName(progress, allowMissingColumns=True)
        .groupBy("partition_no")
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            F.max("event_time").alias("event_time"),
        )
    )
