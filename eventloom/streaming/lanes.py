"""Key salting to spread hot process ids across a streaming join's state partitions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    input_file_name,
    lit,
    pmod,
    sequence,
    unix_millis,
    when,
)

from eventloom.filesystem import SharedPath
from eventloom.operators.envelopes import RECORD_KEY
from eventloom.operators.pairs import event_time_bucket
from eventloom.operators.skew import get_rows_per_task, get_shuffle_partitions
from eventloom.settings import Settings

_SAMPLES_PER_SALT_BUCKET = 10
# Each row joins with every start in its window, so a bucket should have far fewer rows than a task.
_SALT_BUCKETS_PER_TASK = 200
_MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class SaltBuckets:
    """Salt bucket counts per id. Events are hashed to one bucket; starts are replicated to all.

    Attributes:
        usual: Default bucket count for ids that are not known hot keys. A value above one guards
            against unexpected skew, at the cost of replicating every start event.
        busy: Bucket count for each known hot key.
    """

    usual: int = 8
    busy: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls,
        records: DataFrame,
        settings: Settings,
        add_ids: Callable[[DataFrame], DataFrame] | None = None,
        default_buckets: int = 1,
    ) -> SaltBuckets:
        """Estimate bucket counts from each id's peak share of any one window of ``records``.

        A full window gets two buckets per shuffle partition, capped by row count to avoid tiny
        buckets. Shares are estimated from a sample, to which ``add_ids`` adds ``bpi_id``. They
        affect only partitioning, never the join result.
        """
        spark = records.sparkSession
        total_buckets = 2 * get_shuffle_partitions(spark)
        rows_per_bucket = max(get_rows_per_task(spark) // _SALT_BUCKETS_PER_TASK, 1)
        fraction = min(_SAMPLES_PER_SALT_BUCKET / rows_per_bucket, 1.0)
        sample = records.sample(fraction, seed=0).withColumn(
            "event_ms", unix_millis("event_time")
        )
        counts = (
            (add_ids(sample) if add_ids else sample)
            .where("bpi_id IS NOT NULL")
            .groupBy(event_time_bucket(settings.window_ms).alias("slot"), "bpi_id")
            .count()
        )
        bucket_count_sql = f"int(max(ceil(least(count * {total_buckets} / everyone, count / {fraction * rows_per_bucket}))))"
        hot_keys = (
            counts.join(
                counts.groupBy("slot").agg(F.sum("count").alias("everyone")), "slot"
            )
            .groupBy("bpi_id")
            .agg(expr(bucket_count_sql).alias("lanes"))
            .where(col("lanes") > default_buckets)
            .orderBy(desc("lanes"), "bpi_id")
        )
        return cls(default_buckets, dict(hot_keys.take(_MAX_HOT_KEYS)))

    def pinned(self, spark: SparkSession, checkpoint: str) -> SaltBuckets:
        """Return the bucket counts stored with the checkpoint, saving these on first use.

        The checkpoint's state is partitioned by these counts, so they must never change.
        """
        config_path = SharedPath(spark, f"{checkpoint}/lanes.json")
        if not config_path.exists():
            config_path.publish_text(json.dumps(asdict(self)))
        return SaltBuckets(**json.loads(config_path.read_text()))

    def of_event(self, has_copies: bool) -> Column:
        """Return an event's salt. Duplicates are spread by input file, which is stable on retry."""
        file_columns = [input_file_name()] if has_copies else []
        return pmod(F.hash(*RECORD_KEY, *file_columns), self._count())

    def of_start(self) -> Column:
        """Explode a start event into one row per salt bucket of its id."""
        return explode(sequence(lit(0), self._count() - 1))

    def _count(self) -> Column:
        count_expr = lit(self.usual)
        for num_buckets in sorted(set(self.busy.values())):
            ids = [
                process_id
                for process_id, count in self.busy.items()
                if count == num_buckets
            ]
            count_expr = when(col("bpi_id").isin(ids), num_buckets).otherwise(
                count_expr
            )
        return count_expr
