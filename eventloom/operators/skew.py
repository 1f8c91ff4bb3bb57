"""Hot key detection and salted joins for skewed data.

A single process id can account for a third of all rows. Each operator first counts rows per key,
which shuffles only pre-aggregated hashes. If no key is hot, Spark's default plan is used.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

ROWS_PER_TASK_CONF = "spark.eventloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# Assumed row size, used to skip skew detection for inputs small enough for one task.
_BYTES_PER_ROW = 40
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Several small splits per shuffle partition balance the load better than one large split.
_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 16_384

_SALT_COLUMNS = ("_left_lane", "_right_lane")


@dataclass(frozen=True)
class HotKey:
    """A key with too much work for one task, and the number of splits (``pieces``) it needs."""

    key_hash: int
    rows: int
    partners: int
    pieces: int


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], partners: DataFrame | None = None
) -> list[HotKey]:
    """Return the keys whose workload exceeds ``spark.eventloom.rowsPerTask``.

    A key's workload is its row count, multiplied by its row count in ``partners`` (the other side
    of a join) if given.

    Let ``n`` be four times the number of shuffle partitions, capped at 16,384. The result has at
    most ``n`` keys and ``2 * n`` splits in total, regardless of data size. A key excluded by this
    limit ranks below ``n`` others, so it accounts for less than ``1 / n`` of the workload.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    # Small inputs can still produce many pairs, so always check for skew when partners is given.
    if (
        partners is None
        and _estimate_input_bytes(rows) <= rows_per_task * _BYTES_PER_ROW
    ):
        return []

    max_hot_keys = min(
        _SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MAX_SPLITS
    )
    key_hash = _key_hash(keys).alias("key_hash")
    hashes_df = rows.select(key_hash, lit(False).alias("is_partner"))
    if partners is not None:
        hashes_df = hashes_df.union(partners.select(key_hash, lit(True)))
    top_keys = (
        hashes_df.groupBy("key_hash")
        .agg(
            expr("greatest(count_if(NOT is_partner), 1) AS own"),
            expr("greatest(count_if(is_partner), 1) AS partners"),
        )
        .selectExpr("*", "double(own) * partners AS work")
        .where(f"work > {rows_per_task}")
        .orderBy(desc("work"))
        .limit(max_hot_keys)
        .collect()
    )
    work_per_split = max(
        rows_per_task / _SPLITS_PER_PARTITION,
        sum(key.work for key in top_keys) / max_hot_keys,
    )
    return [
        HotKey(
            key.key_hash, key.own, key.partners, math.ceil(key.work / work_per_split)
        )
        for key in top_keys
        if key.work > work_per_split
    ]


def build_hot_key_table(
    spark: SparkSession, hot_keys: Sequence[HotKey], **columns: list
) -> DataFrame:
    """Build a numeric lookup table with one row per hot key, for :func:`with_hot_key_columns`."""
    table = {"_key_hash": [key.key_hash for key in hot_keys], **columns}
    rows_json = json.dumps(
        [dict(zip(table, row)) for row in zip(*table.values(), strict=True)]
    )
    fields = ", ".join(
        f"{name} {'DOUBLE' if isinstance(values[0], float) else 'BIGINT'}"
        for name, values in table.items()
    )
    rows_array = from_json(lit(rows_json), f"ARRAY<STRUCT<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def with_hot_key_columns(
    rows: DataFrame, keys: Sequence[str], hot_key_table: DataFrame
) -> DataFrame:
    """Left join a table with one row per hot key. Its columns are null for all other keys.

    The table is broadcast, which is safe because :func:`find_hot_keys` bounds its size.
    """
    return rows.withColumn("_key_hash", _key_hash(keys)).join(
        broadcast(hot_key_table), "_key_hash", "left"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per key.

    Rows with a hot key are salted, and the matching lookup rows are replicated for each salt value.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    rows, lookup = _salt_join_sides(
        rows, lookup, keys, hot_keys, [key.pieces for key in hot_keys]
    )
    return rows.join(lookup, [*keys, *_SALT_COLUMNS], how).drop(*_SALT_COLUMNS)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Inner join on keys that may be skewed on either side.

    Hot keys are salted on both sides so that each salt pair gets a similar number of rows from each
    side, which minimizes replication. With ``distinct``, both sides are deduplicated first.
    """
    hot_keys = find_hot_keys(left, keys, partners=right)
    if distinct:
        # Without hot keys, reuse the join's shuffle. With them, deduplicate map-side first.
        left, right = (
            (s if hot_keys else s.repartition(*keys)).distinct() for s in (left, right)
        )
    if not hot_keys:
        return left.join(right, list(keys))
    left_salt_counts = [
        min(key.pieces, math.ceil(math.sqrt(key.pieces * key.rows / key.partners)))
        for key in hot_keys
    ]
    # Salted partitions have small inputs but large outputs. Set the partition count explicitly so
    # that Spark does not coalesce them.
    num_partitions = max(
        get_shuffle_partitions(left.sparkSession), sum(key.pieces for key in hot_keys)
    )
    salted_sides = _salt_join_sides(left, right, keys, hot_keys, left_salt_counts)
    salted_key = struct(*keys, *_SALT_COLUMNS).cast(
        salted_sides[0].select(*keys, *_SALT_COLUMNS).schema.toNullable()
    )
    left, right = (
        side.dropna(subset=keys)
        .withColumn("_tile", salted_key)
        .repartition(num_partitions, "_tile")
        for side in salted_sides
    )
    return left.join(right.drop(*keys), "_tile").drop("_tile", *_SALT_COLUMNS)


def repartition_small_input(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition input that is too small to use every core, to parallelize costly per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or _estimate_input_bytes(rows) >= num_cores * _MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(num_cores, *keys)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest source table of ``rows`` without triggering a job."""
    leaf_nodes = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return max(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def _hashable_columns(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield the columns and struct fields without map or variant types, which Spark cannot hash."""
    for field in schema:
        path = f"{prefix}`{field.name.replace('`', '``')}`"
        if not re.search(r"map<|variant\b(?!:)", field.dataType.simpleString()):
            yield path
        elif isinstance(field.dataType, StructType) and not prefix:
            yield from _hashable_columns(field.dataType, f"{path}.")


def _salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[HotKey],
    left_salt_counts: list[int],
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides so that each matching pair of rows shares exactly one salted key."""
    right_salt_counts = [
        max(1, key.pieces // count) for key, count in zip(hot_keys, left_salt_counts)
    ]
    salt_counts_df = build_hot_key_table(
        left.sparkSession,
        hot_keys,
        _left_lanes=left_salt_counts,
        _right_lanes=right_salt_counts,
    )

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # The salt is deterministic, so a retried task assigns the same values. Adding the
        # partition id spreads even large numbers of identical rows across salt values.
        row_hash = (
            F.hash(*_hashable_columns(rows.schema)).cast("long") + spark_partition_id()
        )
        salt = coalesce(pmod(row_hash, col(f"_{side}_lanes")), lit(0))
        other_salts = expr(f"explode(sequence(0L, nvl(_{other_side}_lanes, 1) - 1))")
        return with_hot_key_columns(rows, keys, salt_counts_df).select(
            *rows.columns,
            salt.alias(f"_{side}_lane"),
            other_salts.alias(f"_{other_side}_lane"),
        )

    return add_salt(left, "left", "right"), add_salt(right, "right", "left")
