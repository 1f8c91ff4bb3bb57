"""Running totals in a global order, without sorting a table or a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from eventloom.operators.skew import get_shuffle_partitions
from eventloom.workspace import materialize


def with_prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``, grouped by ``group_cols``.

    Rows are range-partitioned evenly. Each partition computes local prefix sums, offset by the
    totals of the preceding partitions. The result does not depend on the partition boundaries.
    Rows that tie on ``order_cols`` are accumulated one at a time. ``df`` is scanned twice.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = materialize(
        df.withColumns(values)
        .repartitionByRange(num_partitions, *group_cols, *order_cols)
        .withColumn("_partition", spark_partition_id())
    )
    local_window = Window.partitionBy("_partition", *group_cols).orderBy(*order_cols)
    local_sums_df = (
        partitioned_df.repartitionById(num_partitions, "_partition")
        .withColumns(
            {name: _exclusive_prefix_sum(name, local_window) for name in values}
        )
        .withColumn("_place", struct(*group_cols, "_partition"))
        .join(
            broadcast(
                _compute_partition_offsets(partitioned_df, group_cols, list(values))
            ),
            "_place",
            "left",
        )
    )
    return local_sums_df.select(
        *(name for name in df.columns if name not in values),
        *(expr(f"{name} + coalesce(_start.{name}, 0)").alias(name) for name in values),
    )


def _compute_partition_offsets(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute offsets for each partition's first and last groups, as only these can span partitions."""
    group_total = struct(*group_cols, *value_cols)
    boundary_groups_df = (
        df.groupBy("_partition", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .groupBy("_partition")
        .agg(
            array_distinct(array(F.min(group_total), F.max(group_total))).alias(
                "groups"
            )
        )
        .select("_partition", inline("groups"))
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_partition")
    offsets = struct(
        *(_exclusive_prefix_sum(name, offset_window).alias(name) for name in value_cols)
    )
    join_key = struct(*group_cols, "_partition")
    return boundary_groups_df.select(join_key.alias("_place"), offsets.alias("_start"))


def _exclusive_prefix_sum(name: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(name).over(preceding_window), lit(0))
