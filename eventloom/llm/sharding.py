"""Split a corpus into contiguous shards of roughly equal byte size using built-in Spark functions.

Documents are ordered by text hash and then by id, which mixes the sources and keeps duplicate texts
adjacent. Prefix sums give each document its byte offset, and the total byte range is split into
equal intervals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    struct,
)

from eventloom.llm.prefix_sums import with_prefix_sums
from eventloom.llm.texts import identity, text_bytes
from eventloom.operators.skew import lookup_join
from eventloom.workspace import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Return a manifest that assigns each document a shard and a slot within it.

    The columns are ``doc_id``, ``text_hash``, ``text_crc32``, ``size``, ``shard`` and ``slot``.
    A document's size is its UTF-8 byte length plus one for a separator, so null and empty texts
    have size 1. It is assigned to the shard containing its midpoint. Slots start at 0 in each shard.

    Duplicate texts share a shard if their combined size is within a threshold: ``tolerance`` times
    the mean shard size, or the largest document size if that is greater. Larger groups are split
    like any other documents. No shard differs from the mean size by more than this threshold, but
    a very long text or a very small table can leave shards empty.

    Every row gets its own slot, including duplicates and rows with a null id. Empty input produces
    an empty manifest. The texts are read once and never shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sizes_df = materialize(
        docs.select(
            identity().alias("document"),
            crc32(text_bytes()).alias("text_crc32"),
            (length(text_bytes()).cast("long") + 1).alias("size"),
        ).select("document.*", "text_crc32", "size")
    )
    total_bytes, max_doc_bytes = sizes_df.selectExpr(
        "nvl(sum(size), 1)", "nvl(max(size), 1)"
    ).first()
    offsets_df = materialize(
        with_prefix_sums(
            sizes_df, ["text_hash", "doc_id"], offset=col("size"), place=lit(1)
        )
    )

    shard = _shard_by_midpoint(num_shards, total_bytes)
    # Each boundary splits at most one group, so both broadcast tables have at most one row per shard.
    group_shards_df = (
        offsets_df.groupBy("text_hash")
        .agg(
            F.min("offset").alias("offset"),
            F.sum("size").alias("size"),
            (F.min(shard) < F.max(shard)).alias("is_parted"),
        )
        .where(
            col("is_parted")
            & (col("size") <= max(max_doc_bytes, tolerance * total_bytes / num_shards))
        )
        .select("text_hash", shard.alias("group_shard"))
    )
    sharded_df = offsets_df.join(
        broadcast(group_shards_df), "text_hash", "left"
    ).withColumn("shard", coalesce("group_shard", shard))
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("place").alias("first_place")
    )
    return sharded_df.join(broadcast(shard_starts_df), "shard").selectExpr(
        *sizes_df.columns, "shard", "place - first_place AS slot"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write documents to a new directory as Parquet, partitioned by ``shard``, sorted by ``slot``.

    A large shard is written by several tasks. Columns named ``shard`` or ``slot`` are replaced.
    """
    records = docs.drop("shard", "slot").select(
        identity().alias("key"), struct("*").alias("row")
    )
    assignments = manifest.selectExpr(
        "struct(doc_id, text_hash) AS key", "shard", "slot"
    )
    (
        lookup_join(assignments, records.dropDuplicates(["key"]), ["key"])
        .select("row.*", "shard", "slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def _shard_by_midpoint(num_shards: int, total_bytes: int) -> Column:
    doubled_midpoint = "CAST(2 * offset + size AS DECIMAL(20))"
    return expr(f"int({doubled_midpoint} * {num_shards} DIV {2 * total_bytes})")
