"""Exact deduplication using an extendible hash index stored in the shared folder.

A text's hash is its *key*. The key's leading bits select a directory slot, which points to a
bucket. A bucket that exceeds its byte capacity is split, and the directory doubles when the split
needs more slots. Each *owner* task processes a range of buckets and resolves hash collisions by
chaining and comparing bytes, so texts are never treated as duplicates on their keys alone.

An index folder contains:

* ``entries``: one row per distinct text, including the retained input row; one file per owner.
* ``members``: one row per input row, with the SHA-256 that references its entry.
* ``directory.json``, which is written last.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from eventloom.filesystem import SharedPath
from eventloom.llm.texts import text_bytes
from eventloom.llm.workers import limit_arrow_batch_size, share
from eventloom.operators.skew import lookup_join, get_shuffle_partitions
from eventloom.workspace import new_scratch_path

BUCKET_BYTES = 64 * 1024 * 1024
KEY_BITS = 63

# Caps the size of the directory and its histogram. Allows 256 TB at the default bucket size.
_MAX_DEPTH = 22
_BYTES_PER_ENTRY = 200
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class BucketDirectory:
    """A directory of ``2 ** depth`` slots, each with its bucket's local depth (key prefix bits)."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return each slot's bucket id, which is the index of that bucket's first slot."""
        return np.arange(len(self.local_depths)) & -(
            1 << self.depth - self.local_depths
        )

    def split_to_fit(self, range_sizes: np.ndarray, capacity: float) -> BucketDirectory:
        """Split buckets until each fits within ``capacity`` or covers a single key range.

        ``range_sizes`` holds the bytes per equal-width key range. Its length is a power of two.
        """
        max_depth = len(range_sizes).bit_length() - 1
        directory = self
        while True:
            depths = directory.local_depths
            buckets = directory.buckets()
            bucket_sizes = np.bincount(
                buckets, range_sizes.reshape(len(depths), -1).sum(axis=1)
            )
            needs_split = (bucket_sizes[buckets] > capacity) & (depths < max_depth)
            if not needs_split.any():
                return directory
            depths = depths + needs_split
            directory = BucketDirectory(
                depths.repeat(2) if depths.max() > directory.depth else depths
            )

    def owners(self, range_sizes: np.ndarray, n_tasks: int) -> np.ndarray:
        """Assign each slot to a task, balancing bytes across contiguous ranges of whole buckets."""
        slot_sizes = range_sizes.reshape(len(self.local_depths), -1).sum(axis=1)
        start_fractions = (slot_sizes.cumsum() - slot_sizes) / (range_sizes.sum() + 1)
        return (start_fractions[self.buckets()] * n_tasks).astype(np.int32)


class HashIndex:
    """An index of the distinct texts in a corpus and the rows that contain them.

    Texts are compared byte for byte, with null treated as empty. Among duplicates, the row with the
    highest ``doc_id`` is retained; null ids rank lowest. Identical rows each count towards the
    group size and get the same verdict, but only one is retained. Empty input gives an empty index.
    A text may exceed the bucket size.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open the index that :meth:`build` or :meth:`extended` wrote to ``path``."""
        metadata = json.loads(SharedPath(spark, f"{path}/directory.json").read_text())
        self.directory = BucketDirectory(np.array(metadata["local_depths"]))
        self.bucket_bytes = metadata["bucket_bytes"]
        self.key_bits = metadata["key_bits"]
        self.entries = spark.read.parquet(f"{path}/entries")
        self.members = spark.read.parquet(f"{path}/members")

    @staticmethod
    def build(
        docs: DataFrame,
        path: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Index ``docs`` at a new ``path``, defaulting to an application-scoped scratch path.

        Each task holds one bucket in memory at a time. Lowering ``key_bits`` causes more hash
        collisions but does not change the results.
        """
        directory = BucketDirectory(np.zeros(1, np.int64))
        return _write_index(
            *_build_entries_and_members(docs, key_bits),
            directory,
            path,
            bucket_bytes,
            key_bits,
        )

    def extended(self, docs: DataFrame, path: str | None = None) -> HashIndex:
        """Build a new index of the existing rows plus ``docs``, extending the bucket directory."""
        entries, members = _build_entries_and_members(docs, self.key_bits)
        return _write_index(
            entries.unionByName(self.entries.select(*entries.columns)),
            members.unionByName(self.members),
            self.directory,
            path,
            self.bucket_bytes,
            self.key_bits,
        )

    def documents(self) -> DataFrame:
        """Return the deduplicated rows with all their original columns."""
        full_row = col("row").withField("text", col("text"))
        return self.entries.select(full_row.alias("row")).select("row.*")

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row."""
        duplicates_df = self.entries.where("copies > 1").selectExpr(
            "sha256", "doc_id AS best", "copies"
        )
        joined_df = lookup_join(
            self.members, duplicates_df, ["sha256"], "left"
        ).withColumn("keep_id", expr("if(copies IS NULL, doc_id, best)"))
        return joined_df.selectExpr(
            "doc_id",
            "keep_id",
            "coalesce(copies, 1) AS group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(sha256)) AS text_sha256",
        )


def _build_entries_and_members(
    docs: DataFrame, key_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Build one entry and one member record per input row, before deduplication."""
    hash_prefix = shiftrightunsigned(xxhash64(text_bytes()), 64 - key_bits)
    entries = docs.select(
        shiftleft(hash_prefix, KEY_BITS - key_bits).alias("key"),
        "doc_id",
        lit(1).cast("long").alias("copies"),
        col("text").cast("string").alias("text"),
        struct("*").withField("text", lit(None).cast("string")).alias("row"),
    )
    size = length(text_bytes()).cast("long") + _BYTES_PER_ENTRY
    return entries, _with_sha256(entries).select(
        "key", "doc_id", "sha256", size.alias("size")
    )


def _with_sha256(entries: DataFrame) -> DataFrame:
    return entries.withColumn("sha256", unhex(sha2(text_bytes(), 256)))


def _write_index(
    entries: DataFrame,
    members: DataFrame,
    directory: BucketDirectory,
    path: str | None,
    bucket_bytes: int,
    key_bits: int,
) -> HashIndex:
    spark = entries.sparkSession
    path = path or new_scratch_path(spark)
    n_tasks = get_shuffle_partitions(spark)
    members.write.parquet(f"{path}/members")
    members = spark.read.schema(members.schema).parquet(f"{path}/members")

    range_sizes = _compute_range_sizes(members, directory.depth, bucket_bytes, n_tasks)
    capacity = min(bucket_bytes, range_sizes.sum() / (_BUCKETS_PER_TASK * n_tasks))
    directory = directory.split_to_fit(range_sizes, capacity)
    routes = share(
        spark,
        (directory.buckets().astype(np.int32), directory.owners(range_sizes, n_tasks)),
    )

    limit_arrow_batch_size(spark)
    routed_schema = entries.withColumns({"bucket": lit(0), "owner": lit(0)}).schema
    deduped_df = (
        entries.mapInArrow(
            partial(_route_entries, routes, directory.depth, bucket_bytes),
            routed_schema,
        )
        .repartitionById(n_tasks, "owner")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_deduplicate_buckets, bucket_bytes), routed_schema)
    )
    _with_sha256(deduped_df).drop("owner").write.parquet(
        f"{path}/entries", compression="zstd"
    )

    depths = directory.local_depths.tolist()
    metadata = {
        "bucket_bytes": bucket_bytes,
        "key_bits": key_bits,
        "local_depths": depths,
    }
    SharedPath(spark, f"{path}/directory.json").publish_text(json.dumps(metadata))
    return HashIndex(spark, path)


def _compute_range_sizes(
    members: DataFrame, min_depth: int, bucket_bytes: int, n_tasks: int
) -> np.ndarray:
    """Estimate the deduplicated bytes per equal-width key range, with several ranges per bucket."""
    total_bytes = members.selectExpr("nvl(sum(size), 0)").first()[0]
    n_buckets = max(total_bytes / bucket_bytes, _BUCKETS_PER_TASK * n_tasks)
    range_bits = max(min_depth, min(math.ceil(math.log2(n_buckets)) + 2, _MAX_DEPTH))
    histogram = (
        members.groupBy("key")
        .agg(F.max("size").alias("size"))
        .groupBy(shiftright("key", KEY_BITS - range_bits).alias("range"))
        .agg(F.sum("size").alias("load"))
        .toArrow()
    )
    return np.bincount(
        histogram["range"].to_numpy(), histogram["load"].to_numpy(), 1 << range_bits
    )


def _route_entries(
    routes: Broadcast, depth: int, bucket_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add bucket and owner ids, deduplicating map-side first to avoid skew from frequent texts."""
    buckets, owners = routes.value
    for buffer in _buffer_batches(batches, bucket_bytes // 4):
        entries = _merge_duplicates(buffer)
        slots = entries["key"].to_numpy() >> KEY_BITS - depth
        bucketed = entries.append_column("bucket", pa.array(buckets[slots]))
        yield from bucketed.append_column("owner", pa.array(owners[slots])).to_batches()


def _deduplicate_buckets(
    bucket_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate entries sorted by bucket, keeping only one bucket's distinct texts in memory."""

    def iter_bucket_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            buckets, starts = np.unique(batch["bucket"].to_numpy(), return_index=True)
            for bucket, (start, end) in zip(buckets, pairwise([*starts, len(batch)])):
                yield bucket, batch[start:end]

    for _, slices in groupby(iter_bucket_slices(), itemgetter(0)):
        deduped: list[pa.RecordBatch] = []
        for buffer in _buffer_batches(map(itemgetter(1), slices), bucket_bytes):
            deduped = _merge_duplicates(deduped + buffer).to_batches()
        yield from deduped


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _merge_duplicates(batches: list[pa.RecordBatch]) -> pa.Table:
    """Keep the entry with the highest ``doc_id`` for each distinct text, summing ``copies``."""
    entries = pa.Table.from_batches(batches)
    keys = entries["key"].to_numpy().tolist()
    texts = entries["text"].fill_null("")
    copies = entries["copies"].to_numpy().copy()
    chains: dict[int, list[int]] = {}
    for row_idx in (
        pc.sort_indices(entries, [("doc_id", "descending")]).to_numpy().tolist()
    ):
        chain = chains.setdefault(keys[row_idx], [])
        for retained_idx in chain:
            if texts[retained_idx] == texts[row_idx]:
                copies[retained_idx] += copies[row_idx]
                copies[row_idx] = 0
                break
        else:
            chain.append(row_idx)
    col_idx = entries.schema.get_field_index("copies")
    return entries.set_column(col_idx, entries.field(col_idx), pa.array(copies)).filter(
        copies > 0
    )
