"""SimHash near-duplicate detection using a self-join on a binary trie of fingerprints.

Fingerprints are deduplicated first, so any number of copies becomes a single leaf. The trie is then
partitioned, as deeply as needed, into branches of bounded size. A self-join on the branch prefixes
finds candidate branch pairs, and tasks search each pair for similar fingerprints. The search is
exact: no match within the maximum Hamming distance is missed.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    isnull,
    min_by,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from eventloom.llm.bit_trie import BitTrie
from eventloom.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    find_connected_components,
)
from eventloom.llm.texts import iter_text_blocks, identity, text_bytes
from eventloom.llm.workers import batch_function
from eventloom.operators.skew import lookup_join, get_shuffle_partitions
from eventloom.workspace import materialize, materialize_and_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BRANCH_SIZE = 2_000_000

_HASH_SEED = 42
_LEVELS_PER_COUNT = 8
_MIN_BRANCH_SIZE = 2_000


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of each full text.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, duplicates included. A text with too few words is
    treated as one shingle. A null text or a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprint_udf = batch_function(
        docs.sparkSession, compute_fingerprints, pa.int64()
    )
    return docs.withColumn("fingerprint", fingerprint_udf(text_bytes()))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the minimum id in the connected component. Texts without words are matched like any others.
    Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are
    null. Empty input produces an empty result.
    """
    hashed_df = with_fingerprint(docs, shingle_words).select(
        identity().alias("key"), "fingerprint"
    )
    return with_component(
        materialize(hashed_df.select("key.*", "fingerprint")), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per component of :func:`find_near_duplicates`."""
    sort_key = struct(isnull("doc_id"), "doc_id", "text_hash")
    canonical_keys = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("leader")
        .agg(min_by(struct("doc_id", "text_hash"), sort_key).alias("key"))
    )
    records = docs.select(identity().alias("key"), struct("*").alias("row"))
    # An inner join reuses the shuffle from deduplication.
    return records.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")


def with_component(
    df: DataFrame, max_distance: int, branch_size: int = BRANCH_SIZE
) -> DataFrame:
    """Add connected component labels to rows with ``doc_id`` and ``fingerprint``.

    ``component_id`` is the component's minimum id and ``leader`` is its minimum fingerprint. A task
    holds two branches of at most ``branch_size`` fingerprints at a time. ``df`` is read more than
    once.
    """
    distinct, count = materialize_and_count(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), expr("true AS seen")
        ),
        "seen",
    )
    rows_per_partition = math.ceil(count / get_shuffle_partitions(df.sparkSession))
    max_branch_size = min(branch_size, max(rows_per_partition, _MIN_BRANCH_SIZE))
    edges = _build_edges(
        distinct.select("fingerprint"), count, max_distance, max_branch_size
    )
    components = find_connected_components(edges).toDF("fingerprint", "leader")
    membership_df = materialize(
        distinct.join(components, "fingerprint", "left").selectExpr(
            "fingerprint", "least_id", "coalesce(leader, fingerprint) AS leader"
        )
    )
    component_ids = membership_df.groupBy("leader").agg(
        F.min("least_id").alias("component_id")
    )
    lookup_df = lookup_join(membership_df.drop("least_id"), component_ids, ["leader"])
    return lookup_join(df.drop("leader", "component_id"), lookup_df, ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in iter_text_blocks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + block.lower().split()
        hashes = _hash_shingles(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return _hash_shingles([b" ".join(words)]).view(np.int64).item()
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _hash_shingles(shingles: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)


def _build_edges(
    distinct: DataFrame, count: int, max_distance: int, max_branch_size: int
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``max_distance``."""
    spark = distinct.sparkSession
    lower_bounds, suffix_masks = _partition_trie(distinct, count, max_branch_size)

    def assign_branches(fingerprints: pa.Array) -> pa.Array:
        unsigned = fingerprints.to_numpy().view(np.uint64)
        return pa.array(np.searchsorted(lower_bounds, unsigned, "right") - 1)

    branch = batch_function(spark, assign_branches, pa.int64())("fingerprint").alias(
        "branch"
    )
    assignments = materialize(distinct.select(branch, "fingerprint"))
    branches = assignments.groupBy("branch").agg(collect_list("fingerprint"))
    branch_pairs = spark.createDataFrame(
        _plan_branch_pairs(lower_bounds, suffix_masks, max_distance)
    )
    # These tasks are CPU-bound with small inputs, so the partition count must not depend on byte size.
    num_partitions = min(get_shuffle_partitions(spark), len(lower_bounds))
    paired_df = branch_pairs.join(branches.toDF("guest", "guest_values"), "guest")
    probe_df = paired_df.repartition(num_partitions, "host")
    build_df = branches.toDF("host", "host_values").repartition(num_partitions, "host")
    return probe_df.join(build_df.hint("merge"), "host").mapInArrow(
        partial(_join_branches, max_distance), EDGE_SCHEMA
    )


def _partition_trie(
    distinct: DataFrame, count: int, max_branch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shallowest trie nodes with at most ``max_branch_size`` fingerprints.

    Return their lower bounds and suffix masks. Each pass counts the fingerprints below the nodes
    that are still too large, of which there are fewer than ``count / max_branch_size``. Only these
    counts are collected to the driver.
    """
    branches, oversized, depth = (
        ([], [0], 0) if count > max_branch_size else ([(0, 0)], [], 0)
    )
    while oversized:
        descendant_counts = _count_by_prefix(distinct, oversized, depth)
        nodes = [
            (prefix, depth, counts)
            for prefix, counts in zip(oversized, descendant_counts)
        ]
        oversized, depth = [], depth + _LEVELS_PER_COUNT
        while nodes:
            prefix, level, counts = nodes.pop()
            if counts.sum() <= max_branch_size:
                branches += [(prefix, level)] if counts.any() else []
            elif level == depth:
                oversized.append(prefix)
            else:
                halves = enumerate(np.split(counts, 2))
                nodes += [(2 * prefix + bit, level + 1, half) for bit, half in halves]
    ranges = sorted(
        (prefix << 64 - level, (1 << 64 - level) - 1) for prefix, level in branches
    )
    lower_bounds, suffix_masks = np.array(ranges, np.uint64).T
    return lower_bounds, suffix_masks


def _count_by_prefix(
    distinct: DataFrame, prefixes: list[int], depth: int
) -> np.ndarray:
    """Count fingerprints per descendant ``_LEVELS_PER_COUNT`` levels below each prefix at ``depth``."""
    nodes = pa.table({"prefix": prefixes, "node": range(len(prefixes))})
    fanout = 1 << _LEVELS_PER_COUNT
    descendant_prefix = shiftrightunsigned(
        "fingerprint", 64 - depth - _LEVELS_PER_COUNT
    )
    histogram = (
        distinct.select(
            shiftrightunsigned(descendant_prefix, _LEVELS_PER_COUNT).alias("prefix"),
            descendant_prefix.bitwiseAND(fanout - 1).alias("descendant"),
        )
        .join(broadcast(distinct.sparkSession.createDataFrame(nodes)), "prefix")
        .groupBy("node", "descendant")
        .count()
        .toArrow()
    )
    counts = np.zeros((len(prefixes), fanout), np.int64)
    counts[histogram["node"].to_numpy(), histogram["descendant"].to_numpy()] = (
        histogram["count"].to_numpy()
    )
    return counts


def _plan_branch_pairs(
    lower_bounds: np.ndarray, suffix_masks: np.ndarray, max_distance: int
) -> pa.Table:
    """Pair each branch with itself and with every branch within ``max_distance``.

    To balance load, each branch is the build side (``host``) in about half of its pairs and the
    probe side (``guest``) in the rest.
    """
    self_pairs = np.tile(np.arange(len(lower_bounds)), (2, 1))
    pairs = np.concatenate(
        [self_pairs, *BitTrie(lower_bounds, suffix_masks).close_pairs(max_distance)],
        axis=1,
    )
    build_ids, probe_ids = np.random.default_rng(0).permuted(pairs, axis=0)
    return pa.table({"host": build_ids, "guest": probe_ids})


def _join_branches(
    budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def create_trie(fingerprints: pa.ListScalar) -> tuple[BitTrie, np.ndarray]:
        values = np.sort(fingerprints.values.to_numpy().view(np.uint64))
        return BitTrie(values), values.view(np.int64)

    def iter_matching_pairs() -> Iterator[np.ndarray]:
        last_build_id = None
        for batch in batches:
            columns = batch.select(
                ["host", "host_values", "guest", "guest_values"]
            ).columns
            for build_id, build_list, probe_id, probe_list in zip(*columns):
                if build_id != last_build_id:
                    last_build_id, (build_trie, build_values) = build_id, create_trie(
                        build_list
                    )
                probe_trie, probe_values = (
                    (None, build_values)
                    if probe_id == build_id
                    else create_trie(probe_list)
                )
                for build_indices, probe_indices in build_trie.close_pairs(
                    budget, probe_trie
                ):
                    yield np.stack(
                        [build_values[build_indices], probe_values[probe_indices]]
                    )

    return contract_to_stars(iter_matching_pairs())
