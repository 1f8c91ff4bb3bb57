"""Mix sources to target weights, meeting each source's token budget exactly where possible.

Each source is repeated in full as many times as fits its target. To fill the remainder, documents
are counted by exact size, and a bounded knapsack over these counts sets a quota for each size.
Seeded sampling then selects that many documents of each size.

The sampling plan is computed without the text, as one cutoff per (source, size) stratum. Each
document is then compared with its stratum's cutoff in place.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    get,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from eventloom.llm.knapsack import fit_budget
from eventloom.llm.prefix_sums import with_prefix_sums
from eventloom.llm.sampling import hash_uniform
from eventloom.llm.texts import word_count
from eventloom.operators.skew import lookup_join, get_shuffle_partitions
from eventloom.workspace import materialize

BROADCAST_BYTES = 128 * 1024 * 1024

_STRATUM_KEY = ["origin", "size"]
# Size of one cutoff in a broadcast hash table, excluding the source name in the key and the row.
_BYTES_PER_CUTOFF = 192


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight_array = lit([float(weight) for weight in weights])
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(weight_array, source_index % len(weights)))
    )


def with_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_copies: int,
    seed: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, its ``source_size`` and its ``target``.

    ``docs`` has a ``doc_id``, a ``source`` and a ``size`` in tokens, and is scanned twice.
    ``weights`` has one ``weight`` per ``source``. The total budget is ``budget_fraction`` times the
    size of all rows. Each target is capped at ``max_copies`` times its source's size, and the
    excess is redistributed to the other sources.

    Copy counts within a source differ by at most one. A source's total is within half its longest
    document of the rounded target, and matches it exactly if there are enough short documents.

    Null is treated as a regular source, and a null size as 0. A source with no positive weight or
    no tokens gets no copies. Duplicate rows and rows with null ids each count as a document. The
    result is deterministic for a seed regardless of partitioning, and empty input stays empty.

    The cutoffs use a broadcast join if they fit in ``broadcast_bytes``, and a shuffle join if not.
    Rows with the same id get the same sampling hash. If a quota covers only some of them, a third
    scan ranks just those rows to break the tie.
    """
    keyed_df = docs.select(
        struct("source").alias("origin"),
        coalesce(col("size").cast("long"), lit(0)).alias("size"),
        hash_uniform(seed, "doc_id").alias("turn"),
        struct("*").alias("row"),
    )
    hashes_df = materialize(keyed_df.drop("row"))
    counts_df = hashes_df.groupBy(*_STRATUM_KEY).count()
    targets_df = _compute_targets(counts_df, weights, budget_fraction, max_copies)
    quotas_df = materialize(_compute_quotas(counts_df.join(targets_df, "origin"), seed))
    plan_df = materialize(
        quotas_df.drop("quota").join(
            _compute_cutoffs(hashes_df, quotas_df), _STRATUM_KEY, "left"
        )
    )

    plan_bytes, tie_count = plan_df.selectExpr(
        f"nvl(sum({_BYTES_PER_CUTOFF} + 2 * nvl(octet_length(string(origin.source)), 0)), 0)",
        "count(tie_quota)",
    ).first()
    if plan_bytes <= broadcast_bytes:
        joined_df = keyed_df.join(broadcast(plan_df), _STRATUM_KEY, "left")
    else:
        joined_df = lookup_join(keyed_df, plan_df, _STRATUM_KEY, "left")
    flagged_df = joined_df.withColumn("is_drawn", expr("(turn <= last_turn) IS TRUE"))
    if tie_count:
        flagged_df = _break_ties(flagged_df)

    added_cols = ["source_size", "target", "copies"]
    input_cols = [
        col("row")[name].alias(name) for name in docs.drop(*added_cols).columns
    ]
    return flagged_df.withColumn("copies", expr("passes + bigint(is_drawn)")).select(
        *input_cols, *added_cols
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_copies: int,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row by its copy count from :func:`with_mix`. ``size`` defaults to the word count."""
    token_count = word_count() if size is None else size
    sized_df = docs.select(
        "doc_id", "source", token_count.alias("size"), struct("*").alias("document")
    )
    mixed_df = with_mix(sized_df, weights, budget_fraction, max_copies, seed)
    return mixed_df.selectExpr("inline(array_repeat(document, int(copies)))")


def _compute_targets(
    counts_df: DataFrame, weights: DataFrame, budget_fraction: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and its target by water-filling. The windows hold one row per source.

    Targets grow in proportion to their weights, so sources reach their caps in a known order. Each
    source gives a candidate level (budget per unit of weight) by assuming that only the preceding
    sources are capped. A wrong assumption underestimates the level, so the maximum is correct.
    """
    source_weights_df = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("given")
    )
    sources_df = (
        counts_df.groupBy("origin")
        .agg(expr("sum(size * count) AS source_size"))
        .join(source_weights_df, "origin", "left")
        .withColumn("weight", expr("if(given > 0, double(given), 0D)"))
        .withColumn(
            "cap", expr(f"if(weight > 0, double(source_size) * {max_copies}, 0D)")
        )
    )
    window = Window.orderBy(try_divide("cap", "weight"), "origin")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_remaining(total: Column, name: str) -> Column:
        return F.sum(total).over(full_window) - coalesce(
            F.sum(name).over(preceding_window), lit(0)
        )

    remaining_budget = compute_remaining(col("source_size") * budget_fraction, "cap")
    level = try_divide(remaining_budget, compute_remaining(col("weight"), "weight"))
    target = least("cap", col("weight") * F.max("level").over(full_window)).alias(
        "target"
    )
    return sources_df.withColumn("level", level).select("origin", "source_size", target)


def _compute_quotas(counts_df: DataFrame, seed: int) -> DataFrame:
    """Compute each source's full ``passes`` and its ``quota`` of extra documents for each size.

    A task holds one row per distinct size in one source. The number of distinct sizes is at most
    the square root of twice their sum, which is 14 million for 100 trillion tokens.
    """

    def allocate_quotas(strata: pa.Table) -> pa.Table:
        strata = strata.sort_by("size")
        source_size = strata["source_size"][0].as_py()
        target = strata["target"][0].as_py()
        passes, budget = divmod(round(target), max(source_size, 1))
        rng = np.random.default_rng([abs(seed), source_size])
        quotas = fit_budget(
            strata["size"].to_numpy(), strata["count"].to_numpy(), budget, rng
        )
        plan = strata.append_column("passes", pa.array(np.full(len(strata), passes)))
        return plan.append_column("quota", pa.array(quotas)).drop_columns("count")

    output_schema = (
        counts_df.drop("count").selectExpr("*", "0L AS passes", "0L AS quota").schema
    )
    return counts_df.groupBy("origin").applyInArrow(allocate_quotas, output_schema)


def _compute_cutoffs(hashes_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Compute each quota's hash cutoff, ``last_turn``, and a ``tie_quota`` if only some tied rows fit.

    Strata can be arbitrarily skewed, so the hashes are first counted in buckets, and only the
    bucket that contains the cutoff is sorted.
    """

    def filter_cutoff_rows(counts_df: DataFrame, order_col: str) -> DataFrame:
        running_count = F.sum("count").over(
            Window.partitionBy(*_STRATUM_KEY).orderBy(order_col)
        )
        remaining_df = counts_df.withColumn(
            "quota", col("quota") - running_count + col("count")
        )
        return remaining_df.where("quota BETWEEN 1 AND count")

    bucket_key = [*_STRATUM_KEY, "slice"]
    num_buckets = get_shuffle_partitions(hashes_df.sparkSession)
    bucketed_df = hashes_df.withColumn("slice", floor(col("turn") * num_buckets))
    boundary_df = filter_cutoff_rows(
        bucketed_df.groupBy(*bucket_key).count().join(quotas_df, _STRATUM_KEY), "slice"
    )
    hash_counts_df = (
        bucketed_df.groupBy(*bucket_key, "turn")
        .count()
        .join(boundary_df.select(*bucket_key, "quota"), bucket_key)
    )
    return filter_cutoff_rows(hash_counts_df, "turn").selectExpr(
        *_STRATUM_KEY, "turn AS last_turn", "nullif(quota, count) AS tie_quota"
    )


def _break_ties(df: DataFrame) -> DataFrame:
    """Mark only ``tie_quota`` of the rows tied at a cutoff as sampled. Large ties cause no task skew."""
    is_tied = expr("tie_quota IS NOT NULL AND turn = last_turn")
    tied_df = materialize(df.where(is_tied).withColumn("task", spark_partition_id()))
    ranked_df = with_prefix_sums(tied_df, ["task"], _STRATUM_KEY, before=lit(1))
    resolved_df = ranked_df.withColumn("is_drawn", expr("before < tie_quota")).select(
        *df.columns
    )
    return df.where(~is_tied).union(resolved_df)
