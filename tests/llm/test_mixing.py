from collections import Counter, defaultdict
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventloom.llm.knapsack import fit_budget, solve_bounded_knapsack
from eventloom.llm.mixing import mix_sources, assign_weights_round_robin, with_mix
from eventloom.llm.queries import source_mix
from eventloom.llm.texts import word_count
from tests.llm.corpus import EDGE_CASE_ROWS, get_executed_plan
from tests.support import assert_same_rows, collect_rows, session_conf


def reference_targets(sizes):
    """Allocate the budget by weight, redistributing the excess from sources over their cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= over_cap


def misses(rows):
    """Validate targets and copy counts, then return each source's absolute error from target."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = Counter(
        {name: sum(row["size"] for row in group) for name, group in by_source.items()}
    )
    targets = reference_targets(sizes)
    for name, group in by_source.items():
        assert all(row["source_size"] == sizes[name] for row in group)
        assert all(row["target"] == pytest.approx(targets[name]) for row in group)
        assert {row["copies"] for row in group} in ({0}, {0, 1}, {1}, {1, 2}, {2})
    return {
        name: abs(sum(row["size"] * row["copies"] for row in group) - targets[name])
        for name, group in by_source.items()
    }


@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_size, budget):
    sizes, counts = np.array(sorted(counts_by_size.items()), int).reshape(-1, 2).T
    selected = solve_bounded_knapsack(sizes, counts, budget, np.random.default_rng(0))
    totals = sorted(
        np.dot(sizes, choice) for choice in product(*map(range, counts + 1))
    )
    assert (0 <= selected).all() and (selected <= counts).all()
    assert sizes @ selected == min(totals, key=lambda total: abs(total - budget))


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 20_000)
    counts = 10**12 // sizes**3 + 1
    budget = int(sizes @ counts) // 3
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget and (selected <= counts).all()
    assert selected[counts == 1].mean() == pytest.approx(1 / 3, abs=0.02)


def test_source_mix_minimizes_target_error(spark, sample_dir, documents):
    rows = collect_rows(source_mix(spark, sample_dir))
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        (doc_id, len((row["text"] or "").encode().split()))
        for doc_id, row in documents.items()
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    for source, error in misses(rows).items():
        source_rows, subset_sums = [row for row in rows if row["source"] == source], {0}
        for row in source_rows:
            subset_sums |= {total + row["size"] for total in subset_sums}
        remainder = source_rows[0]["target"] % source_rows[0]["source_size"]
        assert round(error) == min(
            abs(total - round(remainder)) for total in subset_sums
        )


def test_sampling_among_equal_length_documents_depends_only_on_seed(spark):
    sized_df = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'b', chr(97 + id % 7)) AS source",
        "if(id % 3 > 0, 100, id % 211) AS size",
    )
    weights_df = assign_weights_round_robin(sized_df, (3, 1, 2))
    mixed_rows = collect_rows(with_mix(sized_df, weights_df, 1.5, 2))
    assert max(misses(mixed_rows).values()) <= 0.5
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            with_mix(sized_df.repartition(5), weights_df, 1.5, 2), mixed_rows
        )
    with pytest.raises(AssertionError):
        assert_same_rows(with_mix(sized_df, weights_df, 1.5, 2, seed=1), mixed_rows)


def test_texts_are_not_shuffled(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id",
        "chr(97 + id % 4) AS source",
        "repeat('word ', int(id % 9)) AS text",
    )
    plan = get_executed_plan(
        mix_sources(docs_df, assign_weights_round_robin(docs_df, (3, 1, 2)), 1.5, 2)
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_quota_can_split_a_group_of_duplicate_rows(spark, strained, broadcast_bytes):
    sized_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id",
        "'a' AS source",
        "if(id % 3 = 0, 1, 7) AS size",
    )
    weights_df = assign_weights_round_robin(sized_df, (3, 1, 2))
    mixed_rows = collect_rows(
        with_mix(sized_df, weights_df, 1.5, 2, broadcast_bytes=broadcast_bytes)
    )
    assert len(mixed_rows) == 3_000 and misses(mixed_rows) == {"a": 0}
    assert {row["copies"] for row in mixed_rows if row["doc_id"] is None} == {1, 2}


def test_excludes_unweighted_or_empty_sources_and_caps_upsampling(spark):
    rows = [(1, "a", 5), (2, "zero", 5), (3, "unlisted", 5), (4, "blank", None)]
    sized_df = spark.createDataFrame(rows, "doc_id INT, source STRING, size INT")
    weights_df = spark.createDataFrame(
        [("a", 1), ("zero", 0), ("blank", 9)], ["source", "weight"]
    )
    mixed_df = with_mix(sized_df, weights_df, 1.5, 3).orderBy("doc_id")
    assert mixed_df.select("target", "copies").collect() == [
        (15, 3),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    weights_df = assign_weights_round_robin(odd_docs, (3, 1, 2))
    mix_plan = collect_rows(
        with_mix(odd_docs.withColumn("size", word_count()), weights_df, 1.5, 2)
    )
    assert len(mix_plan) == len(EDGE_CASE_ROWS)
    assert max(misses(mix_plan).values()) <= max(row["size"] for row in mix_plan) / 2
    mixed_df = mix_sources(odd_docs, weights_df, 1.5, 2)
    assert mixed_df.columns == odd_docs.columns
    assert Counter((row.doc_id, row.text) for row in mixed_df.collect()) == Counter(
        (row["doc_id"], row["text"]) for row in mix_plan for _ in range(row["copies"])
    )
    assert mix_sources(no_docs, weights_df, 1.5, 2).isEmpty()
