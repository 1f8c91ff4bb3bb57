import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from eventloom.llm import components
from eventloom.llm.bit_trie import BitTrie
from eventloom.llm.queries import near_duplicate_groups
from eventloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    with_component,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, collect_rows, session_conf


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                fingerprint = fingerprints[node]
                stack += [
                    n
                    for n, f in fingerprints.items()
                    if (fingerprint ^ f).bit_count() <= max_distance
                ]
    return component_ids


def clustered_values(seed, count):
    """Generate random 64-bit values, dense clusters and chains with steps of one to three bits."""
    rng, values = Random(seed), [0, 2**64 - 1, 2**63]
    while len(values) < count:
        base = rng.choice(
            [rng.getrandbits(64), rng.choice(values[:5]), *[values[-1]] * 6]
        )
        values.append(
            base ^ sum(1 << n for n in rng.sample(range(64), rng.randint(1, 3)))
        )
    return values


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
@pytest.mark.parametrize("count", [1, 2, 400])
def test_trie_close_pairs_match_brute_force(budget, count):
    left, right = (
        sorted(set(clustered_values(seed, count)[:count])) for seed in (1, 2)
    )
    tries = [BitTrie(np.array(values, np.uint64)) for values in (left, right)]

    def search_trie(*other):
        return sorted(
            tuple(p) for pairs in tries[0].close_pairs(budget, *other) for p in pairs.T
        )

    def filter_close_pairs(pairs):
        return [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= budget]

    assert search_trie() == filter_close_pairs(combinations(enumerate(left), 2))
    assert search_trie(tries[1]) == filter_close_pairs(
        product(enumerate(left), enumerate(right))
    )


@pytest.mark.parametrize(("distance", "branch_size"), [(2, 25), (3, 10_000)])
def test_connected_components_match_brute_force(spark, distance, branch_size):
    values = clustered_values(3, 900) + [7] * 400
    Random(0).shuffle(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(enumerate(signed)), "doc_id BIGINT, fingerprint BIGINT"
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_component(df, distance, branch_size).select(
            "doc_id", "component_id"
        )
        assert dict(actual_df.collect()) == reference_components(
            dict(enumerate(values)), distance
        )


def test_star_contraction_preserves_connectivity_when_edge_buffer_overflows(
    monkeypatch,
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 10)
    edges = [np.array([[n], [n + 1]]) for n in Random(0).sample(range(100), 100)]
    batches = list(components.contract_to_stars(edges))
    monkeypatch.undo()
    (stars,) = components.contract_to_stars(
        np.array(batch.columns) for batch in batches
    )
    assert len(batches) > 1
    assert stars.to_pydict() == {"node": list(range(1, 101)), "neighbour": [0] * 100}


def test_near_duplicate_groups_match_reference(spark, sample_dir, documents):
    fingerprints = {
        doc_id: plain_fingerprint(row["text"]) for doc_id, row in documents.items()
    }
    component_ids = reference_components(fingerprints, 2)
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": component_ids[doc_id],
        }
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_handles_edge_case_rows(odd_docs):
    component_ids = [1, 1, 1, 4, 5, 5, 7, 7, 7, 8, None, 1, -9, 10, 2**62, 2**62]
    actual = [
        {
            "doc_id": row.doc_id,
            "value": row.fingerprint % 2**64,
            "name": row.component_id,
        }
        for row in find_near_duplicates(odd_docs).collect()
    ]
    expected = [
        {"doc_id": doc_id, "value": plain_fingerprint(text), "name": component_id}
        for (doc_id, text, _, _), component_id in zip(
            EDGE_CASE_ROWS, component_ids, strict=True
        )
    ]
    assert_same_rows(actual, expected)
    deduped_rows = collect_rows(drop_near_duplicates(odd_docs))
    input_rows = collect_rows(odd_docs)
    assert sorted((row["doc_id"] for row in deduped_rows), key=str) == sorted(
        set(component_ids), key=str
    )
    assert all(row in input_rows for row in deduped_rows)


def test_shingles_span_long_whitespace_runs(spark):
    texts = [f"a{' ' * 600_000}b", f"a b{' ' * 600_000}c d"]
    actual = (
        find_near_duplicates(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_fingerprint, texts)
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
