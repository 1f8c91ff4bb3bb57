"""Check that the Bloom filter has no false negatives and that lookups using it match a join."""

import pytest

from eventloom.operators import sieve
from eventloom.operators.sieve import BloomFilter, fetch_few, fetch_most
from tests.support import assert_same_rows


def test_bloom_filter_matches_keys_across_integer_widths_with_few_false_positives(
    spark,
):
    bloom_filter = BloomFilter.of(
        spark.range(1000).selectExpr("nullif(id, 0) AS key"), ["key"]
    )
    df = spark.range(100_000).selectExpr("id", "int(nullif(id, 0)) AS key")
    matched_ids = {row.id for row in bloom_filter.hits(df).collect()}
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 1010
    assert bloom_filter.misses(df).count() == 100_000 - len(matched_ids)


@pytest.mark.parametrize("fetch", [fetch_few, fetch_most])
def test_fetch_is_exact_with_saturated_bloom_filter(spark, monkeypatch, fetch):
    monkeypatch.setattr(sieve, "_WORDS", 4)
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS part", "id", "string(id) AS text"
    )
    selected_df = df.where("id % 7 > 0")
    with_duplicates_df = df.union(df.where("id % 5 = 0"))
    assert_same_rows(
        fetch(selected_df.drop("text"), with_duplicates_df, ["part", "id"]), selected_df
    )
