"""Tests that the Bloom filter split preserves all rows and yields few false positives."""

from arrbook.llm.sieve import split_by_bloom_filter


def test_no_false_negatives_and_few_false_positives(spark):
    split_dfs = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert set(range(0, 20_000, 20)) <= set(candidate_ids) and len(candidate_ids) < 1400


def test_skips_broadcast_when_max_keys_is_exceeded(spark):
    assert [
        df.count()
        for df in split_by_bloom_filter(
            spark.range(100), spark.range(11), ["id"], max_keys=10
        )
    ] == [100, 0]
