"""Tests that shards are balanced by size, partitioned by metadata and have contiguous slot numbers."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from arrbook.llm import queries
from arrbook.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def _bytes_per_shard(rows):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_splits_at_weighted_median_of_widest_dimension(spark):
    texts = ["x" * length for length in range(1, 201)]
    rows = assign_shards(
        create_documents_df(spark, texts, source=["same"] * 200), 2
    ).collect()
    half_total_size = sum(row.size for row in rows) / 2
    best_split = min(
        range(200),
        key=lambda split: abs(
            sum(len(text) + 16 for text in texts[:split]) - half_total_size
        ),
    )
    assert [row.shard for row in sorted(rows)] == [0] * best_split + [1] * (
        200 - best_split
    )


def test_splits_skewed_source_and_duplicates_to_target_bytes(spark):
    rng = Random(0)
    texts = ["copy " * 10] * 1000 + ["é" * rng.randrange(50) for _ in range(2000)]
    sources = ["https://hot"] * 1500 + [f"https://site{i % 9}" for i in range(1500)]
    rows = assign_shards(
        create_documents_df(spark, texts, source=sources), target_bytes=30_000
    ).collect()
    shard_sizes = _bytes_per_shard(rows)
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) < 2 * 116
    )
    assert len({(row.shard, row.doc_id < 1500) for row in rows}) < 2 * 7


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 2
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids, lang=[None, "", "é", "en"] * 5)
    )
    assignments_df = assign_shards(docs_df, 3)
    rows = assignments_df.collect()
    contents = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in zip(ids, contents)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected) and set(
        _bytes_per_shard(rows)
    ) <= {0, 1, 2}

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.row for row in written_rows) == Counter(docs_df.collect())
    assert {(row.row.doc_id, row.shard, row.slot) for row in written_rows} == {
        (row[0], *row[3:]) for row in rows
    }


def test_empty_input_and_invalid_arguments(spark):
    assert assign_shards(create_documents_df(spark, []), 40).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_documents_df(spark, []))


def test_sample_shards_are_balanced_within_one_document(spark, large_dir):
    rows = queries.balanced_shards(spark, large_dir).collect()
    shard_sizes = _bytes_per_shard(rows)
    max_doc_size = max(row.size for row in rows)
    assert len(rows) == queries.read_table(
        spark, large_dir, "documents"
    ).count() and sorted(shard_sizes) == list(range(40))
    assert all(
        abs(size - shard_sizes.total() / 40) <= max_doc_size
        for size in shard_sizes.values()
    )
