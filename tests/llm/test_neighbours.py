"""Tests for vantage-point tree nearest-neighbour search against a brute-force reference."""

import math
from itertools import accumulate

import numpy as np

from arrbook.llm import queries
from arrbook.llm.neighbours import SearchSettings, find_nearest_neighbours
from arrbook.llm.vp_tree import VantagePointTree
from tests.llm.support import with_conflicting_columns

_VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def _brute_force_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        scores = {
            vec_id: [*accumulate(a * b for a, b in zip(query, vector))][-1]
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows.extend(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        )
    return sorted(rows)


def test_unrelaxed_search_is_exact_across_shards_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    embeddings = (rng.normal(size=(600, 5)) * rng.lognormal(size=(600, 1))).astype(
        np.float32
    )
    embeddings[::3] = embeddings[0]
    vectors = {
        **dict(enumerate(embeddings.tolist(), -20)),
        700: [1.0, 2.0],
        701: [-3.0, 0.5],
        720: [1.0],
    }
    edge_cases = [
        (800, None),
        (820, []),
        (840, [0.0] * 5),
        (None, [9.0] * 5),
        (40, vectors[40]),
    ]
    edge_cases += [(860, [9.0] * 4 + [value]) for value in (None, math.nan, math.inf)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*vectors.items(), *edge_cases], _VECTORS_SCHEMA)
    )
    settings = SearchSettings(relaxation=1, shard_rows=200, block_rows=16, leaf_size=8)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 7, settings
    ).collect()
    assert sorted(actual) == _brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 7
    )


def test_pruning_and_higher_relaxation_reduce_comparisons():
    vectors = np.random.default_rng(1).normal(size=(4000, 4))
    ids = np.arange(4000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    comparison_counts = []
    for relaxation in (1, 5):
        tree = VantagePointTree(ids, vectors, leaf_size=16)
        tree.search(ids[:50], vectors[:50], 5, relaxation)
        comparison_counts.append(tree.comparisons)
    assert comparison_counts[1] < comparison_counts[0] < 0.1 * 50 * 4000


def test_excessive_relaxation_is_reduced_to_meet_min_recall(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(800, 32)).astype(np.float32).tolist()
        )
    )
    vectors_df = spark.createDataFrame(vectors.items(), _VECTORS_SCHEMA)
    expected = _brute_force_neighbours(vectors, range(60), 10)

    def measure_recall(**settings):
        result_df = find_nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id < 60"),
            10,
            SearchSettings(50, leaf_size=16, **settings),
        )
        return len(
            {row[::2] for row in result_df.collect()} & {row[::2] for row in expected}
        ) / len(expected)

    assert measure_recall(min_recall=0) < 0.9 <= measure_recall()


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], _VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], _VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df, 3).collect()
        == find_nearest_neighbours(single_row_df, empty_df, 3).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in queries.read_table(spark, large_dir, "embeddings").collect()
    }
    expected = _brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, large_dir).collect()
    assert len(actual) == len(expected)
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.95 * len(expected)
