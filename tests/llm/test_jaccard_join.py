"""Tests for the Chosen Path similarity join and connected components against a brute-force reference."""

import re
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from arrbook.llm import queries
from arrbook.llm.chosen_path import ChosenPathConfig, hamming_distances
from arrbook.llm.components import connected_components
from arrbook.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def _shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def _brute_force_clusters(texts):
    texts = {doc_id: text or "" for doc_id, text in texts.items()}
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in texts.items()}
    degrees, cluster_ids = dict.fromkeys(texts, 0), {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if texts[a] == texts[b] or (
            overlap
            and 5 * overlap
            >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_root, max_root = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in cluster_ids.items()
            }
    return sorted((doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts)


def _build_corpus():
    rng, base_words = Random(0), prose(1, 90)
    dense_cluster = [
        [rng.choice("xyz") if rng.random() < 0.012 else word for word in base_words]
        for _ in range(120)
    ]
    sliding_windows = [prose(2, 400)[start : start + 100] for start in range(0, 200, 8)]
    at_threshold = [prose(3, 104)[:size] for size in (104, 84, 83)]
    boilerplate = [prose(4, 60) + prose(seed, 30) for seed in range(10, 50)]
    texts = [
        " ".join(words)
        for words in dense_cluster + sliding_windows + at_threshold + boilerplate
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["Two words", "two, WORDS!", "two words more", "???"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "paths",
    [
        ChosenPathConfig(),
        ChosenPathConfig(small_bucket=6, depth=3, tile_sets=16, tile_shingles=2000),
    ],
    ids=["plain", "tiled"],
)
def test_clusters_and_degrees_match_brute_force(spark, paths):
    texts = _build_corpus()
    actual = find_similarity_classes(
        with_conflicting_columns(create_documents_df(spark, texts)), paths
    ).collect()
    assert sorted(actual) == _brute_force_clusters(dict(enumerate(texts)))


@pytest.mark.parametrize("recall", [0.8, 0.99])
def test_threshold_pairs_collide_in_leaf_buckets_at_target_recall(recall):
    config = ChosenPathConfig(recall=recall)
    texts = [
        " ".join(prose(seed, 54)[:size]) for seed in range(1000) for size in (54, 44)
    ]
    _, tokens, sketches = config.sample(pa.array(texts))
    tokens = np.array(tokens.to_pylist())
    sketches = np.array(sketches.to_pylist()).view(np.uint64)
    token_matches = iter((tokens[0::2] == tokens[1::2]).T)

    def shares_leaf(node):
        return np.any(
            [next(token_matches) & shares_leaf(child) for child in node.children],
            axis=0,
        ) | (not node.children)

    is_candidate = shares_leaf(config.root) & (
        hamming_distances(sketches[0::2], sketches[1::2]).diagonal()
        <= config.sketch_distance
    )
    assert config.root.survival(0.8) >= recall and is_candidate.mean() == pytest.approx(
        config.root.survival(0.8), abs=0.03
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = " ".join(prose(1, 100))
    other_text = " ".join(prose(2, 100))
    texts = [f"{text} more", text, text, other_text, other_text, None, "", "no id"]
    ids = [3, 5, 9, 7, 7, 1, 2, None]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(deduplicated_df.collect()) == sorted(
        {row for row in docs_df.collect() if row.doc_id in (1, 3, 7)}
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = Random(1).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
        (None, 800),
        (500, 100),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 300), 500)
    ]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = {
        row.doc_id: row.text
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    }
    assert sorted(
        queries.near_duplicate_classes(spark, sample_dir).collect()
    ) == _brute_force_clusters(texts)
