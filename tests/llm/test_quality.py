"""Tests for forward-backward against brute-force enumeration, and for the quality classifier on held-out labels."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from arrbook.llm import queries
from arrbook.llm.quality import (
    BinaryChainBatch,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

_LABELS_SCHEMA = "doc_id long, quality int"


def _generate_clean_text(seed, lines=4):
    return "\n".join(
        " ".join(prose(100 * seed + line_index, 20)).capitalize() + "."
        for line_index in range(lines)
    )


def _generate_corrupted_text(seed, lines=4):
    """Return deliberately corrupted text to use as a low-quality example."""
    return _generate_clean_text(seed, lines).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [
            (_generate_clean_text if doc_id % 2 else _generate_corrupted_text)(
                doc_id, 1 + doc_id % 5
            )
            for doc_id in range(60)
        ],
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, None),
        (3, 1),
        (None, 0),
        (999, 0),
        (5, 7),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs_df), spark.createDataFrame(labels, _LABELS_SCHEMA)
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    expected_marginals = []
    expected_transition_counts = np.zeros((2, 2))
    for chain in np.split(log_odds, [4, 5]):
        paths = np.array(list(product(range(2), repeat=len(chain))))
        weights = np.exp(
            [
                path @ chain + sum(transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        expected_marginals.extend(weights @ paths / weights.sum())
        for path, weight in zip(paths, weights / weights.sum()):
            np.add.at(expected_transition_counts, (path[:-1], path[1:]), weight)
    actual = BinaryChainBatch(np.array([4, 1, 3])).marginals(log_odds, transitions)
    assert actual[0] == pytest.approx(expected_marginals) and actual[
        1
    ] == pytest.approx(expected_transition_counts)


def test_score_is_length_weighted_mean_of_line_marginals(model):
    texts = pa.array(
        [f"{_generate_clean_text(70, 9)}\n{_generate_corrupted_text(71, 4)}"]
    )
    marginals, line_sizes, _ = model.line_marginals(texts)
    assert (marginals[:7] > 0.5).all() and (marginals[-2:] < 0.5).all()
    assert line_sizes.tolist() == [
        len(line.encode()) + 1 for line in texts[0].as_py().split("\n")
    ]
    assert model.score(texts)[0] == pytest.approx(
        [np.average(marginals, weights=line_sizes)]
    )


def test_edge_case_scores_depend_only_on_row_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n" * 20_000,
        _generate_clean_text(80),
        _generate_clean_text(80),
    ]
    rows = score_quality(
        with_conflicting_columns(
            create_documents_df(spark, texts, [None] * len(texts))
        ),
        model,
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        [model.score(pa.array([text or ""]))[0][0] for text in texts]
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_filter_returns_high_quality_rows_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [_generate_clean_text(90), _generate_corrupted_text(91)]
        )
    )
    assert (
        drop_low_quality(docs_df, model).collect()
        == docs_df.filter("doc_id = 0").collect()
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], _LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in score_quality(
            create_documents_df(spark, [None, _generate_corrupted_text(1)]), model
        ).collect()
    ] == [0.5, 0.5]
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_per_class_recall_on_held_out_documents(spark, large_dir):
    scores_df = queries.quality_scores(spark, large_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.97
        )
