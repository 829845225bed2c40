"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its unary potential depends on its own features and those of the previous and
next lines, and transition potentials couple adjacent labels. A document's score is the length-weighted mean of its
lines' forward-backward marginal probabilities of being good. Scoring is a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.llm.fitting import minimize_adam
from arrbook.llm.line_features import FEATURES, extract_line_features
from arrbook.llm.tasks import map_texts, sizes_to_offsets, concat_ranges

MAX_TRAINING_DOCUMENTS = 4000
MAX_TRAINING_LINES = 48
QUALITY_THRESHOLD = 0.5

_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A fitted linear-chain CRF. Label 1 means good.

    Attributes:
        centre, scale: the per-feature mean and scale used for standardization.
        weights: one row each for the current, previous and next line's features, including a bias term.
        transitions: the log potential of each pair of consecutive labels.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def line_marginals(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's probability of being good, each line's length, and each text's line count."""
        features, line_lengths, line_counts = extract_line_features(texts)
        chains = BinaryChainBatch(line_counts)
        log_odds = chains.odds(
            _standardize(features, self.centre, self.scale), self.weights
        )
        return (
            chains.marginals(log_odds, self.transitions)[0],
            line_lengths,
            line_counts,
        )

    def score(self, texts: pa.Array) -> list:
        """Return each text's score, line count and number of lines that are more likely bad than good."""
        p_good, line_lengths, line_counts = self.line_marginals(texts)
        sum_per_text = partial(
            np.add.reduceat, indices=sizes_to_offsets(line_counts)[:-1]
        )
        return [
            np.clip(
                sum_per_text(p_good * line_lengths) / sum_per_text(line_lengths), 0, 1
            ),
            line_counts,
            sum_per_text(p_good < 0.5, dtype=int),
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> QualityModel:
    """Fit the CRF by maximum likelihood, giving each line its document's ``quality`` (0 or 1) from ``labels``.

    Training uses at most ``max_documents`` labelled documents, sampled by a hash of their ids, and the middle
    ``max_lines`` lines of each. Other label values, including null, are ignored, and a document with several
    labels takes the minimum. If no document is labelled, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "quality").agg(
        F.min("text").alias("text")
    )
    rows = map_texts(
        deduplicated_docs,
        partial(_extract_middle_line_features, max_lines),
        "lines binary",
        ["doc_id", "quality"],
    ).collect()
    rows.sort(key=lambda row: row.row.doc_id)
    doc_features = [
        np.frombuffer(row.lines, np.float32).reshape(-1, len(FEATURES)) for row in rows
    ]
    return _fit_crf(doc_features, [row.row.quality for row in rows])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_lines`` and ``n_bad_lines`` for each row.

    The score depends only on the text, which is not truncated. A null or empty text counts as one empty line.
    Duplicate rows are preserved.
    """
    return _score_documents(docs, model, ["doc_id"]).select(
        "row.doc_id", "score", "n_lines", "n_bad_lines"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``threshold``, leaving all columns unchanged."""
    return (
        _score_documents(docs, model, docs.columns)
        .filter(F.col("score") >= threshold)
        .select("row.*")
    )


class BinaryChainBatch:
    """Batched inference over chains of binary labels. The chains are concatenated and must be non-empty."""

    def __init__(self, chain_lengths: np.ndarray) -> None:
        positions = concat_ranges(np.zeros(len(chain_lengths), int), chain_lengths)
        self.followers = np.flatnonzero(positions > 0)
        self._by_place = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
        )[1:]

    def odds(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each line's unary log odds of label 1 from its own and its neighbours' features."""
        log_odds, from_previous, from_next = np.einsum("lf,kf->kl", features, weights)
        log_odds[self.followers] += from_previous[self.followers - 1]
        log_odds[self.followers - 1] += from_next[self.followers]
        return log_odds

    def marginals(
        self, log_odds: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return each line's probability of label 1 and the expected transition counts."""
        forward = log_odds.copy()
        backward = log_odds.copy()
        for line_indices in self._by_place:
            forward[line_indices] += _compute_message(
                forward[line_indices - 1], transitions
            )
        for line_indices in reversed(self._by_place):
            backward[line_indices - 1] += _compute_message(
                backward[line_indices], transitions.T
            )
        forward_probs = _log_odds_to_probabilities(forward[self.followers - 1])
        backward_probs = _log_odds_to_probabilities(backward[self.followers])
        joint = (
            forward_probs[:, None]
            * np.exp(transitions)[:, :, None]
            * backward_probs[None]
        )
        return _log_odds_to_probabilities(forward + backward - log_odds)[1], (
            joint / joint.sum(axis=(0, 1))
        ).sum(axis=2)


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the sum-product message, in log odds, from a node with these log odds to its neighbour."""
    (bad_bad, bad_good), (good_bad, good_good) = transitions
    return np.logaddexp(bad_good, log_odds + good_good) - np.logaddexp(
        bad_bad, log_odds + good_bad
    )


def _log_odds_to_probabilities(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(np.stack([-log_odds, log_odds]) / 2)) / 2


def _standardize(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.column_stack([(features - mean) / scale, np.ones(len(features))])


def _score_documents(
    docs: DataFrame, model: QualityModel, passthrough_columns: Sequence[str]
) -> DataFrame:
    return map_texts(
        docs,
        model.score,
        "score double, n_lines long, n_bad_lines long",
        passthrough_columns,
    )


def _extract_middle_line_features(max_lines: int, texts: pa.Array) -> list:
    features, _, line_counts = extract_line_features(texts)
    sample_sizes = np.minimum(line_counts, max_lines)
    starts = sizes_to_offsets(line_counts)[:-1] + (line_counts - sample_sizes) // 2
    return [
        pa.array(
            [
                features[start : start + size].astype(np.float32).tobytes()
                for start, size in zip(starts, sample_sizes)
            ]
        )
    ]


def _fit_crf(doc_features: list[np.ndarray], labels: list[int]) -> QualityModel:
    param_shapes = [(3, len(FEATURES) + 1), (2, 2)]
    if not doc_features:
        return QualityModel(
            np.zeros(len(FEATURES)),
            np.ones(len(FEATURES)),
            *map(np.zeros, param_shapes)
        )
    line_counts = np.array([len(lines) for lines in doc_features])
    raw_features = np.concatenate(doc_features).astype(float)
    mean = raw_features.mean(axis=0)
    scale = np.maximum(raw_features.std(axis=0), 0.05)
    chains = BinaryChainBatch(line_counts)
    features = _standardize(raw_features, mean, scale)
    line_labels = np.repeat(labels, line_counts)
    successors = chains.followers
    observed_counts = np.diag(np.bincount(line_labels[successors], minlength=2))

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        p_good, expected_counts = chains.marginals(
            chains.odds(features, weights), transitions
        )
        errors = np.zeros((3, len(line_labels)))
        errors[0] = p_good - line_labels
        errors[1, successors - 1], errors[2, successors] = (
            errors[0, successors],
            errors[0, successors - 1],
        )
        gradients = errors @ features, expected_counts - observed_counts
        return [
            grad / len(line_counts) + _L2_PENALTY * param
            for grad, param in zip(gradients, (weights, transitions))
        ]

    return QualityModel(
        mean,
        scale,
        *minimize_adam(compute_gradients, param_shapes, steps=200, rate=0.1)
    )
