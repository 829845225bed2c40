"""A skip-chain conditional random field, with inference by loopy belief propagation.

Based on Sutton and McCallum, "Collective segmentation and labeling of distant entities in information extraction"
(2004). Adjacent tokens are connected as in a linear chain. Skip edges also connect each mention of a word to its
next mention in the same document, regardless of distance, and all share one potential. Linking only consecutive
mentions keeps the graph size linear in the length of the text.
"""

from dataclasses import dataclass

import numpy as np

from arrbook.llm.fitting import minimize_adam

# The message-passing schedule is fixed, so a document's labels do not depend on the other documents in its batch.
WARMUP_SWEEPS = 2
NUM_SWEEPS = 4
SKIP_HOPS_PER_SWEEP = 12
MIN_SUPPORT = 0.3

_L2_PENALTY = 1e-5
_COLUMNS_PER_MATMUL = 8192


@dataclass(frozen=True)
class TokenGraph:
    """The concatenated tokens of a batch of documents. Edges never cross document boundaries.

    Attributes:
        features: for each feature template, the feature ID of each token.
        chained: for each token except the last, whether a chain edge connects it to the next token.
        mentions: the indices of the tokens that have skip edges, grouped by document and word.
        repeated: for each mention except the last, whether a skip edge connects it to the next mention.
    """

    features: list[np.ndarray]
    chained: np.ndarray
    mentions: np.ndarray
    repeated: np.ndarray


@dataclass(frozen=True)
class SkipChainModel:
    """Log potentials: unary per label and feature, and pairwise per label pair for chain and skip edges."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls, graph: TokenGraph, labels: np.ndarray, n_labels: int, n_features: int
    ) -> "SkipChainModel":
        """Fit by L2-regularized maximum likelihood, approximating expectations with loopy belief propagation."""
        targets = np.eye(n_labels)[:, labels]

        def compute_gradients(*potentials: np.ndarray) -> list[np.ndarray]:
            beliefs, chain_messages, skip_messages = cls(*potentials)._propagate(graph)
            errors = beliefs - targets
            unary_grad = [
                sum(np.bincount(ids, error, n_features) for ids in graph.features)
                for error in errors
            ]
            skip_grad = skip_messages.excess_pairs(targets[:, graph.mentions])
            grads = (
                np.array(unary_grad),
                chain_messages.excess_pairs(targets),
                (skip_grad + skip_grad.T) / 2,
            )
            return [
                grad / len(labels) + _L2_PENALTY * param
                for grad, param in zip(grads, potentials)
            ]

        shapes = [(n_labels, n_features), (n_labels, n_labels), (n_labels, n_labels)]
        return cls(*minimize_adam(compute_gradients, shapes, steps=120, rate=0.3))

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns). Label 0 means no entity.

        A word keeps its skip edges only if the chain alone gives one of its mentions an entity probability of at
        least ``MIN_SUPPORT``. Otherwise the mentions of any frequent word could reinforce a spurious label.
        """
        return self._propagate(graph)[0]

    def _propagate(
        self, graph: TokenGraph
    ) -> tuple[np.ndarray, "_Messages", "_Messages"]:
        weights = self.weights.astype(np.float32)
        scores = sum(weights.take(ids, axis=1) for ids in graph.features)
        chain_messages = _Messages(
            self.chain,
            graph.chained,
            np.exp(np.maximum(scores - scores.max(axis=0), -30)),
        )
        for _ in range(WARMUP_SWEEPS):
            chain_messages.send()
        local_evidence = chain_messages.evidence.take(graph.mentions, axis=1)
        entity_probs = (
            1 - _normalize(local_evidence * chain_messages.incoming(graph.mentions))[0]
        )
        group_ids = np.cumsum(np.concatenate([[False], ~graph.repeated]))[
            : len(entity_probs)
        ]
        is_supported = (
            np.bincount(group_ids, entity_probs >= MIN_SUPPORT)[group_ids] > 0
        )
        skip_messages = _Messages(
            self.skip, graph.repeated & is_supported[1:], local_evidence
        )
        for _ in range(NUM_SWEEPS):
            skip_messages.evidence = local_evidence * chain_messages.incoming(
                graph.mentions
            )
            for _ in range(SKIP_HOPS_PER_SWEEP):
                skip_messages.send()
            chain_messages.evidence[:, graph.mentions] = _normalize(
                local_evidence * skip_messages.incoming()
            )
            chain_messages.send()
        return (
            _normalize(chain_messages.evidence * chain_messages.incoming()),
            chain_messages,
            skip_messages,
        )


class _Messages:
    """Sum-product messages for one edge type. ``evidence`` is the product of each node's other factors."""

    def __init__(
        self, log_potential: np.ndarray, edge_mask: np.ndarray, evidence: np.ndarray
    ) -> None:
        self.evidence = evidence
        self._potential = np.exp(log_potential).astype(np.float32)
        self._joined = edge_mask
        self._forward, self._backward = np.ones_like(self.evidence), np.ones_like(
            self.evidence
        )
        self._breaks = np.flatnonzero(~edge_mask)

    def send(self) -> None:
        """Run one synchronous update of all forward and backward messages."""
        left, right = self._cavities()
        _normalize(_chunked_matmul(self._potential.T, left), out=self._forward[:, 1:])
        _normalize(_chunked_matmul(self._potential, right), out=self._backward[:, :-1])
        self._forward[:, self._breaks + 1] = self._backward[:, self._breaks] = 1

    def incoming(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the product of the incoming messages at each of the given nodes."""
        return self._forward[:, nodes] * self._backward[:, nodes]

    def excess_pairs(self, targets: np.ndarray) -> np.ndarray:
        """Return the expected label-pair counts over all edges minus the counts in the one-hot ``targets``."""
        left, right = (
            cavity[:, self._joined].astype(float) for cavity in self._cavities()
        )
        normalizers = np.sum(left * _chunked_matmul(self._potential, right), axis=0)
        expected_counts = (
            np.einsum("ie,je->ij", left / normalizers, right) * self._potential
        )
        return expected_counts - np.einsum(
            "ie,je->ij", targets[:, :-1] * self._joined, targets[:, 1:]
        )

    def _cavities(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalized beliefs at both ends of each edge, excluding that edge's own messages."""
        return (
            self.evidence[:, :-1] * self._forward[:, :-1],
            self.evidence[:, 1:] * self._backward[:, 1:],
        )


def _chunked_matmul(potential: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
    """Multiply in chunks small enough to keep BLAS single-threaded, as threading would cost more than it saves."""
    result = np.empty(beliefs.shape, beliefs.dtype)
    for start in range(0, beliefs.shape[1], _COLUMNS_PER_MATMUL):
        columns = slice(start, start + _COLUMNS_PER_MATMUL)
        np.matmul(potential, beliefs[:, columns], out=result[:, columns])
    return result


def _normalize(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    return np.divide(values, values.sum(axis=0), out=out)
