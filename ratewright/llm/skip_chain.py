"""Skip-chain conditional random field (Sutton and McCallum, 2004) using loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect each token to its next mention in the
document, at any distance. A graph batches many documents, and message passing is vectorized across them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PROPAGATION_ITERATIONS = 6


class Graph(NamedTuple):
    features: np.ndarray  # One row of feature indices per token
    edges: tuple[
        np.ndarray, ...
    ]  # (earlier, later) token pairs per edge type; a token appears at most once per column


class SkipChainCRF(NamedTuple):
    weights: np.ndarray  # Indexed by (feature, label)
    potentials: np.ndarray  # Indexed by (edge type, earlier label, later label)


def predict_labels(crf: SkipChainCRF, graph: Graph) -> np.ndarray:
    """Return the most probable label for each token."""
    return _propagate_beliefs(crf, graph)[0].argmax(axis=0)


def compute_marginals(crf: SkipChainCRF, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
    """Return marginals indexed by (label, token) and the expected label pair counts for each edge type."""
    beliefs, messages = _propagate_beliefs(crf, graph)
    pair_counts = []
    for (earlier, later), (forward, backward), potential in zip(
        (e.T for e in graph.edges), messages, crf.potentials
    ):
        left = _softmax(beliefs[:, earlier] - backward)
        right = _softmax(beliefs[:, later] - forward)
        affinity = np.exp(potential)
        pair_counts.append(
            affinity * ((left / (left * (affinity @ right)).sum(axis=0)) @ right.T)
        )
    return _softmax(beliefs), np.stack(pair_counts)


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    feature_count: int,
    label_count: int,
    iterations: int = 120,
    l2_penalty: float = 0.1,
) -> SkipChainCRF:
    """Maximize the L2-regularized likelihood with AdaGrad, using beliefs to approximate the marginals."""
    crf = SkipChainCRF(
        np.zeros((feature_count, label_count)),
        np.zeros((len(graph.edges), label_count, label_count)),
    )
    one_hot = np.eye(label_count)[:, labels]
    observed_pairs = np.stack(
        [one_hot[:, edges[:, 0]] @ one_hot[:, edges[:, 1]].T for edges in graph.edges]
    )
    grad_sq_sums = [np.full_like(params, 1e-6) for params in crf]
    features = graph.features.ravel()
    features_per_token = graph.features.shape[1]
    for _ in range(iterations):
        marginals, expected_pairs = compute_marginals(crf, graph)
        weight_gradients = [
            np.bincount(features, np.repeat(error, features_per_token), feature_count)
            for error in one_hot - marginals
        ]
        gradients = np.column_stack(weight_gradients), observed_pairs - expected_pairs
        for params, grad_sq_sum, gradient in zip(crf, grad_sq_sums, gradients):
            gradient -= l2_penalty * params
            grad_sq_sum += gradient**2
            params += gradient / np.sqrt(grad_sq_sum)
            grad_sq_sum *= 0.97
    return SkipChainCRF(*(params.astype(np.float32) for params in crf))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _propagate_beliefs(
    crf: SkipChainCRF, graph: Graph
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return log beliefs indexed by (label, token) and the forward and backward log messages per edge type."""
    beliefs = np.ascontiguousarray(
        sum(crf.weights[column] for column in graph.features.T).T
    )
    messages = [
        np.zeros((2, len(beliefs), len(edges)), beliefs.dtype) for edges in graph.edges
    ]
    for _ in range(PROPAGATION_ITERATIONS):
        for (earlier, later), edge_messages, potential in zip(
            (edges.T for edges in graph.edges), messages, crf.potentials
        ):
            affinity = np.exp(potential)
            for direction, (source, target, matrix) in enumerate(
                ((earlier, later, affinity.T), (later, earlier, affinity))
            ):
                message = np.log(
                    matrix
                    @ _softmax(
                        beliefs.take(source, axis=1) - edge_messages[1 - direction]
                    )
                )
                beliefs[:, target] += message - edge_messages[direction]
                edge_messages[direction] = message
    return beliefs, messages
