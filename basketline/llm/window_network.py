"""A neural network that predicts a masked token from a symmetric context window.

The context embeddings are concatenated and passed through one hidden layer. The output is a
hierarchical softmax with tokens as leaves (after Morin and Bengio, 2005), so a prediction needs 48
logits instead of 4,096.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from basketline.llm.adam import flat_size, split_into_views

CONTEXT_RADIUS = 2
# Number of children per node at each level of the tree.
_BRANCHING_FACTORS = (16, 16, 16)
VOCAB_SIZE = math.prod(_BRANCHING_FACTORS)

_PAD_TOKEN = VOCAB_SIZE
# Batch size at which activations stay in the CPU cache between layers.
_BLOCK_ROWS = 1_400
_EMBEDDING, _HIDDEN = 12, 32
# Embeddings, hidden weights, hidden bias, and the node weights of each tree level.
# The first hidden unit is fixed at 1 to provide the output bias.
_PARAMETER_SHAPES = (
    (VOCAB_SIZE + 1, _EMBEDDING),
    (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN),
    (_HIDDEN,),
    *(
        (math.prod(_BRANCHING_FACTORS[:level]), _HIDDEN, fanout)
        for level, fanout in enumerate(_BRANCHING_FACTORS)
    ),
)


class _SoftmaxLevel(NamedTuple):
    """One tree level: row slices per node, exponentiated logits, their row sums and flat target indices."""

    forks: list[tuple[int, slice]]
    odds: np.ndarray
    totals: np.ndarray
    taken: np.ndarray


class WindowNetwork:
    """Masked token model. Token `t` is leaf `t` of the softmax tree, so nearby ids share ancestors."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "WindowNetwork":
        """Initialize with small random weights and output biases matching the unigram distribution."""
        parameters = (
            np.random.default_rng(0)
            .normal(0, 0.1, flat_size(_PARAMETER_SHAPES))
            .astype(np.float32)
        )
        _, _, hidden_bias, *level_weights = split_into_views(
            parameters, _PARAMETER_SHAPES
        )
        hidden_bias[:] = 0
        for weights, fanout in zip(level_weights, _BRANCHING_FACTORS):
            branch_counts = counts.reshape(len(weights), fanout, -1).sum(axis=2)
            weights[:, 0] = np.log(
                branch_counts / branch_counts.sum(axis=1, keepdims=True)
            )
        return cls(parameters)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        layers = split_into_views(self.parameters, _PARAMETER_SHAPES)
        log_probs = np.empty(len(targets))
        for rows in _batch_by_target(targets):
            *_, levels = _forward(
                layers, contexts.take(rows, axis=0), targets.take(rows)
            )
            branch_probs = (
                level.odds.take(level.taken).astype(float) / level.totals
                for level in levels
            )
            log_probs[rows] = np.log(math.prod(branch_probs))
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the parameters' layout."""
        layers = split_into_views(self.parameters, _PARAMETER_SHAPES)
        gradient = np.zeros_like(self.parameters)
        d_embeddings, *d_layers = split_into_views(gradient, _PARAMETER_SHAPES)
        # View as complex numbers to scatter-add two embedding columns at a time.
        packed = d_embeddings.view(np.result_type(gradient, np.complex64))
        flat_indices = np.arange(packed.size).reshape(packed.shape)
        for rows in _batch_by_target(targets):
            batch_contexts = contexts.take(rows, axis=0)
            d_inputs = _backward(
                layers, d_layers, *_forward(layers, batch_contexts, targets.take(rows))
            )
            scatter_indices = flat_indices.take(batch_contexts, axis=0).ravel()
            np.add.at(
                packed.ravel(), scatter_indices, d_inputs.view(packed.dtype).ravel()
            )
        gradient /= len(targets)
        return gradient


def build_contexts(tokens: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the `CONTEXT_RADIUS` tokens before and after each token, padded at text boundaries."""
    indices = np.arange(len(tokens)) + (text_indices + 1) * CONTEXT_RADIUS
    padded = np.full(
        indices.max(initial=0) + CONTEXT_RADIUS + 1, _PAD_TOKEN, tokens.dtype
    )
    padded[indices] = tokens
    return np.column_stack(
        [
            padded[indices + shift]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if shift
        ]
    )


def _batch_by_target(targets: np.ndarray) -> list[np.ndarray]:
    """Return batches of row indices, sorted by target so that each batch visits few tree nodes."""
    order = np.argsort(targets, kind="stable")
    return [
        order[start : start + _BLOCK_ROWS]
        for start in range(0, len(order), _BLOCK_ROWS)
    ]


def _forward(
    layers: list[np.ndarray], contexts: np.ndarray, targets: np.ndarray
) -> tuple:
    """Return the inputs, hidden activations and each `_SoftmaxLevel`. Rows must be sorted by target."""
    embeddings, hidden_weights, hidden_bias, *level_weights = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = inputs @ hidden_weights
    hidden += hidden_bias
    hidden.clip(-1, 1, out=hidden)
    hidden[:, 0] = 1
    return (
        inputs,
        hidden,
        [_compute_softmax_level(hidden, weights, targets) for weights in level_weights],
    )


def _compute_softmax_level(
    hidden: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> _SoftmaxLevel:
    num_nodes, _, fanout = weights.shape
    leaves_per_node = VOCAB_SIZE // num_nodes
    first_node = int(targets[0]) // leaves_per_node
    last_node = int(targets[-1]) // leaves_per_node
    offsets = targets.searchsorted(
        np.arange(first_node, last_node + 2, dtype=targets.dtype) * leaves_per_node
    ).tolist()
    node_slices = [
        (node, slice(a, b))
        for node, (a, b) in enumerate(pairwise(offsets), first_node)
        if a < b
    ]
    logits = np.empty((len(targets), fanout), hidden.dtype)
    for node, rows in node_slices:
        hidden[rows].dot(weights[node], out=logits[rows])
    exp_logits = np.exp(logits.clip(-50, 50, out=logits), out=logits)
    branches = (
        targets // (leaves_per_node // fanout) - targets // leaves_per_node * fanout
    )
    target_indices = np.arange(0, exp_logits.size, fanout) + branches
    return _SoftmaxLevel(
        node_slices,
        exp_logits,
        exp_logits @ np.ones(fanout, exp_logits.dtype),
        target_indices,
    )


def _backward(
    layers: list[np.ndarray],
    sums: list[np.ndarray],
    inputs: np.ndarray,
    hidden: np.ndarray,
    levels: list[_SoftmaxLevel],
) -> np.ndarray:
    """Accumulate the hidden and output layer gradients into `sums` and return the input gradient.

    The activations are overwritten in place.
    """
    (_, hidden_weights, _, *level_weights), (
        d_hidden_weights,
        d_bias,
        *d_level_weights,
    ) = (layers, sums)
    d_hidden = np.zeros_like(hidden)
    d_hidden_level = np.empty_like(hidden)
    for (node_slices, scores, totals, target_indices), weights, d_weights in zip(
        levels, level_weights, d_level_weights
    ):
        scores *= (1 / totals)[:, None]
        scores.ravel()[target_indices] -= 1
        for node, rows in node_slices:
            d_logits = scores[rows]
            d_weights[node] += hidden[rows].T.dot(d_logits)
            d_logits.dot(weights[node].T, out=d_hidden_level[rows])
        d_hidden += d_hidden_level
    d_hidden *= np.abs(hidden, out=hidden) < 1
    d_hidden_weights += inputs.T @ d_hidden
    d_bias += np.ones(len(d_hidden), d_hidden.dtype) @ d_hidden
    return np.matmul(d_hidden, hidden_weights.T, out=inputs)
