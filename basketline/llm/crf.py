"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A token's emission score for a label sums the feature weights of the token and its two neighbours.
All sequences in a batch are processed together, one time step at a time, so the number of loop
iterations depends on the longest sequence rather than the total token count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from basketline.llm.adam import Adam, flat_size, split_into_views
from basketline.llm.words import lengths_to_offsets

_BOUNDARY_FEATURE = "edge of the chain"
_FORBIDDEN_TRANSITION_SCORE = -500.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences of the given `lengths`, where token `i` has `features[kinds[i]]`."""

    features: Sequence[Sequence[str]]
    kinds: np.ndarray
    lengths: np.ndarray

    @cached_property
    def steps(self) -> np.ndarray:
        """Start offset of each time step in `order`, followed by the final end offset."""
        return lengths_to_offsets(
            np.cumsum(np.bincount(self.lengths, minlength=2)[::-1])[::-1][1:]
        )

    @cached_property
    def order(self) -> np.ndarray:
        """Token indices sorted by time step, then by descending sequence length."""
        sequence_starts = lengths_to_offsets(self.lengths)[
            np.argsort(-self.lengths, kind="stable")
        ]
        time_steps = np.repeat(np.arange(len(self.steps) - 1), np.diff(self.steps))
        return (
            sequence_starts[np.arange(len(time_steps)) - self.steps[time_steps]]
            + time_steps
        )

    def moves(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        offsets = self.steps.tolist()
        for step in range(1, len(offsets) - 1)[:: -1 if backwards else 1]:
            prev_start, start, end = offsets[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    @cached_property
    def neighbourhoods(self) -> list[np.ndarray]:
        """Previous, current and next token types in `order`, with an extra type for boundaries."""
        positions = np.arange(len(self.kinds)) + np.repeat(
            np.arange(len(self.lengths)), self.lengths
        )
        padded_types = np.full(
            len(self.kinds) + len(self.lengths) + 1, len(self.features)
        )
        padded_types[positions + 1] = self.kinds
        positions = positions[self.order]
        return [padded_types[offset:][positions] for offset in range(3)]

    def numbered(self, feature_to_id: dict[str, int]) -> np.ndarray:
        """Return feature ids as `[slot, token_type]`, with 0 for padding or unknown features."""
        features_by_type = [*self.features, [_BOUNDARY_FEATURE]]
        feature_ids = np.zeros(
            (max(map(len, features_by_type)), len(features_by_type)), np.intp
        )
        for token_type, names in enumerate(features_by_type):
            feature_ids[: len(names), token_type] = [
                feature_to_id.get(name, 0) for name in names
            ]
        return feature_ids


@dataclass(frozen=True)
class Crf:
    """CRF with `weights[neighbour, label, feature]`, `transitions[from, to]` and start label 0."""

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's label on its sequence's best path, using the Viterbi algorithm."""
        best_scores = self.scores(batch, batch.numbered(self.numbers))
        for prev, curr in batch.moves():
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)

        path = np.empty(len(batch.order), np.intp)
        sequence_ends = np.flatnonzero(batch.neighbourhoods[2] == len(batch.features))
        path[sequence_ends] = best_scores[:, sequence_ends].argmax(axis=0)
        for prev, curr in batch.moves(backwards=True):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[batch.order] = path
        return labels

    def scores(self, batch: SequenceBatch, feature_ids: np.ndarray) -> np.ndarray:
        """Return emission scores as `[label, token]` in `batch.order`, plus start transitions."""
        scores = np.zeros((len(self.transitions), len(batch.order)), self.weights.dtype)
        for weights, token_types in zip(self.weights, batch.neighbourhoods):
            scores += sum(
                weights.take(slot_ids, axis=1) for slot_ids in feature_ids
            ).take(token_types, axis=1)
        scores[:, : batch.steps[1]] += self.transitions[0][:, None]
        return scores

    def expectations(
        self, batch: SequenceBatch, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        scores = self.scores(batch, feature_ids)
        exp_scores = np.exp(scores - scores.max(axis=0))
        exp_transitions = np.exp(self.transitions)
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        for prev, curr in batch.moves():
            forward[:, curr] *= exp_transitions.T @ _normalize_columns(forward[:, prev])
        transition_counts = np.zeros_like(exp_transitions)
        for prev, curr in batch.moves(backwards=True):
            weighted_backward = _normalize_columns(
                exp_scores[:, curr] * backward[:, curr]
            )
            backward[:, prev] = exp_transitions @ weighted_backward
            normalizers = (forward[:, prev] * backward[:, prev]).sum(axis=0)
            transition_counts += exp_transitions * (
                (forward[:, prev] / normalizers) @ weighted_backward.T
            )
        marginals = _normalize_columns(forward * backward)
        transition_counts[0] += marginals[:, : batch.steps[1]].sum(axis=1)
        return marginals, transition_counts


def train_crf(
    batch: SequenceBatch,
    labels: np.ndarray,
    allowed: np.ndarray,
    num_steps: int = 80,
    l2_penalty: float = 0.05,
) -> Crf:
    """Fit a CRF by maximising the conditional log-likelihood with L2 regularisation.

    The penalty is `l2_penalty` times half the sum of squared weights. `allowed[a, b]` indicates
    whether label b may follow label a.
    """
    feature_names = sorted({_BOUNDARY_FEATURE}.union(*batch.features))
    feature_to_id = {
        name: feature_id for feature_id, name in enumerate(feature_names, start=1)
    }
    shapes = (3, len(allowed), len(feature_names) + 1), allowed.shape
    parameters = np.zeros(flat_size(shapes))
    model = Crf(feature_to_id, *split_into_views(parameters, shapes))
    optimiser = Adam(parameters, rate=0.3)

    feature_ids = batch.numbered(feature_to_id)
    targets = labels[batch.order]
    is_first = batch.neighbourhoods[0] == len(batch.features)
    prev_labels = np.where(is_first, 0, labels[batch.order - 1])
    observed_counts = np.zeros(shapes[1])
    np.add.at(observed_counts, (prev_labels, targets), 1)
    for _ in range(num_steps):
        error, expected_counts = model.expectations(batch, feature_ids)
        error[targets, np.arange(len(targets))] -= 1
        gradient = l2_penalty * parameters
        d_weights, d_transitions = split_into_views(gradient, shapes)
        d_transitions += expected_counts - observed_counts
        for d_neighbour_weights, token_types in zip(d_weights, batch.neighbourhoods):
            error_by_type = np.stack(
                [np.bincount(token_types, row, feature_ids.shape[1]) for row in error]
            )
            for slot_ids in feature_ids:
                np.add.at(d_neighbour_weights.T, slot_ids, error_by_type.T)
        optimiser.step(gradient)
        model.weights[:, :, 0], model.transitions[~allowed] = (
            0,
            _FORBIDDEN_TRANSITION_SCORE,
        )
    return Crf(feature_to_id, *split_into_views(parameters.astype(np.float32), shapes))


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
