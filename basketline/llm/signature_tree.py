"""Signature trees and dual-tree traversal for finding set pairs with high Jaccard similarity.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. The
intersection of two nodes' bitmaps gives an upper bound on the overlap of any two sets in their
subtrees, so a node pair whose bound is too low for their sizes is pruned with all its descendants.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from basketline.llm.words import lengths_to_offsets

# Bitmap width used by Spark's `bitmap_or_agg`.
FOLDED_BITS = 32_768

_BRANCHING_FACTOR = 4
_WORDS_PER_BATCH = 1 << 18


class TokenSets(NamedTuple):
    """Flattened sets: `sizes` are full cardinalities; `lengths` count the stored, possibly shared tokens."""

    tokens: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.lengths)


class Nodes(NamedTuple):
    """Tree nodes in columnar form. `hidden` is the most tokens any set loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def take(self, indices: np.ndarray) -> "Nodes":
        return Nodes(*(column[indices] for column in self))

    def parents(self, fanout: int) -> "Nodes":
        offsets = np.arange(0, len(self.smallest), fanout)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Nodes(
            *(ufunc.reduceat(column, offsets) for ufunc, column in zip(reducers, self))
        )


def may_reach_threshold(left: Nodes, right: Nodes, threshold: Fraction) -> np.ndarray:
    """Return a mask of the aligned node pairs whose Jaccard upper bound meets the threshold."""
    overlap = np.bitwise_count(left.bitmaps & right.bitmaps).sum(axis=1, dtype=np.int64)
    overlap += np.minimum(left.hidden, right.hidden)
    overlap = np.minimum(overlap, np.minimum(left.largest, right.largest))
    union = (
        np.maximum(left.smallest, overlap)
        + np.maximum(right.smallest, overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def folded_root(sets: TokenSets) -> Nodes:
    """Build one root node for all sets, using a token-to-bit mapping that is stable across tasks."""
    bitmaps = _build_bitmaps(
        sets.owners(), sets.tokens % FOLDED_BITS, len(sets.sizes), FOLDED_BITS
    )
    collisions = sets.lengths - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    return Nodes(bitmaps, sets.sizes, sets.sizes, collisions).parents(len(sets.sizes))


def find_similar_pairs(
    sides: Sequence[TokenSets], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all similar pairs between two sides; a single side is self-joined."""
    tokens = np.concatenate([sets.tokens for sets in sides])
    _, ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    # Every repeated token gets a dedicated bit, so the bound is exact for a pair of leaves.
    bits = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[ids]
    bits_by_side = np.split(bits, [len(sides[0].tokens)])
    trees = [
        _build_leaves(sets, side_bits, bits.max() + 1)
        for sets, side_bits in zip(sides, bits_by_side)
    ]
    levels = [[leaves for _, leaves in trees]]
    while any(len(nodes.smallest) > 1 for nodes in levels[0]):
        levels.insert(0, [nodes.parents(_BRANCHING_FACTOR) for nodes in levels[0]])

    pairs = np.zeros((2, 1), np.intp)
    child_offsets = np.indices((_BRANCHING_FACTOR, _BRANCHING_FACTOR)).reshape(2, 1, -1)
    for level in levels:
        left, right = level[0], level[-1]
        pairs = (pairs[:, :, None] * _BRANCHING_FACTOR + child_offsets).reshape(2, -1)
        is_valid = (pairs[0] < len(left.smallest)) & (pairs[1] < len(right.smallest))
        if len(sides) == 1:
            is_valid &= (
                pairs[0] < pairs[1] if level is levels[-1] else pairs[0] <= pairs[1]
            )
        pairs = pairs[:, is_valid]
        num_batches = 1 + pairs.shape[1] * left.bitmaps.shape[1] // _WORDS_PER_BATCH
        batches = np.array_split(pairs, num_batches, axis=1)
        candidate_masks = [
            may_reach_threshold(left.take(a), right.take(b), threshold)
            for a, b in batches
        ]
        pairs = pairs[:, np.concatenate(candidate_masks)]
    return trees[0][0][pairs[0]], trees[-1][0][pairs[1]]


def _build_leaves(
    sets: TokenSets, bits: np.ndarray, num_bits: int
) -> tuple[np.ndarray, Nodes]:
    """Return the sort order and leaf nodes, sorted by minimum token so similar sets are siblings."""
    min_tokens = np.minimum.reduceat(sets.tokens, lengths_to_offsets(sets.lengths)[:-1])
    order = np.lexsort((sets.sizes, min_tokens))
    bitmaps = _build_bitmaps(
        sets.owners()[bits >= 0], bits[bits >= 0], len(order), num_bits
    )
    return order, Nodes(
        bitmaps, sets.sizes, sets.sizes, np.zeros_like(sets.sizes)
    ).take(order)


def _build_bitmaps(
    rows: np.ndarray, bits: np.ndarray, num_rows: int, num_bits: int
) -> np.ndarray:
    bitmaps = np.zeros((num_rows, max(1, -(-num_bits // 64))), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps
