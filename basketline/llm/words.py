"""Vectorized word tokenization for a batch of texts within a task.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """A dictionary-encoded batch of texts: text `i` is `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.lengths)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        text_starts = np.repeat(self.bounds[:-1].astype(np.int32), self.lengths)
        return np.arange(len(self.ids), dtype=np.int32) - text_starts

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.lengths.astype(np.int32), self.lengths) - self.positions()

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bag-of-words arrays (text index, word id, count), sorted by text."""
        text_indices = self.owners().astype(np.int64)
        pairs, counts = np.unique(text_indices << 32 | self.ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def vocabulary_hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit hashes, with one column per vocabulary word."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, word_bytes))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding the end."""
    result = np.zeros_like(hashes)
    for offset in range(min(width, len(hashes))):
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(str(offset)) | 1)
        result[: len(hashes) - offset] += hashes[offset:] * multiplier
    return result


def iter_text_slices(
    texts: pa.StringArray, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of whole texts, about `max_bytes` each, to bound task memory."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(byte_offsets // max_bytes)),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def join_strings(strings: pa.StringArray, separator: str = "") -> str:
    """Join the strings with the separator, also adding it at both ends."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings), separator
    )
    return f"{separator}{joined[0].as_py()}{separator}"


def to_code_points(strings: pa.StringArray, separator: str = "") -> np.ndarray:
    return np.frombuffer(join_strings(strings, separator).encode("utf-32-le"), "<u4")


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to a one-byte class, calling `classify` once per distinct character."""
    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint8)
    lookup[unique_code_points] = [
        classify(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis; empty segments sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((*values.shape[:-1], len(non_empty)))
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=np.float64
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start
