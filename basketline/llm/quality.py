"""A quality classifier: Gaussian-kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed number of
columns, so the size of the normal equations is independent of the corpus. Each partition
contributes partial sums, and one small system is solved. Isotonic regression then calibrates ridge
scores to probabilities. It is fitted on out-of-fold scores, from models that are solved from the
same sums without an extra pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from basketline.llm.frames import (
    document_id,
    map_texts,
    sum_over_partitions,
    with_struct_fields,
)
from basketline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    classify_code_points,
    to_code_points,
    segment_sums,
    split_words,
    hash_windows,
)
from basketline.operators.lookup import LookupTable
from basketline.sources.scratch import materialize

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "word_concentration",
    "distinct_trigram_share",
    "distinct_line_share",
)
RESULT_SCHEMA = pa.schema({"score": pa.float64()})

_LOWER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
_NUM_FOLDS = 4
# Histogram bin edges for calibrating ridge scores, with an open-ended bin on each side.
_BIN_EDGES = np.linspace(-0.5, 1.5, 2_001)


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot product approximates a Gaussian kernel between rows of statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on the features, and calibrated `probabilities` at ascending score `knots`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that a document is of good quality.

        Only `text` is read, so identical texts get the same score. Null text is treated as empty.
        """

        def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
            raw_scores = (
                self.features(compute_text_statistics(texts)) * self.weights
            ).sum(axis=1)
            return [np.interp(raw_scores, self.knots, self.probabilities)]

        return with_struct_fields(
            docs, map_texts(score_batch, RESULT_SCHEMA), RESULT_SCHEMA
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 192,
    bandwidth: float = 3.0,
    l2_penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on every document that has a `quality` of 0 or 1 in `labels`, joined on `doc_id`.

    The kernel's `bandwidth` is in standard deviations of the statistics. Null ids and labels are
    ignored, and multiple labels for one id are averaged. Without labels every score is 0.5.
    """
    examples = materialize(_build_training_examples(docs, labels))
    num_stats = len(STATISTICS)
    num_features = 2 * num_frequencies

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((3, num_stats))
        for statistics, _, _ in map(_unpack_batch, batches):
            sums += [(statistics**power).sum(axis=0) for power in range(3)]
        return sums

    count, *power_sums = sum_over_partitions(examples, sum_moments, (3, num_stats))
    mean, mean_square = power_sums / np.maximum(count, 1)
    std = np.sqrt(np.maximum(mean_square - mean**2, 1e-4))
    directions = np.random.default_rng(seed).normal(size=(num_stats, num_frequencies))
    features = FourierFeatures(mean, directions / (bandwidth * std[:, None]))

    def sum_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((_NUM_FOLDS, num_features + 1, num_features + 1))
        for statistics, quality, folds in map(_unpack_batch, batches):
            for fold in range(_NUM_FOLDS):
                in_fold = folds == fold
                rows = np.column_stack(
                    [features(statistics[in_fold]), quality[in_fold]]
                )
                sums[fold] += rows.T @ rows
        return sums

    def solve_ridge(sums: np.ndarray) -> np.ndarray:
        # No intercept, so an out-of-distribution text scores low rather than average.
        return np.linalg.solve(
            sums[:-1, :-1] + l2_penalty * np.eye(num_features), sums[:-1, -1]
        )

    sums_by_fold = sum_over_partitions(
        examples, sum_normal_equations, (_NUM_FOLDS, num_features + 1, num_features + 1)
    )
    out_of_fold_weights = np.stack(
        [
            solve_ridge(sums_by_fold.sum(axis=0) - fold_sums)
            for fold_sums in sums_by_fold
        ]
    )

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((len(_BIN_EDGES) + 1, 3))
        for statistics, quality, folds in map(_unpack_batch, batches):
            scores = (features(statistics) * out_of_fold_weights[folds]).sum(axis=1)
            rows = np.column_stack([np.ones_like(scores), scores, quality])
            np.add.at(sums, np.searchsorted(_BIN_EDGES, scores), rows)
        return sums

    knots, probabilities = fit_isotonic_regression(
        sum_over_partitions(examples, build_histogram, (len(_BIN_EDGES) + 1, 3))
    )
    return QualityModel(
        features, solve_ridge(sums_by_fold.sum(axis=0)), knots, probabilities
    )


def fit_isotonic_regression(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over (count, sum of x, sum of y) bins; return mean x, y per pool."""
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    count, sum_x, sum_y = np.array(pools or [[1, 0, 0.5]]).T
    return sum_x / count, sum_y / count


def compute_text_statistics(texts: pa.StringArray) -> np.ndarray:
    """Return one row of language-independent `STATISTICS` per text."""
    words = split_words(texts)
    text_indices, word_ids, counts = words.bags()
    distinct_counts = np.bincount(text_indices, minlength=len(texts))
    char_classes = classify_code_points(
        to_code_points(words.vocabulary), _classify_character
    )
    vocab_offsets = lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy())
    word_class_counts = np.stack(
        [
            segment_sums(char_classes == class_id, vocab_offsets)
            for class_id in range(_SYMBOL + 1)
        ]
    )
    letter_counts = word_class_counts[_LOWER] + word_class_counts[_CAPITAL]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(
            word_values.take(word_ids, axis=-1) * counts,
            lengths_to_offsets(distinct_counts),
        )

    text_class_counts = sum_per_text(word_class_counts)
    word_counts = np.maximum(words.lengths, 1)
    char_counts = np.maximum(text_class_counts.sum(axis=0), 1)
    trigram_counts = np.maximum(words.lengths - 2, 0)
    trigrams = hash_windows(words.ids.astype(np.uint64), 3)[words.remaining() >= 3]
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log(char_counts / word_counts),
            np.log1p(words.lengths / line_counts),
            *(text_class_counts[_CAPITAL:] / char_counts),
            sum_per_text((letter_counts > 0) & (letter_counts <= 3)) / word_counts,
            sum_per_text(letter_counts == 0) / word_counts,
            distinct_counts / word_counts,
            np.sqrt(segment_sums(counts**2, lengths_to_offsets(distinct_counts)))
            / word_counts,
            _distinct_ratio(pa.array(trigrams), trigram_counts),
            _distinct_ratio(lines.flatten(), line_counts),
        ]
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:'\"()-" else _SYMBOL


def _distinct_ratio(items: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return the ratio of distinct to total items for each text, or 1 if it has no items."""
    encoded = items.dictionary_encode()
    text_indices, _, _ = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    ).bags()
    return np.maximum(
        np.bincount(text_indices, minlength=len(lengths)), 1
    ) / np.maximum(lengths, 1)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join text statistics to labels, computing the statistics first to avoid shuffling text."""
    schema = pa.schema({name: pa.float64() for name in STATISTICS})
    statistics = map_texts(lambda texts: compute_text_statistics(texts).T, schema)
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy(document_id())
    doc_stats = docs.select(document_id(), statistics.alias("statistics"))
    labelled = LookupTable(
        labels_by_doc.agg(avg("quality").alias("quality")), ["doc_id"]
    ).join(doc_stats)
    # Duplicate texts have identical statistics, so they hash to the same fold.
    fold = pmod(xxhash64("statistics"), lit(_NUM_FOLDS))
    return labelled.select("statistics.*", "quality", fold.alias("fold"))


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
    return statistics, batch["quality"].to_numpy(), batch["fold"].to_numpy()
