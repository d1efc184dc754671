"""Language identification for documents that may mix languages.

A word's likelihood in a language is computed from its character n-grams. A document is modelled as
a mixture: each word is drawn from one language, with weights estimated by expectation-maximisation
(EM). Languages are selected greedily in descending order of weight, and each is kept only if it
raises the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from basketline.llm.frames import (
    map_texts,
    sum_over_partitions,
    sanitized_text,
    with_struct_fields,
)
from basketline.llm.words import (
    SLICE_BYTES,
    lengths_to_offsets,
    classify_code_points,
    to_code_points,
    segment_sums,
    split_words,
    iter_text_slices,
)

UNDETERMINED = "und"
# The model takes half a megabyte per language and is sent to every task.
MAX_LANGUAGES = 256
RESULT_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.map_(pa.string(), pa.float64()),
    }
)

_MAX_NGRAM_ORDER = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_BACKGROUND_SHARE = 0.01
_EM_STEPS = 10


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character n-gram language classifier, with `log_probs` indexed by `[language, n-gram]`.

    Each additional language must raise a document's log-likelihood by more than
    `penalty` x ln(1 + word count).
    """

    languages: tuple[str, ...]
    log_probs: np.ndarray
    penalty: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `mixture` to every row, replacing columns of those names.

        `mixture` maps each selected language to its fraction of the words, and `lang_pred` is the
        dominant language, with ties broken by name. `score` is its fraction times the probability
        that those words are in that language rather than another. The result is `und` with score 0
        if the text is null or has no letters, or the model has no languages. Only `text` is read.
        """
        return with_struct_fields(docs, self._result(), RESULT_SCHEMA)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows whose identified language scores at least `min_score`, adding no columns."""
        result = self._result()
        return docs.filter(
            (result["lang_pred"] != UNDETERMINED) & (result["score"] >= min_score)
        )

    def _result(self) -> Column:
        return map_texts(
            self._infer, RESULT_SCHEMA, SLICE_BYTES * 8 // max(8, len(self.languages))
        )

    def _infer(self, texts: pa.StringArray) -> tuple:
        words = split_words(texts)
        ngrams, ngram_offsets = _hash_character_ngrams(words.vocabulary)
        doc_indices, word_ids, counts = words.bags()
        has_letter = (segment_sums(ngrams[0] > 0, ngram_offsets) > 0)[word_ids]
        sizes = np.bincount(doc_indices[has_letter], minlength=len(texts))
        scorable = (sizes > 0) & bool(self.languages)

        weights = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        best = np.full(len(texts), len(self.languages))
        if scorable.any():
            # Every letter is in n-grams of each order, so the orders are averaged, not multiplied.
            word_scores = np.stack(
                [
                    segment_sums(row[ngrams].mean(axis=0), ngram_offsets)
                    for row in self.log_probs
                ]
            )
            likelihoods = np.exp(
                np.maximum(word_scores - word_scores.max(axis=0), -30)
            ).astype(np.float32)
            bags = _Bags(
                likelihoods.take(word_ids[has_letter], axis=1),
                counts[has_letter].astype(np.float32),
                sizes[scorable],
            )
            mixture = _select_languages(bags, self.penalty)
            weights[scorable], best[scorable] = mixture.T, mixture.argmax(axis=0)
            scores[scorable] = mixture.max(axis=0) * bags.certainty(mixture)

        names = pa.array([*self.languages, UNDETERMINED])
        chosen = weights > 0
        offsets = lengths_to_offsets(chosen.sum(axis=1)).astype(np.int32)
        mixtures = pa.MapArray.from_arrays(
            offsets, names.take(chosen.nonzero()[1]), weights[chosen]
        )
        return names.take(best), scores.clip(0, 1), mixtures


def train_identifier(docs: DataFrame, penalty: float = 3.0) -> LanguageIdentifier:
    """Train on the n-gram counts of every `text` whose `lang` is neither null nor `und`."""
    labelled = docs.select(col("lang").cast("string"), sanitized_text().alias("text"))
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    language_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    languages = tuple(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    shape = (len(languages), _NUM_FEATURES)
    if not languages:
        return LanguageIdentifier(languages, np.zeros(shape, np.float32), penalty)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in batches:
            for row, language in zip(counts, languages):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    words = split_words(texts)
                    ngrams, offsets = _hash_character_ngrams(words.vocabulary)
                    weights = np.repeat(
                        np.bincount(words.ids).astype(float), np.diff(offsets)
                    )
                    row += sum(
                        np.bincount(hashes, weights, _NUM_FEATURES) for hashes in ngrams
                    )
        counts[:, 0] = 0
        return counts

    counts = sum_over_partitions(labelled, count_ngrams, shape)
    ngram_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smooth with a shared background distribution so that unseen n-grams favour no language.
    background = (ngram_probs.mean(axis=0) + 1 / _NUM_FEATURES) / 2
    log_probs = np.log(
        (1 - _BACKGROUND_SHARE) * ngram_probs + _BACKGROUND_SHARE * background
    )
    return LanguageIdentifier(languages, log_probs.astype(np.float32), penalty)


def _hash_character_ngrams(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes indexed by `[order, position]` (0 if absent) and per-word offsets.

    Any non-letter counts as a boundary, which may begin or end an n-gram.
    """
    code_points = to_code_points(pc.utf8_lower(vocabulary), " ")
    offsets = np.flatnonzero(code_points == ord(" "))[: len(vocabulary) + 1]
    num_positions = offsets[-1]
    is_letter = np.pad(
        classify_code_points(code_points, str.isalpha).astype(bool),
        (0, _MAX_NGRAM_ORDER),
    )
    symbols = np.pad(code_points, (0, _MAX_NGRAM_ORDER)) * is_letter + np.uint32(1)

    ngrams = np.empty((_MAX_NGRAM_ORDER, num_positions), np.intp)
    hashes = np.zeros(num_positions, np.uint32)
    within_word = np.ones(num_positions, bool)
    has_letter = np.zeros(num_positions, bool)
    for shift in range(_MAX_NGRAM_ORDER):
        hashes = (hashes + symbols[shift : shift + num_positions]) * np.uint32(
            0x9E3779B1
        )
        has_letter |= is_letter[shift : shift + num_positions]
        ngrams[shift] = np.maximum(hashes >> (32 - _FEATURE_BITS), 1) * (
            has_letter & within_word
        )
        if shift:
            within_word &= is_letter[shift : shift + num_positions]
    return ngrams, offsets


@dataclass(frozen=True)
class _Bags:
    """Concatenated bags of words, with `likelihoods[language, word]` and word counts.

    `sizes` is the number of distinct words per document. Mixtures are indexed by
    `[language, document]`.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def only(self, doc_mask: np.ndarray) -> "_Bags":
        word_mask = np.repeat(doc_mask, self.sizes)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return _Bags(likelihoods, self.counts[word_mask], self.sizes[doc_mask])

    def totals(self, values: np.ndarray | float) -> np.ndarray:
        """Sum per-word values for each document, weighted by word count."""
        return segment_sums(values * self.counts, lengths_to_offsets(self.sizes))

    def fit(
        self, allowed: np.ndarray, steps: int = _EM_STEPS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit mixtures of the allowed languages by EM; return them and their log-likelihoods."""
        mixture = allowed / allowed.sum(axis=0)
        for _ in range(steps):
            expected_counts = self.totals(self._responsibilities(mixture))
            mixture = expected_counts / expected_counts.sum(axis=0)
        return mixture, self.totals(np.log(self._joint(mixture).sum(axis=0)))

    def certainty(self, mixture: np.ndarray) -> np.ndarray:
        """Return the dominant language's posterior probability, given the words assigned to it."""
        best = mixture.argmax(axis=0)[None]
        weights = np.take_along_axis(
            self._responsibilities(mixture), best.repeat(self.sizes, 1), 0
        )
        log_evidence = self.totals(np.log(self.likelihoods) * weights)
        odds = np.exp(log_evidence - log_evidence.max(axis=0))
        return np.take_along_axis(odds, best, 0)[0] / odds.sum(axis=0)

    def _joint(self, mixture: np.ndarray) -> np.ndarray:
        return self.likelihoods * mixture.astype(np.float32).repeat(self.sizes, axis=1)

    def _responsibilities(self, mixture: np.ndarray) -> np.ndarray:
        joint = self._joint(mixture)
        return joint / joint.sum(axis=0)


def _select_languages(bags: _Bags, penalty: float) -> np.ndarray:
    """Greedily select each document's languages by penalised likelihood and return the mixtures."""
    num_languages = len(bags.likelihoods)
    full_mixture, max_loglik = bags.fit(np.ones((num_languages, len(bags.sizes))))
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    min_gain = penalty * np.log1p(bags.totals(1.0))
    mixture, loglik = bags.fit(ranks == 0, steps=0)
    for rank in range(1, num_languages):
        # The log-likelihood with all languages is an upper bound for any subset.
        active = max_loglik - loglik > min_gain
        if not active.any():
            break
        new_mixture, new_loglik = bags.only(active).fit(
            ((mixture > 0) | (ranks == rank))[:, active]
        )
        improved = new_loglik - loglik[active] > min_gain[active]
        to_update = np.flatnonzero(active)[improved]
        mixture[:, to_update], loglik[to_update] = (
            new_mixture[:, improved],
            new_loglik[improved],
        )
    return mixture
