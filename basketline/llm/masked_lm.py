"""Document scoring by masked pseudo-likelihood (after Salazar et al., 2020).

A small network predicts each word from its left and right context, and a document's score is the
sum of those conditional log-probabilities. The network is trained on the whole corpus, one split
at a time: all tasks run gradient descent from the same parameters, and the results are averaged.

Frequent words have dedicated tokens. Any other word is predicted in two stages: first a token
derived from its case and suffix, then the word given that token, using its count in the lexicon.
The lexicon is a table of every word seen more than once; it grows with the corpus and is joined to
the texts. One count per word is reallocated to a byte bigram model (absolute discounting), which
scores unseen words by their spelling, so every word is covered and gibberish is penalised.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from basketline.llm.adam import Adam
from basketline.llm.frames import sum_over_partitions, sanitized_text
from basketline.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from basketline.llm.window_network import VOCAB_SIZE, WindowNetwork, build_contexts
from basketline.llm.words import (
    SLICE_BYTES,
    TokenizedTexts,
    join_strings,
    segment_sums,
    split_words,
    iter_text_slices,
)
from basketline.sources.scratch import materialize, release

RESULT_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "log_likelihood": pa.float64(), "perplexity": pa.float64()}
)

_NUM_SUFFIX_TOKENS = 1_024
_NUM_BYTE_PAIRS = 256 * 256
_SCORING_BATCH_SIZE = 65_536
# Approximate upper limit on the number of lexicon words held by one task.
_BUCKET_WORDS = 1_000_000


@dataclass(frozen=True)
class Predictor:
    """The fixed-size part of the model, which is sent to every task.

    `uses` and `distinct` are each token's total and distinct word counts in the corpus, and
    `spelling` holds the conditional log-probabilities of the byte bigram model.
    """

    frequent: pa.StringArray
    uses: np.ndarray
    distinct: np.ndarray
    spelling: np.ndarray
    network: WindowNetwork

    def log_shares(
        self, words: pa.StringArray, tokens: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Return each word's log-probability given its token, using the corpus counts in `uses`."""
        pairs, offsets = _extract_byte_pairs(words)
        log_counts = np.log(self.distinct)[tokens] + segment_sums(
            self.spelling[pairs], offsets
        )
        in_lexicon = uses > 1
        log_counts[in_lexicon] = np.logaddexp(
            log_counts[in_lexicon], np.log(uses[in_lexicon] - 1)
        )
        return np.where(
            tokens < _NUM_SUFFIX_TOKENS, log_counts - np.log(self.uses)[tokens], 0
        )

    def score(self, shard: Shard, entries: pa.Table | None) -> tuple:
        """Compute the `RESULT_SCHEMA` fields for a shard from the lexicon entries for its words."""
        words = split_words(shard.texts)
        tokens = _words_to_token_ids(words.vocabulary, self.frequent)
        counts = np.zeros(len(words.vocabulary))
        if entries is not None:
            entry_indices = pc.index_in(_keys(words.vocabulary), entries["key"])
            counts = entries["uses"].take(entry_indices).fill_null(0).to_numpy()
        log_probs = self.log_shares(words.vocabulary, tokens, counts)[words.ids]
        targets = tokens[words.ids]
        contexts = build_contexts(targets, words.owners())
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[batch] += self.network.log_probabilities(
                contexts[batch], targets[batch]
            )
        log_likelihoods = segment_sums(log_probs, words.bounds)
        # Cap the exponent so that a single very long word cannot overflow perplexity to infinity.
        perplexity = np.exp(
            np.minimum(-log_likelihoods / np.maximum(words.lengths, 1), 700)
        )
        return (
            words.lengths,
            log_likelihoods,
            pa.array(perplexity, mask=words.lengths == 0),
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A predictor and its materialised `lexicon`: `key` and `uses` of words seen more than once."""

    predictor: Predictor
    lexicon: DataFrame

    def score(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Score each full `text`; return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity`.

        A null text, or one without words, has no tokens, a log-likelihood of 0 and a null
        perplexity. Rows with null or duplicate ids are scored normally, with one result per row.
        Other columns are ignored, and an empty table gives an empty result.
        """
        corpus = ShardedCorpus(
            docs, shard_bytes, math.ceil(self.lexicon.count() / _BUCKET_WORDS)
        )
        entries = corpus.look_up(_get_lookup_keys, self.lexicon)
        return corpus.finish(self.predictor.score, entries, RESULT_SCHEMA)


def train_language_model(
    docs: DataFrame,
    epochs: int = 1,
    shares: int = 4,
    batch_size: int = 8_192,
    rate: float = 0.02,
) -> MaskedLanguageModel:
    """Count the words of every `text`, then train on the whole corpus for `epochs` epochs.

    Each epoch processes the texts in `shares` splits and averages the parameters after each one. A
    table without words gives a model that is roughly uniform over tokens. Training is reproducible
    for the same input partitioning.
    """
    text = sanitized_text().alias("text")
    counts = (
        docs.select(text)
        .mapInArrow(_count_words, "word string, uses long")
        .groupBy("word")
    )
    counts = materialize(counts.agg(F.sum("uses").alias("uses")))
    model = _init_predictor(counts)
    lexicon = _build_lexicon(counts)
    release(counts)
    steps = epochs * shares
    for step in range(steps):
        split = docs.filter(pmod(xxhash64("text"), lit(shares)) == step % shares)
        model = _train_round(
            model, split.select(text), batch_size, rate * (1 - step / steps), step
        )
    return MaskedLanguageModel(model, lexicon)


def _build_lexicon(counts: DataFrame) -> DataFrame:
    @arrow_udf("long")
    def hash_words(words: pa.Array) -> pa.Array:
        return pa.array(_keys(words))

    return materialize(
        counts.filter(col("uses") > 1).select(hash_words("word").alias("key"), "uses")
    )


def _init_predictor(counts: DataFrame) -> Predictor:
    """Initialise a predictor from unigram counts, with no word-order information."""
    # The predictor is sent to every task, so long words stay in the lexicon even when frequent.
    top_words = counts.filter((col("uses") > 1) & (octet_length("word") <= 64))
    top_words = top_words.orderBy(desc("uses"), "word").take(
        VOCAB_SIZE - _NUM_SUFFIX_TOKENS
    )
    frequent = pa.array([row.word for row in top_words], pa.string())
    size = 2 * VOCAB_SIZE + _NUM_BYTE_PAIRS
    split_points = [VOCAB_SIZE, 2 * VOCAB_SIZE]

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(size)
        totals, distinct, pair_counts = np.split(sums, split_points)
        for batch in batches:
            tokens = _words_to_token_ids(batch["word"], frequent)
            pairs, offsets = _extract_byte_pairs(batch["word"])
            totals += np.bincount(tokens, batch["uses"].to_numpy(), VOCAB_SIZE)
            distinct += np.bincount(tokens, minlength=VOCAB_SIZE)
            in_rare_word = np.repeat(tokens < _NUM_SUFFIX_TOKENS, np.diff(offsets))
            pair_counts += np.bincount(pairs[in_rare_word], minlength=_NUM_BYTE_PAIRS)
        return sums

    totals, distinct, pair_counts = np.split(
        sum_over_partitions(counts, aggregate_counts, [size]) + 0.01, split_points
    )
    pair_counts = pair_counts.reshape(256, 256)
    pair_log_probs = (
        np.log(pair_counts / pair_counts.sum(axis=1, keepdims=True))
        .astype(np.float32)
        .ravel()
    )
    return Predictor(
        frequent, totals, distinct, pair_log_probs, WindowNetwork.from_counts(totals)
    )


def _train_round(
    model: Predictor, texts: DataFrame, batch_size: int, rate: float, seed: int
) -> Predictor:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network = WindowNetwork(model.network.parameters.copy())
        optimiser = Adam(network.parameters, rate)
        rng = np.random.default_rng(seed)
        num_tokens = 0
        for words in _iter_word_slices(batches, SLICE_BYTES):
            targets = _words_to_token_ids(words.vocabulary, model.frequent)[words.ids]
            contexts = build_contexts(targets, words.owners())
            order = rng.permutation(len(targets))
            for start in range(0, len(order), batch_size):
                indices = order[start : start + batch_size]
                optimiser.step(
                    network.gradient(contexts.take(indices, axis=0), targets[indices])
                )
            num_tokens += len(targets)
        return np.append(network.parameters, 1.0) * num_tokens

    sums = sum_over_partitions(
        texts, train_partition, [len(model.network.parameters) + 1]
    )
    weighted_params, num_tokens = sums[:-1], sums[-1]
    if not num_tokens:
        return model
    return replace(
        model, network=WindowNetwork((weighted_params / num_tokens).astype(np.float32))
    )


def _iter_word_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[TokenizedTexts]:
    for batch in batches:
        yield from map(split_words, iter_text_slices(batch["text"], max_bytes))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _iter_word_slices(batches, SHARD_BYTES):
        yield pa.record_batch(
            {"word": words.vocabulary, "uses": np.bincount(words.ids)}
        )


def _get_lookup_keys(shard: Shard) -> np.ndarray:
    return _keys(pc.ascii_split_whitespace(shard.texts).flatten().unique())


def _keys(words: pa.StringArray) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64).view(
        np.int64
    )


def _words_to_token_ids(words: pa.StringArray, frequent: pa.StringArray) -> np.ndarray:
    """Map words to token ids; infrequent ones get case/suffix hashes below `_NUM_SUFFIX_TOKENS`."""
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(text.encode()) for text in suffixes.dictionary.to_pylist()], int
    )
    is_capitalised = pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)).to_numpy(
        zero_copy_only=False
    )
    suffix_tokens = (
        2 * hashes[suffixes.indices.to_numpy()] + is_capitalised
    ) % _NUM_SUFFIX_TOKENS
    ranks = pc.index_in(words, frequent).fill_null(-1).to_numpy()
    return np.where(ranks < 0, suffix_tokens, _NUM_SUFFIX_TOKENS + ranks).astype(
        np.int16
    )


def _extract_byte_pairs(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of the space-padded words and per-word offsets into them."""
    encoded = np.frombuffer(join_strings(words, " ").encode(), np.uint8)
    offsets = np.flatnonzero(encoded == ord(" "))[: len(words) + 1]
    return (encoded[:-1].astype(np.intp) << 8 | encoded[1:])[: offsets[-1]], offsets
