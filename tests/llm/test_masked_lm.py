import math
import random
from collections import Counter

import numpy as np
import pytest

from basketline.llm import masked_lm, queries, window_network
from basketline.llm.masked_lm import train_language_model
from basketline.llm.window_network import VOCAB_SIZE, WindowNetwork, build_contexts
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_documents,
    generate_text,
)
from tests.support import assert_same_rows


def generate_sequential_text(seed: int, num_words: int = 60) -> list[str]:
    """Generate a synthetic sequence in which each word is predictable from its neighbours."""
    start = random.Random(seed).randrange(40)
    return [f"n{(start + offset) % 40}" for offset in range(num_words)]


def test_context_is_bidirectional_and_excludes_target_and_other_documents():
    contexts = build_contexts(np.array([1, 2, 3, 4]), np.array([0, 0, 0, 2]))
    assert contexts[1].tolist() == [VOCAB_SIZE, 1, 3, VOCAB_SIZE]
    assert contexts[3].tolist() == [VOCAB_SIZE] * 4


def test_token_probabilities_sum_to_one():
    network = WindowNetwork.from_counts(np.arange(1.0, VOCAB_SIZE + 1))
    log_probs = network.log_probabilities(
        np.tile([5, 6, 7, 8], (VOCAB_SIZE, 1)), np.arange(VOCAB_SIZE)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = WindowNetwork.from_counts(np.ones(VOCAB_SIZE)).parameters.astype(float)
    batch = rng.integers(VOCAB_SIZE + 1, size=(50, 4)), rng.integers(
        VOCAB_SIZE, size=50
    )
    for direction in rng.normal(size=(3, len(parameters))):
        loss_plus, loss_minus = (
            -WindowNetwork(parameters + step * direction)
            .log_probabilities(*batch)
            .mean()
            for step in (1e-6, -1e-6)
        )
        directional_derivative = WindowNetwork(parameters).gradient(*batch) @ direction
        assert directional_derivative == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4
        )


def test_scores_and_gradient_are_independent_of_block_size(monkeypatch):
    rng = np.random.default_rng(0)
    network = WindowNetwork(
        WindowNetwork.from_counts(np.ones(VOCAB_SIZE)).parameters.astype(float)
    )
    batch = rng.integers(VOCAB_SIZE + 1, size=(500, 4)), rng.integers(
        VOCAB_SIZE, size=500
    )
    log_probs = network.log_probabilities(*batch)
    gradient = network.gradient(*batch)
    monkeypatch.setattr(window_network, "_BLOCK_ROWS", 7)
    np.testing.assert_allclose(network.log_probabilities(*batch), log_probs)
    np.testing.assert_allclose(network.gradient(*batch), gradient, atol=1e-12)


def test_unseen_text_has_lower_perplexity_than_shuffled_text_and_gibberish(spark):
    train_df = create_documents_df(
        spark, [(n, " ".join(generate_sequential_text(n))) for n in range(300)]
    ).repartition(2)
    model = train_language_model(train_df, shares=3, batch_size=128)
    words = generate_sequential_text(1_000, 50)
    texts = [
        words,
        random.Random(0).sample(words, 50),
        [f"qzx{word}" for word in words],
    ]
    scores_df = model.score(
        create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    )
    natural, shuffled, gibberish = (
        row.perplexity for row in scores_df.orderBy("doc_id").collect()
    )
    assert natural < 3 and 30 < shuffled < gibberish


def test_frequent_words_with_same_suffix_get_distinct_tokens(spark):
    words = [f"w{i}ed" for i in range(3_072)]
    model = train_language_model(
        create_documents_df(spark, [(1, " ".join(words * 2))]), shares=1
    )
    assert set(model.predictor.frequent.to_pylist()) == set(words)


def test_out_of_vocabulary_words_are_scored_by_frequency(spark, monkeypatch):
    # These words share a suffix and are too rare to be included in the network's vocabulary.
    rare_word_counts = {"pomegranates": 5, "nectarines": 2, "quinces": 1}
    texts = [generate_text(seed, 3_000, vocabulary=8_000) for seed in range(40)]
    texts += Counter(rare_word_counts).elements()
    model = train_language_model(
        create_documents_df(spark, list(enumerate(texts))), shares=1
    )
    word_counts = Counter(" ".join(texts).split())
    assert (
        model.lexicon.count()
        == sum(count > 1 for count in word_counts.values())
        > VOCAB_SIZE
    )

    docs = create_documents_df(spark, list(enumerate([*rare_word_counts, *texts[:3]])))
    scores = model.score(docs).orderBy("doc_id").collect()
    freq5_score, freq2_score, freq1_score = (row.log_likelihood for row in scores[:3])
    assert (
        freq5_score - freq2_score == pytest.approx(math.log(4), abs=1e-3)
        and freq1_score < freq2_score - 5
    )

    monkeypatch.setattr(masked_lm, "_BUCKET_WORDS", 500)
    bucketed_scores = model.score(docs).orderBy("doc_id").collect()
    assert [row.log_likelihood for row in bucketed_scores] == pytest.approx(
        [row.log_likelihood for row in scores], rel=1e-5
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], EDGE_CASE_ROWS])
def test_handles_edge_case_rows_and_empty_table(spark, rows):
    docs = create_documents_df(spark, rows)
    scores = train_language_model(docs, shares=1).score(docs).collect()
    expected = [(doc_id, len(brute_force.split_words(text))) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in scores], expected)
    for row in scores:
        if row.n_tokens:
            assert row.log_likelihood < 0 and 1 < row.perplexity < math.inf
        else:
            assert (row.log_likelihood, row.perplexity) == (0, None)


def test_scores_every_word_in_sample_corpus(spark, sample_folder, sample_docs):
    scores = queries.lm_scores(spark, sample_folder).collect()
    expected = {
        doc_id: len(brute_force.split_words(text))
        for doc_id, text in collect_documents(sample_docs)
    }
    assert {row.doc_id: row.n_tokens for row in scores} == expected
    for row in scores:
        assert row.log_likelihood == pytest.approx(
            -row.n_tokens * math.log(row.perplexity)
        )
