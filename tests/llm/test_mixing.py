import math
from collections import Counter

import pytest

from basketline.llm import queries
from basketline.llm.mixing import TemperatureMix
from basketline.operators import lookup
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, table

SOURCES = ["large"] * 800 + ["middle"] * 150 + [None] * 40 + ["small"] * 10
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 11), source)
    for doc_id, source in enumerate(SOURCES)
]


def create_corpus_df(spark, rows=ROWS):
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    return add_conflicting_columns(table(spark, schema, rows))


def test_exponent_achieves_target_entropy(spark):
    weights = (
        TemperatureMix(target_entropy=0.8, max_repeats=99)
        .weights(create_corpus_df(spark))
        .collect()
    )
    entropy = -sum(row.weight * math.log(row.weight) for row in weights)
    assert entropy == pytest.approx(0.8 * math.log(4), abs=1e-5)
    normalizer = sum(row.tokens**row.exponent for row in weights)
    assert all(
        row.weight == pytest.approx(row.tokens**row.exponent / normalizer)
        for row in weights
    )


def test_max_repeats_caps_upsampling(spark):
    weights = (
        TemperatureMix(target_entropy=1, max_repeats=3)
        .weights(create_corpus_df(spark))
        .collect()
    )
    assert max(row.quota / row.tokens for row in weights) == pytest.approx(3, abs=1e-3)


def test_rejects_budget_exceeding_repeat_limit(spark):
    with pytest.raises(ValueError):
        TemperatureMix(budget=10**9).weights(create_corpus_df(spark))


def test_each_source_fills_quota_with_evenly_repeated_documents(spark):
    mix = TemperatureMix(target_entropy=0.9, max_repeats=6.5, budget=7_000)
    sampled_rows = mix.draw(create_corpus_df(spark)).collect()
    for source in mix.weights(create_corpus_df(spark)).collect():
        source_rows = [row for row in sampled_rows if row.source == source.source]
        assert (
            0 <= source.quota - sum(len(row.text.split()) for row in source_rows) < 15
        )
        doc_counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            source.quota // source.tokens,
        )
        assert {
            doc_counts[doc_id] for doc_id, _, name in ROWS if name == source.source
        } <= {epochs, epochs + 1}
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    first_half = sorted(sampled_rows, key=lambda row: row.position)[
        : len(sampled_rows) // 2
    ]
    assert {row.source for row in first_half} == set(SOURCES)


def test_sample_depends_on_seed_but_not_join_strategy_or_partitioning(
    spark, monkeypatch
):
    def count_sampled_docs(docs, seed):
        return Counter(
            row.doc_id for row in TemperatureMix(seed=seed).resample(docs).collect()
        )

    baseline_counts = count_sampled_docs(create_corpus_df(spark), 1)
    assert baseline_counts != count_sampled_docs(create_corpus_df(spark), 2)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_ROWS", 100)
    shuffled_df = TemperatureMix(seed=1).resample(
        create_corpus_df(spark).repartition(7)
    )
    assert baseline_counts == Counter(row.doc_id for row in shuffled_df.collect())
    assert_columns_untouched(shuffled_df, create_corpus_df(spark))


def test_keeps_each_nonblank_row_once_when_target_entropy_is_already_met(spark):
    rows = [(*row, [None, "a"][i % 2]) for i, row in enumerate(EDGE_CASE_ROWS)]
    resampled_df = TemperatureMix(target_entropy=0).resample(
        create_corpus_df(spark, rows)
    )
    expected = [row for row in rows if brute_force.split_words(row[1])]
    assert_same_rows(resampled_df.select("doc_id", "text", "source"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_sample_is_empty_when_input_has_no_tokens(spark, rows):
    assert TemperatureMix().draw(create_corpus_df(spark, rows)).isEmpty()


def test_approximately_preserves_sample_corpus_token_count(
    spark, sample_folder, sample_docs
):
    total_tokens = sum(
        len(brute_force.split_words(row.text)) for row in sample_docs.collect()
    )
    sampled_tokens = sum(
        row.n_tokens for row in queries.source_mix(spark, sample_folder).collect()
    )
    assert 0.95 * total_tokens <= sampled_tokens <= total_tokens
