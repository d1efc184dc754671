"""All names, addresses and numbers in these tests are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.llm import pii_rules, queries
from basketline.llm.crf import SequenceBatch, Crf
from basketline.llm.pii import train_tagger
from basketline.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
    collect_documents,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind, matched_text):
        digits = [int(char) for char in matched_text[::-1] if char.isdigit()]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(sample_docs):
    return train_tagger(generate_synthetic_examples(sample_docs))


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*"a@.-+( 1\n", "b.c", "0.", "256.", "0" * 7, "+12"]),
        max_size=25,
    )
)
def test_rules_match_reference_patterns(fragments):
    assert pii_rules.rule_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_rules_run_in_linear_time_on_long_digit_sequences():
    assert pii_rules.rule_spans("1" * 1_000_000 + ".2 @") == []


def test_viterbi_and_marginals_match_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 3])
    batch = SequenceBatch([["a"], ["b"], ["a", "b"]], rng.integers(3, size=11), lengths)
    crf = Crf({"a": 1, "b": 2}, rng.normal(size=(3, 3, 3)), rng.normal(size=(3, 3)))
    feature_ids = batch.numbered(crf.numbers)
    token_order = np.argsort(batch.order)
    scores = crf.scores(batch, feature_ids)[:, token_order]
    marginals = crf.expectations(batch, feature_ids)[0][:, token_order]
    for tokens in filter(len, np.split(np.arange(11), np.cumsum(batch.lengths))):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]]
        path_weights = np.exp(
            scores[paths, tokens].sum(axis=1) + transition_scores.sum(axis=1)
        )
        assert (
            crf.decode(batch)[tokens].tolist() == paths[path_weights.argmax()].tolist()
        )
        assert marginals[0, tokens] == pytest.approx(
            path_weights @ (paths == 0) / path_weights.sum()
        )


def test_crf_redacts_pii_missed_by_rules_without_false_positives(spark, tagger):
    cases = {
        "🙂 first\nwe asked Dr. Ada Quill, and left": "🙂 first\nwe asked Dr. [NAME], and left",
        "ring (555) 010-4477 or 555-010-9921.": "ring [PHONE] or [PHONE].",
        "to ada [at] example [dot] org today": "to [EMAIL] today",
        "write to renée.q@example.org soon": "write to [EMAIL] soon",
        "from 10.0.0.1 with 4111 1111 1111 1111": "from [IP] with [CARD]",
        "order 4111111111111112 of 2024-05-17 in New York": None,
        "version 3.11.2 costs $1,299.00 at noon": None,
    }
    docs = create_documents_df(spark, [*enumerate(cases), (99, None)])
    redacted = tagger.redact(docs)
    expected = [masked or text for text, masked in cases.items()]
    assert [text for _, text in sorted(collect_documents(redacted))] == [
        *expected,
        None,
    ]
    assert_columns_untouched(redacted, docs)


@pytest.mark.parametrize("length", [12, 13, 200])
def test_detects_and_redacts_entities_of_any_length(spark, length):
    def make_example(word_count):
        names = " ".join(["Quill"] * word_count)
        return f"signed {names} today", [("name", 7, 7 + len(names))]

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    model = train_tagger(
        spark.createDataFrame(list(map(make_example, range(1, 30))), schema)
    )
    text, spans = make_example(length)
    docs = create_documents_df(spark, [(1, text)])
    assert model.find(docs).first().spans == spans
    assert model.redact(docs).first().text == "signed [NAME] today"


def test_edge_case_rows_have_no_spans(spark, tagger):
    actual = tagger.find(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert [(row.rule_spans, row.spans) for row in actual] == [([], [])] * len(
        EDGE_CASE_ROWS
    )


def test_falls_back_to_rules_without_training_examples(spark):
    empty_df = create_documents_df(spark, [])
    tagger = train_tagger(generate_synthetic_examples(empty_df, count=5).limit(0))
    assert tagger.find(empty_df).isEmpty()
    assert tagger.find(
        create_documents_df(spark, [(1, "Dr. Q a@b.c")])
    ).first().spans == [("email", 6, 11)]


def test_sample_corpus_preserves_rule_spans_and_flags_no_clean_documents(
    spark, sample_folder, sample_docs
):
    texts = dict(collect_documents(sample_docs))
    for row in queries.personal_data(spark, sample_folder).collect():
        text = texts.pop(row.doc_id)
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ]
        assert row.base_sha256 == brute_force.sha256(",".join(expected))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))
        assert expected or not row.spans
    assert not texts
