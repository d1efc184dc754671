import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.llm import bpe, pretokens, queries
from basketline.llm.bpe import BytePairCodec, Merges, merge_pairs
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, collect_documents
from tests.support import assert_same_rows, stop


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def library(codec):
    return brute_force.build_tiktoken_encoder(codec)


@pytest.fixture(scope="module")
def ranks(codec):
    return {token: rank for rank, token in enumerate(codec.tokens.to_pylist())}


@pytest.fixture(scope="module")
def merges(codec):
    return Merges.of(codec.tokens)


def pretokenize_texts(texts, pattern=pretokens.SPLIT_PATTERN):
    words = pretokens.split_pretokens(pa.array(texts), pattern)
    pretoken_strings = words.vocabulary.take(words.ids).to_pylist()
    return [
        pretoken_strings[start:end]
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(text=st.text("aeinrst'l 019.=é中🙂\n\t\x1c\x85  ", max_size=60))
def test_merge_pairs_matches_tiktoken(codec, library, ranks, text):
    words = regex.findall(codec.pattern, text)
    ids = [token for word in words for token in merge_pairs(word.encode(), ranks)]
    assert ids == library.encode_ordinary(text)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text("strevmld' 1²é中🙂\0\n\x1c\x85\u3000", max_size=20), min_size=1
    )
)
def test_batch_pretokenization_matches_per_text_regex(texts):
    texts = [*texts, "we'll've 'd\n're''s'", "s"]
    for pattern in (pretokens.SPLIT_PATTERN, r"\w+|\W"):
        assert pretokenize_texts(texts, pattern) == [
            regex.findall(pattern, text) for text in texts
        ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    words=st.lists(st.text("aeinrst 0=é中🙂", min_size=1, max_size=80).map(str.encode))
)
def test_vectorized_merges_match_per_word_merges(merges, ranks, words):
    encoded = merges.encode(pa.array(words, pa.binary()))
    assert encoded.to_pylist() == [merge_pairs(word, ranks) for word in words]


def test_typical_text_avoids_per_word_python_fallback(merges, library, monkeypatch):
    monkeypatch.setattr(pretokens, "_match", stop)
    monkeypatch.setattr(bpe, "merge_pairs", stop)
    text = "They've   repriced 12345 rutabagas,\n\naaaaaaaaa 叶菜!"
    words = pretokens.split_pretokens(pa.array([text]))
    ids = merges.encode(words.vocabulary.cast(pa.binary())).take(words.ids)
    assert ids.flatten().to_pylist() == library.encode_ordinary(text)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, codec, library):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|>  I'll   pay 1234\n\n")]
    encoded_df = codec.encode(
        create_documents_df(spark, rows).repartition(3), shard_bytes=50_000
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("bytes", codec.decode("token_ids")), expected
    )


def test_unknown_ids_decode_to_null(spark, codec):
    rows = [([64, 65],), ([],), (None,), ([64, -1],), ([50_256],), ([None],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        codec.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_sample_corpus_matches_tiktoken(spark, sample_folder, sample_docs, library):
    expected = []
    for doc_id, text in collect_documents(sample_docs):
        ids = library.encode_ordinary(text)
        digests = map(brute_force.sha256, [" ".join(map(str, ids)), text])
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe(spark, sample_folder), expected)


def test_empty_table(spark, codec):
    assert codec.encode(create_documents_df(spark, [])).isEmpty()
