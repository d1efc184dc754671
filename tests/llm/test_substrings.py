import pytest

from basketline.llm import shards
from basketline.llm.substrings import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_duplicate_substrings(
        create_documents_df(spark, rows).repartition(3), window, **options
    ).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in actual
    )
    assert_same_rows(
        [
            (row.doc_id, row.n_words, brute_force.split_words(row.text))
            for row in actual
        ],
        brute_force.remove_repeated_windows(rows, window),
    )


def test_removes_full_windows_at_any_offset_but_not_shorter_matches(spark):
    rows = []
    for shift in range(22):
        passage = generate_text(shift, 20 - shift % 2)
        rows.append((shift, f"{generate_text(100 + shift, shift // 2)} {passage} end"))
        rows.append((50 + shift, f"{generate_text(200 + shift, 3)} {passage}"))
    modified_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), shard_bytes=2_000
    ).filter("n_removed > 0")
    assert_same_rows(
        modified_df.select("doc_id", "n_removed"), [(n, 20) for n in range(50, 72, 2)]
    )


@pytest.mark.parametrize("window", [1, 7, 12])
def test_dense_overlapping_duplicates(spark, window):
    rows = [
        (doc_id, generate_text(doc_id, 5 * doc_id, vocabulary=2))
        for doc_id in range(30)
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=2_000)


def test_multi_stage_shuffle_handles_edge_cases_and_shared_passage(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 2)
    monkeypatch.setattr(shards, "MAX_TASKS", 3)
    rows = [
        (
            n,
            f"{generate_text(n, n % 13)} {generate_text(500, 25)} {generate_text(n + 100, 9)}",
        )
        for n in range(60)
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + rows, 20, shard_bytes=40_000)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, "a b c d"), (2, " x\ta b\nc d  y\nb c d")]
    second_doc = (
        remove_duplicate_substrings(create_documents_df(spark, rows), window=3)
        .filter("doc_id = 2")
        .first()
    )
    assert (second_doc.text, second_doc.spans) == (" x\ty\n", [(1, 5), (6, 9)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 20)
