from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.llm import queries
from basketline.llm.jaccard import JaccardJoin
from basketline.llm.signature_tree import (
    FOLDED_BITS,
    TokenSets,
    folded_root,
    may_reach_threshold,
    find_similar_pairs,
)
from basketline.operators import lookup
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
    apply_random_edits,
    collect_documents,
    generate_text,
)
from tests.support import assert_same_rows

# Use multiples of half the folded bitmap width to force bit collisions.
tokens = st.integers(-6, 6).map(lambda n: n * FOLDED_BITS // 2)
token_set_lists = st.lists(st.frozensets(tokens, min_size=1), min_size=1, max_size=25)

_LONG_TEXT_WORDS = generate_text(1, 400).split()
ROWS = [
    *EDGE_CASE_ROWS,
    # A dense cluster, a cluster with similarities near the threshold, and a sliding-window chain.
    *((i, apply_random_edits(generate_text(2, 120), i, 1)) for i in range(30)),
    *((100 + i, apply_random_edits(generate_text(3, 110), i, 2)) for i in range(30)),
    *((200 - i, " ".join(_LONG_TEXT_WORDS[6 * i :][:60])) for i in range(25)),
    # Documents that share most of their text but fall below the similarity threshold.
    *(
        (300 + i, f"{generate_text(4, 84)} {generate_text(50 + i, 20)}")
        for i in range(15)
    ),
    # Boundary cases: sharing 3 of 4 shingles meets the threshold exactly; 2 of 3 does not.
    *enumerate(
        ["a b c d e f g", "A B C D E F G H", "a b c d e f", "É", "é"], start=400
    ),
]


def as_sets(token_sets) -> TokenSets:
    sizes = np.array([len(token_set) for token_set in token_sets])
    return TokenSets(
        np.array([token for token_set in token_sets for token in token_set]),
        sizes,
        sizes,
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    token_set_lists, token_set_lists, st.fractions(Fraction(1, 4), 1, max_denominator=9)
)
def test_dual_traversal_never_prunes_similar_pairs(left, right, threshold):
    def is_similar(set_a, set_b):
        return len(set_a & set_b) >= threshold * len(set_a | set_b)

    left_indices = range(len(left))
    right_indices = range(len(right))
    self_join_pairs = [
        (a, b) for a, b in combinations(left_indices, 2) if is_similar(left[a], left[b])
    ]
    cross_pairs = [
        (a, b)
        for a, b in product(left_indices, right_indices)
        if is_similar(left[a], right[b])
    ]
    sides = as_sets(left), as_sets(right)
    assert (
        sorted(zip(*np.sort(find_similar_pairs(sides[:1], threshold), axis=0)))
        == self_join_pairs
    )
    assert sorted(zip(*find_similar_pairs(sides, threshold))) == cross_pairs
    assert (
        may_reach_threshold(*map(folded_root, sides), threshold)[0] or not cross_pairs
    )


def test_nodes_are_pruned_by_bitmap_and_size_filters():
    base, low_overlap, larger = (
        folded_root(as_sets([s])) for s in (range(9), range(5, 14), range(13))
    )
    is_candidate = [
        may_reach_threshold(base, node, Fraction(3, 4))[0]
        for node in (base, low_overlap, larger)
    ]
    assert is_candidate == [True, False, False]


def test_groups_are_exact_with_large_canopies_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HOT_ROWS", 10)
    join = JaccardJoin(tile_shingles=2_500, shard_bytes=60_000)
    assert_same_rows(
        join.groups(create_documents_df(spark, ROWS)),
        brute_force.find_near_duplicate_groups(ROWS),
    )


def test_large_cluster_is_connected_without_pairwise_tile_joins(spark, monkeypatch):
    original_join_tiles = JaccardJoin._join_tiles
    input_row_counts = []

    def spy_join_tiles(self, members, *args):
        input_row_counts.append(members.count())
        return original_join_tiles(self, members, *args)

    monkeypatch.setattr(JaccardJoin, "_join_tiles", spy_join_tiles)
    cluster_df = create_documents_df(
        spark,
        [(doc_id, f"{generate_text(1, 50)} copy{doc_id}") for doc_id in range(900)],
    )
    groups_df = JaccardJoin(tile_shingles=8_000).groups(cluster_df)
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 900)])
    assert sum(input_row_counts) <= 2 * 900


def test_pairs_and_members_expand_to_all_similar_document_pairs(spark):
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(ROWS)]
    edges_df, members_df = JaccardJoin(tile_shingles=2_000).pairs(
        create_documents_df(spark, rows)
    )
    edges = set(map(tuple, edges_df.collect()))
    set_id_by_doc = dict(members_df.dropna().collect())
    actual = [
        (a, b)
        for a, b in combinations(sorted(set_id_by_doc), 2)
        if set_id_by_doc[a] == set_id_by_doc[b]
        or tuple(sorted([set_id_by_doc[a], set_id_by_doc[b]])) in edges
    ]
    assert actual == brute_force.links(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (3, text),
        (3, text),
        (5, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, other_text),
    ]
    rows += [(None, generate_text(3, 9)), (6, None), (7, "")]
    docs = create_documents_df(spark, rows)
    deduped_df = JaccardJoin().drop_near_duplicates(docs)
    assert_same_rows(collect_documents(deduped_df), [rows[0], *rows[4:]])
    assert_columns_untouched(deduped_df, docs)


def test_sample_corpus_matches_brute_force(spark, sample_folder, sample_docs):
    expected = brute_force.find_near_duplicate_groups(collect_documents(sample_docs))
    assert_same_rows(queries.jaccard_join(spark, sample_folder), expected)


def test_empty_table(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).isEmpty()


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        JaccardJoin(similarity=0)
