import pytest
from pyspark.sql.functions import col, when

from basketline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_heavy_hitters,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
)
from tests.support import assert_same_rows

# Skewed input: a third of the rows share one text, and that group's top-ranked row appears twice.
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, "a b" if doc_id % 3 == 0 else f"text {doc_id // 2}")
        for doc_id in range(150)
    ),
    *[(200, "a \n b"), (200, "a \n b"), (201, " ab  "), (None, "a   b")],
]


@pytest.mark.parametrize("counters", [1, 5, 2_000])
def test_groups_are_independent_of_heavy_hitter_selection(spark, counters):
    groups_df = find_duplicate_groups(
        create_documents_df(spark, ROWS).repartition(5), counters
    )
    assert_same_rows(groups_df, brute_force.duplicate_groups(ROWS))


def test_only_verified_heavy_hitters_are_broadcast(spark):
    row_id = col("id")
    digest = when(row_id % 3 == 1, "hot").when(row_id % 50 == 0, "warm")
    digest = digest.otherwise(row_id.cast("string")).alias("digest")
    digests_df = spark.range(900, numPartitions=4).select(digest, row_id.alias("rank"))
    assert_same_rows(find_heavy_hitters(digests_df, counters=10), [("hot", 1, 300)])


@pytest.mark.parametrize("counters", [1, 5])
def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, counters):
    docs = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, counters)
    expected = [(row[0],) for row in brute_force.duplicate_groups(ROWS) if row[3]]
    assert_same_rows(deduped_df.select("doc_id"), expected)
    assert_columns_untouched(deduped_df, docs)


def test_empty_table(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
