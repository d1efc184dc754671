import duckdb
import pytest

from basketline.llm import expected, queries
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.exact_dedup: expected.DUPLICATE_GROUPS_SQL,
    queries.substring_dedup: expected.REPEATED_WORDS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_folder, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
        "documents"
    )
    result = query(spark, sample_folder)
    reference = connection.sql(REFERENCE_SQL[query])
    assert result.columns == reference.columns
    assert_same_rows(result, reference.fetchall())
