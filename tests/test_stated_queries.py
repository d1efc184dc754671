"""Tests that queries match their reference SQL and handle edge-case tables."""

import pytest

from basketline.errors import CheckFailedError
from basketline.queries.catalog import get_all_queries
from basketline.queries.expected import load_expected_sql, list_queries_with_sql
from tests.support import assert_same_rows, connect_duckdb

INDEX_DEPENDENT_QUERIES = (
    "cpi_monthly",
    "cpi_daily",
    "combined_report",
    "trend_series",
    "report_csv_sink",
)


def assert_matches_reference_sql(spark, folder, query_name):
    result_df = get_all_queries()[query_name](spark, folder)
    expected = connect_duckdb(folder).sql(load_expected_sql(query_name))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "name", ["price_outliers", "price_upsert", "stream_price_alerts"]
)
def test_query_matches_reference_sql_with_salted_joins(
    spark, awkward_folder, salted_joins, name
):
    assert_matches_reference_sql(spark, awkward_folder, name)


@pytest.mark.parametrize("name", INDEX_DEPENDENT_QUERIES)
def test_index_jobs_fail_on_empty_tables(spark, empty_folder, name):
    with pytest.raises(CheckFailedError, match="joined_rows"):
        get_all_queries()[name](spark, empty_folder)
