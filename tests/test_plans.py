"""Tests for the physical plan properties needed to scale to large inputs."""

import pytest

from basketline.analytics.dynamics import top_movers
from basketline.analytics.profiles import audit_sample
from basketline.operators import lookup
from basketline.operators.cleaning import clean_prices
from basketline.operators.index import compute_price_index, aggregate_prices
from basketline.plans.price_table import split_by_receipt_period
from basketline.quality.feed import join_nearest_stored_prices
from basketline.quality.files import ingest_summary
from basketline.quality.prices import find_outliers
from basketline.session import session_setting
from basketline.sources.tables import Tables


@pytest.fixture
def tables(spark, sample_folder):
    return Tables(spark, sample_folder)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_index_uses_single_scan_with_column_pruning_and_date_pushdown(tables, plan_of):
    plan = plan_of(compute_price_index(tables.prices, tables.categories), "formatted")
    assert plan.count("commodity_prices.parquet") == 1
    assert "ReadSchema: struct<category_id:string,price:double,date:date>" in plan
    assert "GreaterThanOrEqual(date,2025-05-17)" in plan
    assert "partial_sum" in plan and "Python" not in plan


def test_cleaning_avoids_shuffle_and_reparsing_in_downstream_filters(tables, plan_of):
    cleaned_df = clean_prices(tables.feed)
    assert "Exchange" not in plan_of(cleaned_df)
    assert plan_of(aggregate_prices(cleaned_df, "day")).count("RLIKE") == 3


def test_nearest_price_match_uses_one_sort_and_no_join(tables, plan_of):
    plan = plan_of(join_nearest_stored_prices(tables.feed, tables.prices))
    assert "Join" not in plan and plan.count("Sort ") == 1


@pytest.mark.parametrize("top_of_each_group", [top_movers, audit_sample])
def test_rankings_apply_group_limit_before_shuffle(tables, plan_of, top_of_each_group):
    lines = plan_of(top_of_each_group(tables.prices)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_salted_join_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_ROWS", 1_000)
    df = spark.range(600_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_table = lookup.LookupTable(spark.range(600_000).toDF("key"), ["key"])
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = lookup_table.join(df).selectExpr("spark_partition_id() AS task")
        counts_df = joined_df.groupBy("task").count()
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 100_000


def test_salted_join_scans_input_once(tables, plan_of, salted_joins):
    assert (
        plan_of(find_outliers(tables.prices), "formatted").count(
            "commodity_prices.parquet"
        )
        == 1
    )


def test_salted_join_with_precomputed_counts_avoids_eager_scan(spark, salted_joins):
    lookup_table = lookup.LookupTable(
        spark.range(9).selectExpr("id", "id AS rows"), ["id"], "rows"
    )
    unreadable_df = spark.range(1).filter("raise_error('the rows were read') IS NULL")
    assert lookup_table.join(unreadable_df).columns == ["id"]


def test_ingest_summary_uses_single_scan_with_folder_filter_pushdown(tables, plan_of):
    plan = plan_of(ingest_summary(tables.price_files, "daily_price"), "formatted")
    assert plan.count("price_files.parquet") == 1 and "Join" not in plan
    assert "StringStartsWith(path,daily_price/)" in plan


def test_receipt_period_is_pushed_down_as_range_filter(tables, plan_of):
    _, batch_df = split_by_receipt_period(tables.feed, "year")[1]
    plan = plan_of(batch_df, "formatted")
    assert "GreaterThanOrEqual(received_at,2026-01" in plan
    assert "LessThanOrEqual(received_at,2026-12" in plan
