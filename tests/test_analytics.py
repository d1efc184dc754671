"""Test analytics that cannot be expressed in SQL against local brute-force implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from basketline.analytics import profiles
from basketline.analytics.clipping import compute_sigma_clipped_means
from basketline.analytics.multilateral import geks_index, time_product_dummy_index
from basketline.config import REPORT_WINDOW
from basketline.operators import median
from basketline.queries import alternatives, headline, products
from basketline.queries.catalog import get_all_queries
from basketline.queries.expected import load_expected_sql, list_queries_with_sql
from basketline.sources.tables import Tables
from basketline.session import session_setting
from tests.support import assert_same_rows, day, connect_duckdb, price_table


def query_grouped_values(folder, key_cols, value_cols, source="reported_prices"):
    """Collect `value_cols` into a list per key from a shared SQL query, skipping rows with nulls."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in [*key_cols, *value_cols]
    )
    query = f"SELECT {', '.join(key_cols)}, list(({', '.join(value_cols)})) FROM ({load_expected_sql(source)})"
    rows = (
        connect_duckdb(folder)
        .sql(f"{query} WHERE {not_null_filter} GROUP BY ALL")
        .fetchall()
    )
    return {tuple(key): values for *key, values in rows}


@pytest.mark.parametrize(
    "name", sorted(get_all_queries().keys() - set(list_queries_with_sql()))
)
def test_query_handles_empty_tables(spark, empty_folder, name):
    rows = get_all_queries()[name](spark, empty_folder).collect()
    assert len(rows) == {"ingest_summary": 1, "empty_input_checks": 10}.get(name, 0)


def test_month_effects_match_full_dummy_variable_regression(spark, data_folder):
    expected = []
    value_cols = ["product_id", "month", "price"]
    for (category,), observations in query_grouped_values(
        data_folder, ["category_id"], value_cols, "item_months"
    ).items():
        items, months, prices = map(pd.Series, zip(*observations))
        connected_months = {months.min()}
        for _ in set(months):
            connected_months = set(
                months[items.isin(items[months.isin(connected_months)])]
            )
        design_matrix = np.hstack(
            [pd.get_dummies(months, drop_first=True), pd.get_dummies(items)]
        )
        effects = [0, *np.linalg.lstsq(design_matrix.astype(float), np.log(prices))[0]]
        for (month, count), effect in zip(sorted(Counter(months).items()), effects):
            index = 100 * math.exp(effect) if month in connected_months else None
            expected.append((category, month, count, index))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_same_rows(
            alternatives.time_product_dummy_index(spark, data_folder), expected
        )


def test_time_product_dummy_links_months_beyond_single_geks_bridge(spark):
    months = [f"2026-0{month}-01" for month in range(1, 6)]
    chained_rows = [
        (f"p{n}", "A", months[n + offset], 2.0**offset)
        for n in range(3)
        for offset in (0, 1)
    ]
    prices = price_table(spark, [*chained_rows, ("alone", "A", months[4], 5.0)])
    for index_fn, expected_levels in (
        (geks_index, [100.0, 200.0, 400.0, None, None]),
        (time_product_dummy_index, [100.0, 200.0, 400.0, 800.0, None]),
    ):
        actual = [(row.month, row[-1]) for row in index_fn(prices).collect()]
        assert_same_rows(actual, zip(map(day, months), expected_levels))


def compute_reference_clipped_stats(prices):
    inliers, iterations = np.array(prices), 0
    while (
        is_outlier := abs(np.log(inliers) - np.log(inliers).mean())
        > 3 * np.log(inliers).std() + 1e-6
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return len(inliers), len(prices) - len(inliers), iterations, float(inliers.mean())


def test_sigma_clipping_matches_reference(spark, data_folder):
    groups = query_grouped_values(data_folder, ["category_id", "month"], ["price"])
    expected = [
        key + compute_reference_clipped_stats(prices) for key, prices in groups.items()
    ]
    assert_same_rows(products.clipped_category_prices(spark, data_folder), expected)


def test_sigma_clipping_handles_groups_exceeding_task_limit(spark, monkeypatch):
    monkeypatch.setattr(median, "VALUES_PER_TASK", 10)
    rng = random.Random(5)
    groups = {
        "long tail": [rng.uniform(9, 11) for _ in range(100)]
        + [14.0, 14.0, 50.0, 1e4, 1e20],
        "sound": [rng.uniform(9, 11) for _ in range(50)],
        "small": [0.1] * 30 + [500.0],
    }
    rows = [
        ("p", name, "2026-01-05", price)
        for name, prices in groups.items()
        for price in prices
    ]
    expected = [
        (name, day("2026-01-01"), *compute_reference_clipped_stats(groups[name]))
        for name in groups
    ]
    assert_same_rows(compute_sigma_clipped_means(price_table(spark, rows)), expected)


def test_single_task_and_distributed_clipping_agree_on_near_equal_prices(
    spark, monkeypatch
):
    groups = {
        f"level {level}": [level] * 2_000 + [level * (1 + 1e-12), level * (1 + 1.09e-6)]
        for level in (7e3, 3e5, 9e6, 4e8, 2e10, 6e12)
    }
    prices = price_table(
        spark, [("p", c, "2026-01-05", p) for c in groups for p in groups[c]]
    )
    expected = [
        (name, day("2026-01-01"), *compute_reference_clipped_stats(groups[name]))
        for name in groups
    ]
    assert all(row[3] == 1 for row in expected)
    assert_same_rows(compute_sigma_clipped_means(prices), expected)
    monkeypatch.setattr(median, "VALUES_PER_TASK", 1)
    assert_same_rows(compute_sigma_clipped_means(prices), expected)


def test_relaunch_groups_match_between_broadcast_and_salted_joins(
    spark, awkward_folder, request
):
    broadcast_rows = products.product_relaunch_groups(spark, awkward_folder).collect()
    request.getfixturevalue("salted_joins")
    assert_same_rows(
        products.product_relaunch_groups(spark, awkward_folder), broadcast_rows
    )


def test_relaunch_groups_match_reference(spark, data_folder):
    query = "SELECT DISTINCT product_id, category_id, name FROM commodity_prices"
    rows = [
        row
        for row in connect_duckdb(data_folder).sql(query).fetchall()
        if row[0] is not None
    ]
    groups, products_by_key = {
        product: {product} for product, _, _ in rows
    }, defaultdict(set)
    for product, category, name in rows:
        words = re.sub("[A-Z]", lambda match: match[0].lower(), name or "").split(" ")
        if category is not None and any(words):
            products_by_key[category, *filter(None, words)].add(product)
    for linked_products in products_by_key.values():
        merged = set().union(*(groups[product] for product in linked_products))
        groups |= dict.fromkeys(merged, merged)
    expected = [(product, min(group), len(group)) for product, group in groups.items()]
    assert_same_rows(products.product_relaunch_groups(spark, data_folder), expected)


def test_quantile_rank_error_is_within_one_percent(spark, data_folder):
    groups = query_grouped_values(data_folder, ["category_id", "month"], ["price"])
    rows = products.approx_price_quantiles(spark, data_folder).collect()
    assert {row[:2]: row.price_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        prices = sorted(groups[row[:2]])
        for name, quantile in profiles.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(prices)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(prices)) + 1, len(prices))
            assert prices[min_rank - 1] <= row[name] <= prices[max_rank - 1]


def test_distinct_count_is_exact_at_low_cardinality(spark, data_folder):
    ids_by_period = defaultdict(list)
    ids_by_month = query_grouped_values(
        data_folder, ["category_id", "month"], ["product_id"]
    )
    for (category, month), ids in ids_by_month.items():
        period_starts = {
            "month": month,
            "year": month.replace(month=1),
            "all": REPORT_WINDOW.start,
        }
        for period in period_starts.items():
            ids_by_period[category, *period] += ids
    expected = [(*key, len(ids), len(set(ids))) for key, ids in ids_by_period.items()]
    assert_same_rows(products.approx_distinct_products(spark, data_folder), expected)


@pytest.mark.parametrize("count", [8193, 12_000, 60_000])
def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(
    spark, tmp_path, count
):
    prices = spark.range(count).selectExpr(
        "string(id) AS product_id",
        "'A' AS category_id",
        "1D AS price",
        "DATE'2026-01-05' AS date",
    )
    baseline, duplicated = (
        profiles.ProductSketches(spark, tmp_path / name) for name in ("once", "twice")
    )
    baseline.add("all", prices.coalesce(1))
    duplicated.add("some", prices.limit(count // 3))
    duplicated.add("all", prices.union(prices).repartition(5))
    (estimate,) = {
        row.product_estimate
        for s in (baseline, duplicated)
        for row in s.estimates().collect()
    }
    assert estimate == pytest.approx(count, rel=0.05)


def test_finds_all_heavy_hitters(spark, data_folder):
    rows = products.approx_heavy_products(spark, data_folder).collect()
    heavy_hitters = {row[:2]: row for row in rows}
    for (category,), ids in query_grouped_values(
        data_folder, ["category_id"], ["product_id"]
    ).items():
        for product, count in Counter(ids).items():
            if row := heavy_hitters.pop((category, product), None):
                assert count >= 0.01 * len(ids) and row.category_rows == len(ids)
                assert abs(row.row_estimate - count) <= 0.01 * len(ids)
            else:
                assert count < 0.02 * len(ids)
    assert not heavy_hitters


def test_finds_heavy_hitter_in_high_cardinality_category(spark):
    prices = spark.range(100_000).selectExpr(
        "if(id < 2000, 'leader', if(id < 2990, 'runner-up', string(id))) AS product_id",
        *("'A' AS category_id", "1D AS price", "DATE'2026-01-05' AS date"),
    )
    (row,) = profiles.find_dominant_products(prices.repartition(6)).collect()
    assert row.product_id == "leader" and abs(row.row_estimate - 2000) <= 1000


def test_sample_is_complete_and_depends_only_on_seed(spark, data_folder):
    sample = products.price_audit_sample(spark, data_folder).collect()
    for (category,), ids in query_grouped_values(
        data_folder, ["category_id"], ["product_id"]
    ).items():
        sampled_rows, size = [
            row for row in sample if row.category_id == category
        ], min(20, len(set(ids)))
        assert sorted(row.draw_no for row in sampled_rows) == list(range(1, size + 1))
        assert len({row.product_id for row in sampled_rows} & set(ids)) == size
        assert {row[3:] for row in sampled_rows} == {
            (len(set(ids)), len(set(ids)) / size)
        }
    prices = Tables(spark, data_folder).prices
    assert_same_rows(profiles.audit_sample(prices.union(prices).repartition(3)), sample)
    assert set(profiles.audit_sample(prices, seed=2).collect()) != set(sample)


def bootstrap_indexes(folder, replicates):
    """Return a (months, replicates) array of Poisson bootstrap index values using NumPy's RNG."""
    rows = (
        connect_duckdb(folder)
        .sql(load_expected_sql("filter_date_window"))
        .df()
        .dropna(subset="category_id")
    )
    weights_df = connect_duckdb(folder).sql(load_expected_sql("leaf_weights")).df()
    weights = weights_df.groupby("category_id").weight.sum()
    rows["month"], rows["in_base"] = (
        rows.date.dt.to_period("M"),
        rows.date <= "2026-05-17",
    )
    rows["product"] = rows.product_id.factorize(use_na_sentinel=False)[0]
    prices = rows.groupby(["category_id", "month", "in_base", "product"]).price
    stats = prices.agg(["size", "count", "sum"])
    poisson_counts = np.random.default_rng(6).poisson(
        size=(rows["product"].max() + 1, replicates)
    )
    resample_weights = pd.DataFrame(
        poisson_counts[stats.index.get_level_values("product")], stats.index
    )

    def compute_means(mask, keys):
        resampled = (resample_weights.mul(stats[name], axis=0)[mask] for name in stats)
        size, count, total = (values.groupby(keys).sum() for values in resampled)
        return size > 0, total / count

    in_base = stats.index.get_level_values("in_base").to_numpy()
    has_base, base_mean = compute_means(in_base, "category_id")
    has_rows, monthly_mean = compute_means(
        np.full(len(stats), True), ["category_id", "month"]
    )
    weight = has_rows.astype(float).mul(
        has_base.astype(float).mul(weights, axis=0), level=0
    )
    weighted_index = 100 * monthly_mean.div(base_mean, level=0) * weight
    return (
        weighted_index.groupby("month").sum() / weight.groupby("month").sum()
    ).to_numpy()


def test_bootstrap_matches_reference_with_more_replicates(spark, sample_folder):
    errors = headline.cpi_bootstrap_error(spark, sample_folder)
    actual = errors.orderBy("time_period_month").toPandas()
    reference = bootstrap_indexes(sample_folder, 1500)
    std_error_ok = abs(actual.standard_error / reference.std(axis=1, ddof=1) - 1) <= 0.3
    lower_tail = (reference < actual.lower_cpi.to_numpy()[:, None]).mean(axis=1)
    upper_tail = (reference > actual.upper_cpi.to_numpy()[:, None]).mean(axis=1)
    tails_ok = (np.minimum(lower_tail, upper_tail) >= 0.001) & (
        np.maximum(lower_tail, upper_tail) <= 0.1
    )
    assert (std_error_ok & tails_ok).mean() >= 0.9


def test_bootstrap_preserves_point_estimate_and_is_deterministic(spark, awkward_folder):
    first = headline.cpi_bootstrap_error(spark, awkward_folder).collect()
    second = headline.cpi_bootstrap_error(spark, awkward_folder).collect()
    monthly = (
        connect_duckdb(awkward_folder).sql(load_expected_sql("cpi_monthly")).fetchall()
    )
    assert_same_rows([row[:2] for row in first], [row[:2] for row in monthly])
    assert_same_rows(first, second)
