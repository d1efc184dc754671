"""Tests for the models on held-out products and months, and on synthetic series."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketline.models.anomalies import score_anomalies
from basketline.models.classifier import NameClassifier, classify_catalog
from basketline.models.clusters import cluster_category_trends
from basketline.models.hedonic import HedonicModel, predict_catalog_prices
from basketline.models.trends import forecast_category_prices
from basketline.queries import learning
from basketline.queries.expected import load_expected_sql
from basketline.schemas import PRICES, PRODUCTS
from basketline.sources.tables import Tables
from tests.support import assert_same_rows, day, connect_duckdb, price_table, table

MONTHS = [
    f"{2025 + (n + 4) // 12}-{(n + 4) % 12 + 1:02}-{15 if n else 17}" for n in range(37)
]


def test_classifier_accuracy_on_held_out_products(spark, sample_folder):
    predictions = learning.product_category_classifier(spark, sample_folder).toPandas()
    labelled = predictions[predictions.split != "unlabelled"]
    held_out = labelled[labelled.split == "test"]
    assert 0.18 <= len(held_out) / len(labelled) <= 0.22
    assert (held_out.predicted_category == held_out.known_category).mean() >= 0.75


def test_classifier_scores_every_named_product_deterministically(
    spark, data_folder, tmp_path
):
    rows = learning.product_category_classifier(spark, data_folder).collect()
    labels = connect_duckdb(data_folder).sql(load_expected_sql("known_categories"))
    assert_same_rows([row[:2] for row in rows], labels.fetchall())
    assert all(
        (row.split == "unlabelled") == (row.known_category is None) for row in rows
    )
    train_categories = {row.known_category for row in rows if row.split == "train"}
    assert {row.predicted_category for row in rows} <= train_categories
    repartitioned_df = Tables(spark, data_folder).products.repartition(3)
    assert_same_rows(classify_catalog(repartitioned_df, tmp_path), rows)


def test_saved_classifier_scores_new_names(spark, tmp_path):
    examples = [("green tea", "drink"), ("black tea", "drink"), ("东北大米", "grain")]
    train_df = table(spark, {"name": "string", "category_id": "string"}, examples)
    NameClassifier.fit(train_df).save(tmp_path)
    names = ["Iced TEA", "x" * 5000 + "香大米", "never seen", None]
    test_df = table(spark, {"id": "int", "name": "string"}, enumerate(names))
    predictions = NameClassifier.load(spark, tmp_path).predict(test_df)
    assert_same_rows(predictions, enumerate(["drink", "grain", "drink", "drink"]))


def test_classifier_uses_single_character_multilingual_and_common_tokens(spark):
    names = ["茶", "молоко", "おにぎり", "우유", "米 5kg", "दूध", "x"]
    examples = [(name, name) for name in names] + [("other", "largest")] * 3
    examples += [("everywhere", f"shelf {i}") for i in range(10, 40)]
    model = NameClassifier.fit(
        table(spark, {"name": "string", "category_id": "string"}, examples)
    )
    expected = [*zip(names, names), ("everywhere", "shelf 10")]
    test_df = table(
        spark,
        {"id": "string", "name": "string"},
        [(name, name) for name, _ in expected],
    )
    assert_same_rows(model.predict(test_df), expected)


def test_hedonic_model_beats_the_category_mean_on_held_out_products(
    spark, sample_folder
):
    predictions = learning.hedonic_price_model(spark, sample_folder).toPandas()
    predictions["log_price"] = np.log(predictions.actual_price)
    train = predictions[predictions.split == "train"]
    held_out = predictions[predictions.split == "test"]
    means = held_out.category_id.map(train.groupby("category_id").log_price.mean())
    baseline_error = np.linalg.norm(
        held_out.log_price - means.fillna(train.log_price.mean())
    )
    assert 0.18 <= len(held_out) / len(predictions) <= 0.22
    assert (
        np.linalg.norm(held_out.log_price - np.log(held_out.predicted_price))
        <= 0.75 * baseline_error
    )


def test_hedonic_model_scores_every_unambiguous_priced_product(spark, data_folder):
    rows = learning.hedonic_price_model(spark, data_folder).collect()
    expected = connect_duckdb(data_folder).sql(load_expected_sql("catalog_prices"))
    assert_same_rows([row[:3] for row in rows], expected.fetchall())
    assert all(0 < row.predicted_price < math.inf for row in rows)


def test_saved_hedonic_model_predicts_price_for_unseen_pack_size(spark, tmp_path):
    sizes = [100.0 * n for n in range(1, 60)]
    rows = [
        ("p", "A", "tea", "brand", size, "g", math.log(size / 10)) for size in sizes
    ]
    train_df = table(spark, {**PRODUCTS, "log_price": "double"}, rows)
    HedonicModel.fit(train_df).save(f"{tmp_path}/model")
    test_df = table(spark, PRODUCTS, [("new", "A", "tea", "other brand", 250.0, "g")])
    prediction = HedonicModel.load(spark, f"{tmp_path}/model").predict(test_df).first()
    assert prediction.predicted_price == pytest.approx(25, rel=0.02)


def test_hedonic_model_learns_rare_brand_among_many_features_on_any_partitioning(spark):
    rows = [
        ("p", "A", "tea", f"brand {n % 1_500}", 1.0, "pc", math.log(10))
        for n in range(4_500)
    ]
    rows += [("p", "A", "tea", "rare", 1.0, "pc", math.log(80))] * 2
    train_df = table(spark, {**PRODUCTS, "log_price": "double"}, rows)
    test_df = table(
        spark,
        PRODUCTS,
        [(name, "A", "tea", name, 1.0, "pc") for name in ("rare", "new")],
    )
    predictions = HedonicModel.fit(train_df).predict(test_df).collect()
    # With two products, the brand effect shrinks to two thirds of its log-price difference.
    expected = {"rare": 40, "new": 10}
    assert {row.brand: row.predicted_price for row in predictions} == pytest.approx(
        expected, rel=0.01
    )
    assert_same_rows(
        HedonicModel.fit(train_df.repartition(5)).predict(test_df), predictions
    )


def test_hedonic_model_and_classifier_handle_single_product(spark, tmp_path):
    catalog = table(spark, PRODUCTS, [("p", "A", "", None, None, None)])
    predictions = predict_catalog_prices(
        catalog, price_table(spark, [("p", "A", "2026-01-01", 4.0)])
    )
    assert_same_rows(predictions, [("p", "A", 4.0, "train", 4.0)])
    assert_same_rows(classify_catalog(catalog, tmp_path), [("p", "A", "train", "A")])


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, sample_folder):
    forecasts = learning.category_price_forecast(spark, sample_folder).toPandas()
    monthly_prices = (
        connect_duckdb(sample_folder)
        .sql(load_expected_sql("category_months"))
        .df()
        .sort_values("month")
    )
    last_prices = (
        monthly_prices[monthly_prices.month < "2027-11-01"]
        .groupby("category_id")
        .price.last()
    )

    def mean_abs_log_error(predicted):
        return abs(np.log(predicted / forecasts.actual_price)).mean()

    assert mean_abs_log_error(forecasts.forecast_price) <= 1.1 * mean_abs_log_error(
        forecasts.category_id.map(last_prices)
    )


def test_forecast_covers_basket_without_data_leakage(spark, data_folder):
    forecasts = learning.category_price_forecast(spark, data_folder)
    expected = connect_duckdb(data_folder).sql(load_expected_sql("forecast_months"))
    assert_same_rows(forecasts.drop("forecast_price"), expected.fetchall())
    assert all(0 < row.forecast_price < math.inf for row in forecasts.collect())

    tables = Tables(spark, data_folder)
    cutoff = learning.FIRST_FORECAST_MONTH
    train_only_forecasts = forecast_category_prices(
        tables.prices.where(col("date") < cutoff), tables.categories, cutoff
    )
    assert_same_rows(
        train_only_forecasts.drop("actual_price"), forecasts.drop("actual_price")
    )


def test_every_category_is_in_the_nearest_of_five_clusters(spark, sample_folder):
    clusters = learning.category_trend_clusters(spark, sample_folder)
    assignments = clusters.toPandas().set_index("category_id")
    monthly_prices = (
        connect_duckdb(sample_folder).sql(load_expected_sql("category_months")).df()
    )
    log_prices = np.log(
        monthly_prices.pivot(
            index="category_id", columns="month", values="price"
        ).dropna()
    )
    assert sorted(assignments.index) == sorted(log_prices.index)
    profiles = log_prices.sub(log_prices.mean(axis=1), axis=0).loc[assignments.index]
    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 5
    assert list(centroids.index[distances.argmin(axis=1)]) == list(
        assignments.cluster_id
    )
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1))
    assert all(
        cluster_id == min(members)
        for cluster_id, members in assignments.groupby("cluster_id").groups.items()
    )


def test_categories_that_differ_only_in_level_share_a_cluster(spark):
    trends = {"a": (1.0, 1.01), "b": (30.0, 1.01), "c": (5.0, 1.0), "d": (0.7, 1.0)}
    rows = [
        ("p", category, month, level * growth**n)
        for category, (level, growth) in trends.items()
        for n, month in enumerate(MONTHS)
    ]
    expected = [("a", "a", 0.0), ("b", "a", 0.0), ("c", "c", 0.0), ("d", "c", 0.0)]
    assert_same_rows(cluster_category_trends(price_table(spark, rows)), expected)


def test_entry_errors_rank_above_real_price_movements(spark):
    # Each product costs 10 for sixty days, except for the synthetic overrides below.
    events = {
        "slip": ("A", {20: 1000.0}, "decimal_slip"),
        "first day": ("A", {0: 1.0}, "decimal_slip"),
        "typo": ("A", {20: 37.0}, "spike"),
        "offer": ("A", dict.fromkeys(range(20, 30), 7.0), "promotion"),
        "dearer": ("A", dict.fromkeys(range(40, 60), 13.0), "price_change"),
        **{
            f"fruit {n}": ("B", dict.fromkeys(range(40, 60), 13.0), "seasonal")
            for n in range(6)
        },
        **{f"steady {c}{n}": (c, {n + 4: 10.2}, None) for n in range(20) for c in "AB"},
    }
    rows = [
        (
            product,
            category,
            str(day("2026-01-01") + timedelta(days=n)),
            overrides.get(n, 10.0),
        )
        for product, (category, overrides, _) in events.items()
        for n in range(60)
    ]
    catalog = [
        (product, event[0], None, None, None, None) for product, event in events.items()
    ]
    ranked = score_anomalies(
        price_table(spark, rows), table(spark, PRODUCTS, catalog[1:])
    ).collect()
    expected = [(product, kind) for product, (_, _, kind) in events.items() if kind]
    assert_same_rows([(row.product_id, row.kind) for row in ranked], expected)
    assert [row.product_id for row in ranked[:3]] == ["slip", "first day", "typo"]


def test_only_decimal_errors_are_flagged_in_short_histories(spark):
    histories = {
        "last": [(1, 10.0), (2, 10.0), (3, 10.0), (4, 1000.0)],
        "middle": [(1, 10.0), (2, 1000.0), (3, 10.0)],
        "one day": [(1, 10.0)] * 20 + [(1, 1000.0)],
        "undated": [(1, 10.0), (2, 10.0), (None, 10.0), (None, 1000.0)],
    }
    rows = [
        (product, "A", None, price, day_of_month and day(f"2026-01-0{day_of_month}"))
        for product, history in histories.items()
        for day_of_month, price in history
    ]
    anomalies = score_anomalies(table(spark, PRICES, rows), table(spark, PRODUCTS, []))
    assert_same_rows(
        anomalies.select("product_id", "price", "expected_price", "kind"),
        [(product, 1000.0, 10.0, "decimal_slip") for product in histories],
    )


def test_top_anomalies_match_extreme_outliers(spark, sample_folder):
    outliers = (
        connect_duckdb(sample_folder)
        .sql(load_expected_sql("price_outliers"))
        .filter("date IS NOT NULL")
    )
    expected = set(outliers.select("product_id, date, price").fetchall())
    top_anomalies = learning.price_anomaly_scores(spark, sample_folder).take(
        len(expected)
    )
    assert len(
        expected & {(row.product_id, row.date, row.price) for row in top_anomalies}
    ) >= 0.9 * len(expected)
