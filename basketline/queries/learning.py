"""Queries that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketline.models import anomalies, classifier, clusters, hedonic, trends
from basketline.sources.scratch import new_scratch_path
from basketline.sources.tables import Tables

# Start of the last six full months of the report window.
FIRST_FORECAST_MONTH = date(2027, 11, 1)


def product_category_classifier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each product's category from its name."""
    model_path = new_scratch_path(spark, "classifier")
    return classifier.classify_catalog(Tables(spark, data_folder).products, model_path)


def hedonic_price_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each product's price from its features and return it with the actual price."""
    tables = Tables(spark, data_folder)
    return hedonic.predict_catalog_prices(tables.products, tables.prices)


def category_price_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast each category's mean price six months ahead and return it with the actuals."""
    tables = Tables(spark, data_folder)
    return trends.forecast_category_prices(
        tables.prices, tables.categories, FIRST_FORECAST_MONTH
    )


def category_trend_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group categories with similar price trends into five clusters."""
    return clusters.cluster_category_trends(Tables(spark, data_folder).prices)


def product_price_trends(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each product's yearly rate of price change and its latest fitted price."""
    return trends.fit_product_trends(Tables(spark, data_folder).prices)


def price_anomaly_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank anomalous prices for review and label each with its likely cause."""
    tables = Tables(spark, data_folder)
    return anomalies.score_anomalies(tables.prices, tables.products)
