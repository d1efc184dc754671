"""Queries for the price and product data underlying the index."""

from pyspark.sql import DataFrame, SparkSession

from basketline.analytics import (
    assortment,
    clipping,
    dynamics,
    levels,
    mix,
    profiles,
    replacements,
)
from basketline.sources.scratch import new_scratch_path
from basketline.sources.tables import Tables


def price_spells(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each product's price spells (periods of constant price)."""
    return dynamics.compute_price_spells(Tables(spark, data_folder).prices)


def temporary_discounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find short, significant price drops that are followed by a rebound."""
    return dynamics.find_temporary_discounts(Tables(spark, data_folder).prices)


def product_price_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find long gaps in the price history, with the prices before and after each gap."""
    return dynamics.find_price_gaps(Tables(spark, data_folder).prices)


def price_change_frequency(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the frequency and size of price increases and decreases by category and month."""
    return dynamics.compute_change_frequency(Tables(spark, data_folder).prices)


def top_price_movers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top three products by price increase and by decrease per category and month."""
    return dynamics.top_movers(Tables(spark, data_folder).prices)


def product_churn(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute month-over-month product churn for each category."""
    return assortment.compute_product_churn(Tables(spark, data_folder).prices)


def product_category_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each product's category history with effective dates."""
    return assortment.build_category_history(Tables(spark, data_folder).prices)


def product_relaunch_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group product IDs that refer to the same relaunched or renamed product."""
    return assortment.group_relaunched_products(Tables(spark, data_folder).prices)


def clipped_category_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute monthly category means, applying sigma clipping until no outliers remain."""
    return clipping.compute_sigma_clipped_means(Tables(spark, data_folder).prices)


def approx_price_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate lower, median and upper price quantiles by category and month."""
    return profiles.compute_price_quantiles(Tables(spark, data_folder).prices)


def approx_distinct_products(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate monthly, yearly and overall distinct products per category from stored sketches."""
    sketches = profiles.ProductSketches(spark, new_scratch_path(spark, "sketches"))
    sketches.add("history", Tables(spark, data_folder).prices)
    return sketches.estimates()


def approx_heavy_products(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find heavy hitters: products with enough price rows to dominate their category's mean."""
    return profiles.find_dominant_products(Tables(spark, data_folder).prices)


def price_audit_sample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a reproducible random sample of 20 products per category."""
    return profiles.audit_sample(Tables(spark, data_folder).prices, seed=1)


def shop_price_levels(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each shop's monthly price level relative to other shops for the same products."""
    return levels.compute_shop_price_levels(Tables(spark, data_folder).feed)


def category_unit_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each category's monthly unit price (per gram, millilitre or piece)."""
    tables = Tables(spark, data_folder)
    return levels.compute_unit_prices(tables.prices, tables.products)


def price_mix_decomposition(spark: SparkSession, data_folder: str) -> DataFrame:
    """Decompose monthly changes in category mean price into exit, price, mix and entry effects."""
    return mix.decompose_mean_changes(Tables(spark, data_folder).prices)


def product_replacements(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match each discontinued product to the most similar product that was still on sale."""
    return replacements.find_replacements(Tables(spark, data_folder).prices)
