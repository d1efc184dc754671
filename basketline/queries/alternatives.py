"""Index variants: sub-indexes, alternative base periods and alternative formulas."""

from pyspark.sql import DataFrame, SparkSession

from basketline.analytics import chained, multilateral, tree, variants
from basketline.config import BASE_WINDOW
from basketline.sources.tables import Tables

SWEPT_BASES = tuple(BASE_WINDOW.shifted(months=months) for months in range(24))


def cpi_other_periods(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the index by week, quarter and year."""
    tables = Tables(spark, data_folder)
    granularities = ["week", "quarter", "year"]
    return variants.compute_indexes_by_granularity(
        tables.prices, tables.categories, granularities
    )


def category_tree_closure(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the closure table that pairs every category with each of its ancestors."""
    return tree.find_ancestors(Tables(spark, data_folder).categories)


def cpi_by_group(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a monthly sub-index for each group and division in the category tree."""
    tables = Tables(spark, data_folder)
    return tree.compute_group_indexes(tables.prices, tables.categories)


def cpi_excluding_division(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the monthly index excluding one division (e.g. food) at a time."""
    tables = Tables(spark, data_folder)
    return tree.compute_indexes_excluding_divisions(tables.prices, tables.categories)


def cpi_by_shop(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the combined daily and monthly report for each shop in the feed."""
    tables = Tables(spark, data_folder)
    return variants.build_shop_reports(tables.feed, tables.categories)


def cpi_vintages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the monthly index as it would have been published at each month end."""
    tables = Tables(spark, data_folder)
    return variants.compute_index_vintages(tables.feed, tables.categories)


def cpi_base_year_sweep(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the monthly index for 24 base years that start one month apart."""
    tables = Tables(spark, data_folder)
    return variants.sweep_base_windows(tables.prices, tables.categories, SWEPT_BASES)


def cpi_deduplicated(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the impact of duplicate price rows on the monthly index."""
    tables = Tables(spark, data_folder)
    return variants.measure_duplicate_impact(tables.prices, tables.categories)


def cpi_carry_forward(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the daily index from one price per product per day, forward-filling short gaps."""
    tables = Tables(spark, data_folder)
    return variants.compute_carry_forward_index(tables.prices, tables.categories)


def cpi_median_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the monthly index using median instead of mean prices."""
    tables = Tables(spark, data_folder)
    return variants.compute_median_price_index(tables.prices, tables.categories)


def cpi_reweighted_chain(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a monthly index with yearly weights, chain-linked each December."""
    tables = Tables(spark, data_folder)
    return chained.compute_reweighted_index(tables.prices, tables.yearly_weights)


def matched_product_links(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute month-over-month Jevons, Carli and Dutot links for each category."""
    return chained.compute_matched_links(Tables(spark, data_folder).prices)


def cpi_matched_chain(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a chained monthly headline index from matched products."""
    tables = Tables(spark, data_folder)
    return chained.compute_chained_jevons_index(tables.prices, tables.categories)


def geks_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a monthly GEKS index per category, comparing all months to avoid chain drift."""
    return multilateral.geks_index(Tables(spark, data_folder).prices)


def time_product_dummy_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a monthly index per category that separates price change from product effects."""
    return multilateral.time_product_dummy_index(Tables(spark, data_folder).prices)


def geks_rolling_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a revision-free GEKS index per category over a rolling 13-month window."""
    return multilateral.compute_rolling_geks_index(Tables(spark, data_folder).prices)


def cpi_superlative(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute yearly inflation with the Laspeyres, Paasche, Fisher and Törnqvist formulas."""
    tables = Tables(spark, data_folder)
    return chained.compute_superlative_rates(tables.prices, tables.yearly_weights)
