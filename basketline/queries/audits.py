"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from basketline.config import BASE_WINDOW, REPORT_WINDOW, IndexConfig
from basketline.operators import index
from basketline.plans.ingest import DELIVERY_FOLDER
from basketline.quality import basket, checks, feed, files, index_inputs, prices
from basketline.sources.csv_files import audit_archive
from basketline.sources.listing import ANY_CASE_CSV, has_suffix
from basketline.sources.scratch import materialize
from basketline.sources.tables import Tables

# The default configuration and, for comparison, one with a deliberately wrong folder and dates.
CHECKED_SETTINGS = {
    "default": checks.CheckConfig(DELIVERY_FOLDER),
    "mistaken": checks.CheckConfig(
        "trial",
        IndexConfig(BASE_WINDOW.shifted(years=-30), REPORT_WINDOW.shifted(years=-30)),
    ),
}


def encoding_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the encoding, header and status of each delivered CSV file."""
    archive = Tables(spark, data_folder).price_files
    return audit_archive(archive.filter(has_suffix(ANY_CASE_CSV))).files


def ingest_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the files and rows that ingesting the delivery folder would find, skip and keep."""
    return files.ingest_summary(Tables(spark, data_folder).price_files, DELIVERY_FOLDER)


def redelivered_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find duplicate price files, including those with a different name or encoding."""
    return files.find_duplicate_files(
        Tables(spark, data_folder).price_files, DELIVERY_FOLDER
    )


def index_input_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the index's base prices, period means and weights before they are joined."""
    return index_inputs.unpivot_input_counts(
        _compute_input_counts(Tables(spark, data_folder))
    )


def invalid_base_count(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the index inputs with a missing base price, which bias the index downward."""
    counts = materialize(_compute_input_counts(Tables(spark, data_folder)))
    index_inputs.log_input_counts(counts)
    return counts.select("granularity", "joined_rows", "invalid_base_rows")


def empty_input_checks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the ingest and index preflight checks on a valid and an invalid configuration."""
    return checks.run_input_checks(Tables(spark, data_folder), CHECKED_SETTINGS)


def weight_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report missing, negative and duplicate weights, and parent-child weight mismatches."""
    return basket.audit_weights(Tables(spark, data_folder).categories)


def basket_coverage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of basket weight that has a price on each day."""
    tables = Tables(spark, data_folder)
    return basket.compute_daily_coverage(tables.prices, tables.categories)


def reference_integrity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check the referential integrity of stored prices against the catalog and category tree."""
    tables = Tables(spark, data_folder)
    return prices.find_broken_references(
        tables.prices, tables.products, tables.categories
    )


def price_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find prices that differ from their product's median by more than a factor of four."""
    return prices.find_outliers(Tables(spark, data_folder).prices)


def feed_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize volume, replays, rejected lines and late arrivals by shop and month."""
    return feed.build_scorecard(Tables(spark, data_folder).feed)


def feed_reconciliation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconcile the feed with stored prices, counting matching, mismatched and missing keys."""
    tables = Tables(spark, data_folder)
    return feed.reconcile(tables.raw_prices, tables.prices)


def asof_nearest(spark: SparkSession, data_folder: str) -> DataFrame:
    """As-of join each (product, date) in the feed to its stored price on the nearest date."""
    tables = Tables(spark, data_folder)
    return feed.join_nearest_stored_prices(tables.raw_prices, tables.prices)


def _compute_input_counts(tables: Tables) -> DataFrame:
    daily_aggregates = index.aggregate_prices(tables.prices, "day")
    return index_inputs.count_inputs(
        daily_aggregates, index.get_basket_weights(tables.categories), ["month", "day"]
    )
